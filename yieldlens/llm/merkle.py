"""A manifest of a corpus as trees of digests, and proofs that documents belong to it.

Every document becomes a leaf, the digest of its fields.  Runs of eight neighbours are
digested into one parent, level by level, until each tree (say, a language) has a single
digest; these are the leaves of one more tree, whose root stands for the whole corpus.
The manifest stores, level by level, each parent's digest with the digests of its children,
so a record is found by its content.

A proof holds what a leaf needs to arrive at the root again: on every level, the other
members of its run.  Proofs are read off from the root downwards.  The digits of a leaf's
rank to the base of eight name the child to follow; the children not followed are collected
on the way and put in order from the leaf upwards at the end.  Documents below one parent
share the way down to it, so the work is in proportion to the number of records.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from yieldlens.llm.shared_tables import stored

FANOUT = 8
PLACE_BITS = 33  # monotonically_increasing_id counts a partition's rows in the lower 33 bits


class Forest(NamedTuple):
    """Trees over ranked leaves.

    ``leaves``: ``tree``, ``rank``, ``digest`` and what else the leaves came with.
    ``levels``: for each level above the leaves, records of ``digest`` and ``children``.
    ``roots``: ``tree``, ``height`` and ``digest`` of every tree.
    """
    leaves: DataFrame
    levels: list[DataFrame]
    roots: DataFrame


def fields_digest(*fields: Column) -> Column:
    """The SHA-256 of some fields: ``-`` for null, else byte count, colon and value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _run_digest(*digests: Column) -> Column:
    return F.sha2(F.concat(*digests), 256)


def _ranked(leaves: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Add each leaf's ``rank`` in its tree, from 0, and the tree's ``width``, its number of leaves.

    Leaves are dealt by ranges of (tree, order), so a large tree spreads over many tasks; a
    slice then only needs to know how many leaves of its tree the earlier slices hold.
    """
    keys = ("tree", *order)
    dealt = stored(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("_place", F.monotonically_increasing_id()), "merkle_leaves")
    dealt = dealt.withColumn("_slice", F.shiftright("_place", PLACE_BITS))
    slices = dealt.groupBy("tree", "_slice").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    slices = slices.select("tree", "_slice", F.sum("_n").over(tree).alias("width"),
                           (F.sum("_n").over(tree.orderBy("_slice")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return (dealt.join(slices, ["tree", "_slice"]).withColumn("rank", F.col("_place") + F.col("_shift"))
            .drop("_place", "_slice", "_shift"))


def build_forest(leaves: DataFrame, order: tuple[str, ...]) -> Forest:
    """Rank the leaves (``tree``, ``digest`` and more) by ``order`` and digest them level by level.

    ``tree`` must not be null.  Leaves that are equal in ``order`` may change places, so let
    it end with ``digest``.  Every repeated leaf keeps a place of its own.  Without leaves
    there are no levels and no roots.
    """
    ranked = stored(_ranked(leaves, order), "merkle_ranked")
    nodes, levels, roots = ranked.select("tree", "width", "rank", "digest"), [], []
    widest = ranked.agg(F.max("width")).first()[0] or 0
    while widest:
        roots.append(nodes.where("width = 1").select("tree", F.lit(len(levels)).alias("height"), "digest"))
        if widest == 1:
            break
        widest = -(-widest // FANOUT)
        run = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"]
        nodes = stored(nodes.where("width > 1")
                       .groupBy("tree", F.ceil(F.col("width") / FANOUT).alias("width"),
                                F.expr(f"rank div {FANOUT}").alias("rank"))
                       .agg(run.alias("children"))
                       .withColumn("digest", _run_digest(F.array_join("children", ""))), "merkle_level")
        levels.append(nodes.select("digest", "children").dropDuplicates(["digest"]))
    tops = roots[0] if roots else ranked.select("tree", F.lit(0).alias("height"), "digest")
    for more in roots[1:]:
        tops = tops.unionByName(more)
    return Forest(ranked.drop("width"), levels, stored(tops, "merkle_roots"))


def _siblings(digit: Column) -> Column:
    """The digests before and after one child, each run together."""
    return F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                    F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("after"))


def descend(forest: Forest, above: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """The leaves, each with its ``way``: siblings level by level, from the top downwards.

    ``above`` has a row for each tree: ``tree``, the ``way`` that leads to its root, and
    columns to hand down.  ``requested``, some of the forest's leaves, limits the descent to
    records above those.
    """
    leaves = forest.leaves if requested is None else requested
    tops = forest.roots.join(above, "tree").withColumn("rank", F.lit(0).cast("long"))
    handed = [c for c in above.columns if c not in ("tree", "way")]
    found = leaves.drop("digest").join(tops.where("height = 0").drop("height", "rank"), "tree")
    nodes = None
    for height in range(len(forest.levels), 0, -1):
        here = tops.where(F.col("height") == height).drop("height")
        nodes = here if nodes is None else nodes.unionByName(here)
        if requested is not None:
            wanted = requested.select("tree", F.expr(f"rank div {FANOUT ** height}").alias("rank")).distinct()
            nodes = nodes.join(wanted, ["tree", "rank"], "left_semi")
        opened = nodes.join(forest.levels[height - 1], "digest").drop("digest")
        if height > 1:
            nodes = opened.select("*", F.posexplode("children").alias("digit", "digest")).select(
                "tree", *handed, (F.col("rank") * FANOUT + F.col("digit")).alias("rank"), "digest",
                F.concat("way", F.array(_siblings(F.col("digit")))).alias("way"))
        else:
            digit = F.pmod("rank", F.lit(FANOUT)).cast("int")
            last = (leaves.drop("digest").withColumn("_parent", F.expr(f"rank div {FANOUT}"))
                    .join(opened.withColumnRenamed("rank", "_parent"), ["tree", "_parent"])
                    .withColumn("digest", F.get("children", digit))
                    .withColumn("way", F.concat("way", F.array(_siblings(digit)))).drop("_parent", "children"))
            found = found.unionByName(last)
    return found


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings, from the leaf upwards, lead to."""
    return F.aggregate(siblings, leaf, lambda below, run: _run_digest(run["before"], below, run["after"]))


def proof_digest(siblings: Column) -> Column:
    """One digest for all siblings, from the leaf upwards, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def prove_documents(leaves: DataFrame, tree_column: str = "lang", id_column: str = "doc_id") -> DataFrame:
    """Build the manifest over all leaves and return every leaf with its proof.

    ``leaves`` has the documents' ids, the column that names their tree, and ``digest``.
    Added: ``subroot`` (their tree's digest), ``root`` and ``siblings`` (structs ``before``
    and ``after``, from the leaf upwards).  Other columns are kept, except for ``tree``,
    ``rank`` and the added names, which are replaced.  Null names form a tree of their own,
    the first; rows with the same id, or none, are ranked by their digests.
    """
    own = ("tree", "rank", "width", "way", "subroot", "root", "siblings")
    name = F.struct(F.isnotnull(tree_column).alias("named"), F.coalesce(tree_column, F.lit("")).alias("name"))
    corpus = build_forest(leaves.drop(*(c for c in own if c not in (tree_column, id_column))).withColumn("tree", name),
                          (id_column, "digest"))
    top = build_forest(corpus.roots.select(F.lit(0).alias("tree"), F.col("tree").alias("member"), "digest"), ("member",))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    subroots = descend(top, top.roots.select("tree", F.col("digest").alias("root"), nothing.alias("way")))
    ways = stored(subroots.select(F.col("member").alias("tree"), F.col("digest").alias("subroot"), "root", "way"),
                  "merkle_subroots")
    return (descend(corpus, ways).withColumn("siblings", F.reverse("way")).drop("tree", "rank", "way"))
