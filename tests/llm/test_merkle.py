"""Membership proofs against a plain tree in Python.  All rows are made up for the test."""

import hashlib

from pyspark.sql import functions as F

from yieldlens.llm.merkle import (build_forest, descend, fields_digest, folded_root, proof_digest, prove_documents)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf its siblings before and after, from the leaf upwards."""
    nodes, below, ways = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    ways[leaf].append(("".join(nodes[run[0]:node]), "".join(nodes[node + 1:run[-1] + 1])))
        nodes, below = [digest(*(nodes[i] for i in run)) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return nodes[0], ways


def test_fields_are_told_apart(spark):
    row = spark.createDataFrame([(12, "é", None, "")], "a long, b string, c string, d string").select(fields_digest(*map(F.col, "abcd")))
    assert row.first()[0] == digest("2:12", "2:é", "-", "0:")


def test_proofs_equal_a_plain_tree(spark):
    sizes = {None: 3, "de": 1, "en": 70, "es": 8, "é": 65, "fr": 9}
    rows = [(i, lang, digest(f"{lang} {i}"), "mine", 7) for lang, n in sizes.items() for i in range(n)]
    rows += [(5, "en", digest("en 5"), "mine", 7), (None, "en", digest("none"), "mine", 7)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, digest string, tree string, rank int").repartition(5)
    altered = F.when(F.col("doc_id") % 3 == 0, F.sha2("digest", 256)).otherwise(F.col("digest"))
    proven = prove_documents(frame.withColumn("arrived", altered))
    got = proven.select("lang", "doc_id", "digest", "subroot", "root", proof_digest(F.col("siblings")),
                        folded_root(F.col("arrived"), F.col("siblings")) == F.col("root")).collect()
    trees = {lang: sorted(((r[0] is not None, r[0] or 0, r[2]) for r in rows if r[1] == lang)) for lang in sizes}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    plain = {lang: plain_tree([leaf for *_, leaf in trees[lang]]) for lang in order}
    root, tops = plain_tree([plain[lang][0] for lang in order])
    expected = [(lang, i if named else None, leaf, plain[lang][0], root,
                 digest(*(before + after for before, after in way + top)), not named or i % 3 != 0)
                for lang, top in zip(order, tops) for (named, i, leaf), way in zip(trees[lang], plain[lang][1])]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_some_requested_leaves(spark):
    leaves = spark.createDataFrame([(i % 2, i, digest(str(i))) for i in range(300)], "tree int, id long, digest string")
    forest = build_forest(leaves, ("id",))
    above = forest.roots.select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("way"))
    wanted = descend(forest, above, forest.leaves.where("id in (7, 8, 299)")).collect()
    everything = {r.id: r.way for r in descend(forest, above).collect()}
    assert len(everything) == 300 and {r.id: r.way for r in wanted} == {i: everything[i] for i in (7, 8, 299)}


def test_no_documents_and_one(spark):
    one = spark.createDataFrame([(1, None, digest("x"))], "doc_id long, lang string, digest string")
    found = prove_documents(one).first()
    assert found.root == found.subroot == found.digest == digest("x") and found.siblings == []
    assert prove_documents(one.limit(0)).collect() == []
