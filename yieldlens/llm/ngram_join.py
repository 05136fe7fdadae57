"""Near-duplicate texts: a similarity join on word shingles with exact verification.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles
reaches 0.8.  Comparing all pairs is out of the question, so candidates come from prefix
filtering: with both sets sorted by one global order, two similar sets must share a shingle
within a short prefix of each.  Rare shingles sort first, which keeps lists of texts that
share a prefix shingle short.  Candidates must also pass three cheap bounds:

* length: the smaller set has at least 0.8 times the size of the larger;
* position: what can still follow the shared shingle suffices for the overlap;
* suffix: hash cells that hold an odd number of shingles in one set and an even number in
  the other bound the symmetric difference from below.

Survivors are verified on the full sets, once per pair.  Shingles are compared by 64-bit
hashes.

Groups of copies never turn into all their pairs.  Texts with equal sets form one class.
Classes that share a prefix shingle are first compared with one pivot of the list, for a few
rounds with different pivots; whatever got connected needs no further comparison.  A last
round compares every pair that is still unconnected, so no link between components is lost.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

from yieldlens.llm.shared_tables import broadcast_if_few, stored
from yieldlens.llm.text_arrays import FOLDED_CODES, IS_SPACE, mixed, span_hashes, spans_between, text_slices, windows
from yieldlens.operators.components import component_roots

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDTH = 5
PERCENT = 80
FREQUENCY_BUCKETS = 1 << 18
STAR_ROUNDS = 1
REMEMBERED = 1 << 20


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for part in text_slices(column):
        starts, ends = spans_between(IS_SPACE[part.data], part.bounds)
        hashes = span_hashes(part.data, starts, ends, FOLDED_CODES)
        cuts = np.searchsorted(starts, part.bounds)
        for left, right in zip(cuts[:-1], cuts[1:]):
            own = hashes[left:right]
            yield np.unique(windows(own, width if own.size >= width else own.size)) if own.size else own


def _bucket(shingles: np.ndarray, buckets: int) -> np.ndarray:
    return (shingles & np.uint64(buckets - 1)).astype(np.int64)


def _bucket_counts(width: int, buckets: int):
    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in shingle_sets(batch.column(0), width):
                np.add.at(counts, _bucket(own, buckets), 1)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "n"])
    return run


def shingle_frequencies(texts: DataFrame, width: int = WIDTH, buckets: int = FREQUENCY_BUCKETS) -> np.ndarray:
    """How many texts hold a shingle of each hash bucket, counted over all texts.

    The result has ``buckets`` numbers, whatever the size of the corpus, so it can be sent
    to every task.  It only orders shingles; sharing a bucket costs speed, never a link.
    """
    rows = (texts.mapInArrow(_bucket_counts(width, buckets), "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"]] = rows["n"]
    return counts


def class_key(own: np.ndarray) -> int:
    """One 64-bit hash for a whole shingle set."""
    return int(mixed(np.add.reduce(mixed(own), keepdims=True) + np.uint64(own.size))[0].view(np.int64))


def _parities(own: np.ndarray) -> bytes:
    """The size of a set, then a bit per hash cell: whether it holds an odd number of shingles.

    There are at least two cells for each shingle, and always a power of two of them.
    """
    cells = max(64, 1 << (2 * own.size - 1).bit_length())
    odd = np.bincount(((own >> np.uint64(20)) & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.int64(own.size).tobytes() + np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(one: bytes, other: bytes) -> tuple[int, int]:
    """The sizes of two sets added up, and a number their symmetric difference cannot be below.

    Each cell whose parity differs holds a shingle that only one set has.  The longer row of
    bits is folded to the length of the shorter.
    """
    size = int(np.frombuffer(one, np.int64, 1)[0] + np.frombuffer(other, np.int64, 1)[0])
    x, y = sorted((np.frombuffer(v, np.uint8, offset=8) for v in (one, other)), key=len)
    while y.size > x.size:
        y = y[:y.size // 2] ^ y[y.size // 2:]
    return size, int(np.bitwise_count(x ^ y).sum())


def _profiles(width: int, percent: int, frequencies):
    def run(batches):
        known, counts = set(), frequencies.value
        for batch in batches:
            sizes, classes, prefixes, cells = [], [], [], []
            for own in shingle_sets(batch.column(1), width):
                sizes.append(own.size)
                if not own.size:
                    classes.append(None)
                    prefixes.append(None)
                    cells.append(None)
                    continue
                key = class_key(own)
                classes.append(key)
                if key in known:
                    prefixes.append(None)
                    cells.append(None)
                    continue
                if len(known) >= REMEMBERED:
                    known.clear()
                known.add(key)
                rarest = np.lexsort((own, counts[_bucket(own, counts.size)]))
                cells.append(_parities(own))
                prefixes.append(own[rarest[:own.size - -(-own.size * percent // 100) + 1]].view(np.int64))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                                   pa.array(prefixes, pa.list_(pa.int64())), pa.array(cells, pa.binary())],
                                  ["id", "n", "class", "prefix", "cells"])
    return run


def _class_sets(width: int):
    def run(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(0), width))
            yield pa.record_batch([pa.array(map(class_key, sets), pa.int64()),
                                   pa.array([own.tobytes() for own in sets], pa.binary())], ["class", "members"])
    return run


def _verified(percent: int):
    """Keep the pairs whose full sets are similar enough."""
    def run(batches):
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("members_a"), batch.column("members_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, other))
                both = np.intersect1d(x, y, assume_unique=True).size
                linked.append(100 * both >= percent * (x.size + y.size - both))
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())],
                                  ["a", "b", "linked"])
    return run


def _close_cells(percent: int):
    """Keep the pairs whose parities per cell allow the similarity (the suffix filter)."""
    def run(batches):
        for batch in batches:
            near = []
            for one, other in zip(batch.column("cells_a"), batch.column("cells_b")):
                size, apart = least_difference(one.as_py(), other.as_py())
                near.append((100 + percent) * apart <= (100 - percent) * size)
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
    return run


def _may_link(x: str, y: str, percent: int) -> Column:
    """The length and position filters for two entries of one shingle's list.

    Nothing is shared before the first shared shingle, so in that shingle's list a similar
    pair has enough left from there on.  It may fail in later lists; one list suffices.
    """
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    left = F.least(n - F.col(f"{x}.place"), m - F.col(f"{y}.place"))
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & ((100 + percent) * left >= percent * (n + m)))


def _pair(x: str, y: str) -> list[Column]:
    one, other = F.col(f"{x}.class"), F.col(f"{y}.class")
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _beside(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Both sides' value from a table keyed by class."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("class").alias(side), F.col(value).alias(f"{value}_{side}")), side)
    return pairs


def _classes(pairs: DataFrame) -> DataFrame:
    return broadcast_if_few(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().checkpoint())


def _check_pairs(pairs: DataFrame, texts: DataFrame, profiles: DataFrame, width: int, percent: int) -> DataFrame:
    """Judge candidate pairs: first by their cells, then by the full sets.

    Only the texts of pairs that pass the cells are read again.
    """
    pairs = pairs.checkpoint()
    cells = (profiles.where("cells is not null").join(_classes(pairs), "class", "left_semi")
             .select("class", "cells").dropDuplicates(["class"]))
    near = _beside(pairs, cells, "cells").mapInArrow(_close_cells(percent), "a long, b long").checkpoint()
    holders = (profiles.select("class", "id").join(_classes(near), "class", "left_semi")
               .groupBy("class").agg(F.min("id").alias("id")))
    ids = broadcast_if_few(holders.select("id").distinct().checkpoint())
    members = texts.join(ids, "id", "left_semi").select("text").mapInArrow(_class_sets(width), "class long, members binary")
    if not ids.where("id is null").isEmpty():  # classes that only texts without an id hold
        unnamed = texts.where("id is null").select("text").mapInArrow(_class_sets(width), "class long, members binary")
        members = members.unionByName(unnamed.join(holders.where("id is null"), "class", "left_semi")
                                      .dropDuplicates(["class"]))
    return (_beside(broadcast_if_few(near), members, "members")
            .mapInArrow(_verified(percent), "a long, b long, linked boolean").checkpoint())


def _rooted(lists: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return lists.withColumn("root", F.col("class"))
    return (lists.join(roots.withColumnRenamed("node", "class"), "class", "left")
            .withColumn("root", F.coalesce("root", "class")))


def _pivot_pairs(entries: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each list's members beside one pivot of the list.

    The pivot is a member with few shingles rarer than the shared one: the least edited of
    a group of near copies, which is close to most others.  Each turn breaks ties anew.
    """
    entry = F.struct("place", F.xxhash64("class", F.lit(turn)).alias("order"), "class", "n", "root")
    pivots = entries.groupBy("shingle").agg(F.min(entry).alias("p")).select("shingle", "p.*")
    return (entries.alias("x").join(pivots.alias("y"), "shingle")
            .where((F.col("x.root") != F.col("y.root")) & _may_link("x", "y", percent))
            .select(*_pair("x", "y")).distinct())


def _remaining_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Every pair of a list whose members are not connected yet.

    A list's largest component is set beside the other members, not beside itself, so a
    large group of copies does not meet itself.
    """
    sizes = entries.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("size"))
    main = (sizes.groupBy("shingle").agg(F.max(F.struct("size", "root")).alias("top"), F.count(F.lit(1)).alias("roots"))
            .where("roots > 1").select("shingle", F.col("top.root").alias("main")))
    inside = entries.join(main, "shingle")
    return (inside.where("root != main").alias("x").join(inside.alias("y"), "shingle")
            .where((F.col("x.root") != F.col("y.root"))
                   & ((F.col("y.root") == F.col("y.main")) | (F.col("x.class") < F.col("y.class")))
                   & _may_link("x", "y", percent))
            .select(*_pair("x", "y")).distinct())


def near_copy_components(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text with
    fewer than ``width`` words is one shingle; a null, empty or blank text has none and is
    linked with nothing.  A repeated row gives a repeated result row; rows that share an id
    but not a text are judged each by its text.  A row without an id never lends its id, and
    gets a null ``component_id`` when no row of its component has one.  Other columns are
    ignored.  The id is an integer.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    spark = documents.sparkSession
    frequencies = spark.sparkContext.broadcast(shingle_frequencies(texts.select("text"), width))
    profiles = stored(texts.mapInArrow(_profiles(width, percent, frequencies),
                                       "id long, n long, class long, prefix array<long>, cells binary"), "profiles")

    postings = (profiles.where("prefix is not null")
                .select("class", "n", F.posexplode("prefix").alias("place", "shingle")))
    shared = (postings.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high"))
              .where("low != high").select("shingle"))
    lists = postings.join(shared, "shingle").distinct().checkpoint()

    checked, roots = None, None
    for turn in range(STAR_ROUNDS + 1):
        entries = _rooted(lists, roots)
        pairs = (_pivot_pairs(entries, turn, percent) if turn < STAR_ROUNDS
                 else _remaining_pairs(entries, percent))
        if checked is not None:
            pairs = pairs.join(checked, ["a", "b"], "left_anti")
        found = _check_pairs(pairs, texts, profiles, width, percent)
        checked = found if checked is None else checked.unionByName(found)
        links = checked.where("linked")
        roots = component_roots(links)

    rooted = _rooted(profiles.select("id", "n", "class"), roots)
    least = rooted.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return rooted.join(least, "root", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"))
