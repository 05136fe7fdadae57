"""Deal documents into shards of nearly equal bytes, copies of a text staying together.

Groups of equal texts are placed by longest-processing-time scheduling: the largest group
first, each into the shard with the least so far, which a heap finds.  Only groups that hold
at least one ``UNITS``-th of all bytes are placed one by one; there can be no more than
``UNITS`` of them.  The others are first bundled by hash into ``UNITS`` bundles, so the heap
never sees more than twice that number, however large the corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window, functions as F

from yieldlens.llm.shared_tables import stored

UNITS = 10_000
LANE_ROWS = 20_000


def schedule(sizes: list[tuple[str, int]], shards: int) -> list[tuple[str, int]]:
    """Longest-processing-time scheduling: pairs of unit and shard, for pairs of unit and size."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for unit, size in sorted(sizes, key=lambda u: (-u[1], u[0])):
        load, shard = heapq.heappop(loads)
        placed.append((unit, shard))
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(documents: DataFrame, shards: int = 16, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as an empty one.
    ``slot`` numbers the rows of a shard from 0 without gaps.  A group of copies larger than
    an even share fills a shard by itself and makes it larger than the rest.  Repeated rows
    and rows without an id get slots of their own; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = stored(documents.select(F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")), "shard_rows")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()

    bundle = F.pmod(F.xxhash64("group"), F.lit(UNITS)).cast("string")
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    units = (groups.groupBy(F.when(F.col("size") * UNITS >= total, F.col("group")).otherwise(bundle).alias("unit"))
             .agg(F.sum("size").alias("size")))
    placed = documents.sparkSession.createDataFrame(
        schedule([(u.unit, u.size) for u in units.collect()], shards), "unit string, shard int")

    single = F.broadcast(placed.select(F.col("unit").alias("group"), F.col("shard").alias("own_shard")))
    bundled = F.broadcast(placed.select(F.col("unit").alias("bundle"), F.col("shard").alias("bundle_shard")))
    dealt = (rows.join(single, "group", "left").withColumn("bundle", bundle).join(bundled, "bundle", "left")
             .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
             .withColumn("lane", F.pmod(F.xxhash64("id", "group"), F.lit(1 + count // (shards * LANE_ROWS)))))

    earlier = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = (dealt.groupBy("shard", "lane").agg(F.count(F.lit(1)).alias("n"))
             .select("shard", "lane", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin")))
    in_lane = Window.partitionBy("shard", "lane").orderBy("id", "group")
    return (dealt.withColumn("place", F.row_number().over(in_lane) - 1).join(lanes, ["shard", "lane"])
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard",
                    (F.col("begin") + F.col("place")).cast("long").alias("slot")))
