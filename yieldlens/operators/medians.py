"""Exact medians of groups that may be too large to sort or gather as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(rows: DataFrame, keys: tuple[str, ...], column: str, cell: float, few_groups: bool = False) -> DataFrame:
    """``keys``, ``median`` and ``total`` (the number of rows) of every group; values must not be null.

    Counts per narrow cell of values tell which cells hold the one or two middle ones; only the
    distinct values of those cells are put in order.  Say ``few_groups`` only if their number
    has a bound that does not grow with the data: the middle cells are then broadcast.
    """
    values = (rows.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("cell", F.floor(F.col(column) / cell)))
    group = Window.partitionBy(*keys)
    cells = (values.groupBy(*keys, "cell").agg(F.sum("n").alias("size"))
             .withColumn("below", F.sum("size").over(group.orderBy("cell")) - F.col("size"))
             .withColumn("total", F.sum("size").over(group))
             .withColumn("low", F.floor((F.col("total") - 1) / 2)).withColumn("high", F.floor(F.col("total") / 2)))

    def holds(rank: str, start: Column, size: str) -> Column:
        return (start <= F.col(rank)) & (F.col(rank) < start + F.col(size))

    middle = cells.where(holds("low", F.col("below"), "size") | holds("high", F.col("below"), "size"))
    in_cell = Window.partitionBy(*keys, "cell").orderBy(column)
    ranked = (values.join(F.broadcast(middle) if few_groups else middle, [*keys, "cell"])
              .withColumn("start", F.col("below") + F.sum("n").over(in_cell) - F.col("n")))
    picked = [F.max(F.when(holds(rank, F.col("start"), "n"), F.col(column))) for rank in ("low", "high")]
    return ranked.groupBy(*keys).agg(((picked[0] + picked[1]) / 2).alias("median"), F.max("total").alias("total"))
