"""The readings history table, partitioned by month and sorted by day.

``month_start`` partitions let span scans prune whole months; ``day`` is stored (not
derived) and files are sorted by it, so Parquet min/max statistics skip row groups
inside a month.  Filters on the timestamp_ntz ``upload_time`` do not skip row groups,
so report scans filter on ``day``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.operators.readings import dedup_readings, local_day
from yieldlens.plans.journal import drop_entry, mark_applied, open_entries, save_entry
from yieldlens.schemas import READING_COLUMNS


def with_partition_columns(readings: DataFrame) -> DataFrame:
    """Readings unchanged, plus ``day`` and ``month_start``."""
    day = local_day()
    return readings.select(*READING_COLUMNS, day.alias("day"), F.trunc(day, "month").alias("month_start"))


def write_history(readings: DataFrame, path: str) -> None:
    """Write (or rewrite) the months present in ``readings`` into the history table.

    Dynamic partition overwrite replaces only the months being written.  Rows are range
    partitioned on (month, day, inverter, logger): sampled boundaries give every task a
    similar share however busy a day or an inverter is, and each task's contiguous range
    covers one or two months, so each month folder holds a few large, day-sorted files.
    """
    rows = with_partition_columns(readings)
    (rows.repartitionByRange("month_start", "day", "inverter_sn", "sn")
     .sortWithinPartitions("month_start", "day", "inverter_sn")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month_start").parquet(path))


def append_history(readings: DataFrame, path: str) -> None:
    """Append new readings to the history table, in its partitioned layout."""
    (with_partition_columns(readings).write.mode("append")
     .partitionBy("month_start").parquet(path))


def compact_history(spark: SparkSession, path: str, months: list[dt.date] | None = None) -> None:
    """Rewrite months of the history (all by default) into few files, one row per reading.

    Many small appends leave many small files.  Of rows that repeat a reading's key, the one
    received first stays, whole.  ``months`` are first days of months; others stay untouched.

    The new rows are saved beside the table before any month is replaced.  What a stopped run
    left there is merged with the table's rows first, so readings appended since are kept too.
    Run it while nothing appends to the same months.
    """
    left = open_entries(spark, path, "compaction")
    table = spark.read.parquet(path)
    saved = [spark.read.parquet(entry) for entry in left]
    if months is not None:
        unfinished = {r["month_start"] for rows in saved for r in rows.select("month_start").distinct().collect()}
        table = table.where(F.col("month_start").isin(sorted({*months, *unfinished})))
    rows = reduce(DataFrame.unionByName, saved, table.select(*READING_COLUMNS, "day", "month_start"))
    entry = save_entry(with_partition_columns(dedup_readings(rows, READING_COLUMNS)), path, "compaction")
    write_history(spark.read.parquet(entry), path)
    drop_entry(spark, entry)
    for entry in left:
        mark_applied(spark, entry)
