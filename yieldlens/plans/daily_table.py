"""Nightly refresh and full backfill of the stored daily table.

The table is Parquet partitioned by ``month_start`` (first day of the row's month).
Parquet has no MERGE, and a dynamic overwrite with only the fresh rows would delete the
rest of every touched month, so each run reads the stored rows of the months it will
rewrite, merges, saves the result as a snapshot beside the table, counts the actions,
and only then overwrites exactly those months.

An overwrite removes a month's folder before the new one takes its place.  A run that
stops in between leaves its snapshot, and the next run first writes that snapshot's
months again, so no stored day is lost.  A rerun recomputes the same merge, so it is
idempotent.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.operators.merge import MERGED_COLUMNS, rollup_changes, upsert_daily
from yieldlens.operators.periods import rows_on_days
from yieldlens.operators.readings import recent_samples, with_day
from yieldlens.operators.rollup import daily_rollup
from yieldlens.plans.journal import drop_entry, mark_applied, open_entries, save_entry
from yieldlens.schemas import DAILY_SCHEMA
from yieldlens.sources.tables import exists

log = logging.getLogger(__name__)


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily table, or an empty one when it does not exist yet."""
    if exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], DAILY_SCHEMA).withColumn("month_start", F.trunc("day", "month"))


SNAPSHOTS = "snapshots"


def save_snapshot(rows: DataFrame, path: str) -> str:
    """Save the rows that are to replace months of the table at ``path``; returns where."""
    return save_entry(rows, path, SNAPSHOTS)


def replace_months(spark: SparkSession, snapshot: str, path: str) -> None:
    """Overwrite the months of a snapshot made in this run, then remove the snapshot."""
    _overwrite_months(spark.read.parquet(snapshot), path)
    drop_entry(spark, snapshot)


def finish_interrupted_write(spark: SparkSession, path: str) -> None:
    """Write the months of complete snapshots that earlier runs left behind, oldest first."""
    for snapshot in open_entries(spark, path, SNAPSHOTS):
        log.warning("daily table %s: finishing an interrupted write", path)
        _overwrite_months(spark.read.parquet(snapshot), path)
        mark_applied(spark, snapshot)


def write_daily_months(rows: DataFrame, path: str) -> None:
    """Overwrite the months present in ``rows``; other months stay untouched."""
    replace_months(rows.sparkSession, save_snapshot(rows, path), path)


def _overwrite_months(rows: DataFrame, path: str) -> None:
    """Rows are dealt out by ranges of day and inverter, so a large month is written by many
    tasks."""
    out = rows.select(*MERGED_COLUMNS, F.trunc("day", "month").alias("month_start"))
    (out.repartitionByRange("month_start", "day", "inverter_sn")
     .sortWithinPartitions("month_start", "day", "inverter_sn")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month_start").parquet(path))


def import_daily_table(stored: DataFrame, path: str) -> None:
    """Store an existing daily table (for example one exported from a database) in the
    partitioned layout the jobs maintain."""
    write_daily_months(stored.select(*MERGED_COLUMNS), path)


def _merge_and_write(spark: SparkSession, stored: DataFrame, fresh: DataFrame, path: str,
                     run_ts: dt.datetime) -> DataFrame:
    snapshot = save_snapshot(upsert_daily(stored, fresh, run_ts), path)
    changes = rollup_changes(spark.read.parquet(snapshot)).checkpoint(eager=True)
    replace_months(spark, snapshot, path)
    log.info("daily table %s: %s", path, {r["action"]: r["rows"] for r in changes.collect()})
    return changes


def refresh_daily(spark: SparkSession, readings: DataFrame, path: str, as_of: dt.date,
                  run_ts: dt.datetime, days: int = 35) -> DataFrame:
    """Recompute the last ``days`` days plus ``as_of`` (and anything dated later) and
    merge them into the table at ``path``; returns the change counts per action.

    Only the months the lookback window reaches are read and rewritten.  A reading
    dated before the window never changes a stored day, however late it arrived.
    """
    finish_interrupted_write(spark, path)
    start = as_of - dt.timedelta(days=days)
    first_month = start.replace(day=1)
    fresh = daily_rollup(recent_samples(readings, as_of, days))
    stored = read_daily_table(spark, path).where(F.col("month_start") >= F.lit(first_month))
    return _merge_and_write(spark, stored.drop("month_start"), fresh, path, run_ts)


def backfill_daily(spark: SparkSession, readings: DataFrame, path: str, run_ts: dt.datetime) -> DataFrame:
    """Recompute every day from all readings and merge into the table at ``path``,
    creating it when missing; nothing stored is deleted.  Returns change counts."""
    finish_interrupted_write(spark, path)
    stored = read_daily_table(spark, path).drop("month_start")
    return _merge_and_write(spark, stored, daily_rollup(readings), path, run_ts)


def merge_days(spark: SparkSession, readings: DataFrame, touched: DataFrame, path: str, run_ts: dt.datetime) -> DataFrame:
    """Recompute single inverter-days from readings and merge them into the table at ``path``.

    ``touched`` names them by ``inverter_sn`` and ``day``.  Only their months are read and
    written.  Returns the merged rows of these days, each with its action.
    """
    finish_interrupted_write(spark, path)
    touched = touched.select("inverter_sn", "day").distinct().checkpoint()
    months = F.broadcast(touched.select(F.trunc("day", "month").alias("month_start")).distinct())
    fresh = daily_rollup(rows_on_days(with_day(readings), touched).join(touched, ["inverter_sn", "day"], "left_semi"))
    stored = read_daily_table(spark, path).join(months, "month_start", "left_semi").drop("month_start")
    snapshot = save_snapshot(upsert_daily(stored, fresh, run_ts), path)
    merged = spark.read.parquet(snapshot).join(touched, ["inverter_sn", "day"], "left_semi").checkpoint()
    replace_months(spark, snapshot, path)
    return merged
