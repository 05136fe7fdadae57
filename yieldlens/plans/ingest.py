"""One ingest run over landed poll lines.

The run types every line, quarantines malformed and rejected lines with their reason,
appends the first accepted reading of every key not yet stored, and reports outcome
counts per landed file.  Outcomes and new rows are materialized before anything is
written, because appending changes the very table duplicates are judged against.  A
rerun or a replay of the same lines finds every key stored and appends nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.operators.ingest import (OUTCOMES, new_readings, outcomes_by_file, quarantined,
                                        quarantined_payloads, rank_accepted, typed_lines, typed_outcomes)
from yieldlens.operators.merge import MEASURES
from yieldlens.operators.readings import with_day
from yieldlens.plans.daily_table import merge_days
from yieldlens.plans.history import append_history
from yieldlens.plans.journal import drop_entry, mark_applied, open_entries, save_entry
from yieldlens.schemas import READING_KEY
from yieldlens.sources.tables import exists

log = logging.getLogger(__name__)


def write_quarantine(lines: DataFrame, path: str) -> None:
    """Append the lines that cannot become readings, with their reason, to the
    quarantine table at ``path``.  Lines already there are not added again."""
    _write_quarantined(quarantined_payloads(lines), path)


def _write_quarantined(bad: DataFrame, path: str) -> None:
    if exists(bad.sparkSession, path):
        known = bad.sparkSession.read.parquet(path)
        same = [bad[c].eqNullSafe(known[c]) for c in ("line", "received_at", "source_file")]
        bad = bad.join(known, same, "left_anti")
    bad.write.mode("append").parquet(path)


def _stored(spark: SparkSession, readings_path: str) -> DataFrame:
    return spark.read.parquet(readings_path).select(*READING_KEY, "day", "month_start")


def append_readings(spark: SparkSession, lines: DataFrame, readings_path: str) -> DataFrame:
    """Append the first accepted reading of every new key to the readings history;
    returns the appended rows (materialized before the write).  Lines are typed once."""
    typed = typed_lines(lines).checkpoint(eager=True)
    new_rows = new_readings(rank_accepted(typed), _stored(spark, readings_path)).checkpoint(eager=True)
    append_history(new_rows, readings_path)
    return new_rows


def run_ingest(spark: SparkSession, lines: DataFrame, readings_path: str, quarantine_path: str) -> DataFrame:
    """Ingest ``lines`` into the readings history at ``readings_path``; returns the
    per-file outcome counts.  Lines are typed once."""
    typed = typed_lines(lines).checkpoint(eager=True)
    existing = _stored(spark, readings_path)
    by_file = outcomes_by_file(typed_outcomes(typed, existing)).checkpoint(eager=True)
    new_rows = new_readings(rank_accepted(typed), existing).checkpoint(eager=True)
    _write_quarantined(quarantined(typed), quarantine_path)
    append_history(new_rows, readings_path)
    totals = by_file.agg(*[F.sum(o).alias(o) for o in ("lines", *OUTCOMES)]).first().asDict()
    log.info("ingest run: %s", totals)
    return by_file


def catch_up_daily(spark: SparkSession, lines: DataFrame, readings_path: str, quarantine_path: str, daily_path: str,
                   run_ts: dt.datetime) -> DataFrame:
    """Append landed readings, then bring exactly the inverter-days they touch up to date.

    Unlike the nightly refresh, this reaches days of any age, and reads no others.  The keys
    to append are saved beside the daily table first; if the run stops before the merge, the
    next one merges their days as well.  Returns a row per touched inverter-day: the number
    of readings appended, its stored figures and what the merge did.
    """
    typed = typed_lines(lines).checkpoint(eager=True)
    new_rows = new_readings(rank_accepted(typed), _stored(spark, readings_path)).checkpoint(eager=True)
    left = open_entries(spark, daily_path, "appended")
    entry = save_entry(with_day(new_rows.select(*READING_KEY)), daily_path, "appended")
    _write_quarantined(quarantined(typed), quarantine_path)
    append_history(new_rows, readings_path)
    keys = spark.read.parquet(entry, *left).distinct()
    appended = keys.groupBy("inverter_sn", "day").agg(F.count(F.lit(1)).alias("appended")).checkpoint(eager=True)
    merged = merge_days(spark, spark.read.parquet(readings_path), appended, daily_path, run_ts)
    drop_entry(spark, entry)
    for earlier in left:
        mark_applied(spark, earlier)
    return appended.join(merged, ["inverter_sn", "day"]).select(
        "inverter_sn", "day", "appended", *MEASURES, "action", "updated_at")
