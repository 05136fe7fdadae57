"""Physical plan properties: built-in expressions only, narrow scans, pruned months."""

import datetime as dt
import inspect
import os
import re
import tempfile

import pytest

from yieldlens import jobs
from yieldlens.plans import daily_table, history
from yieldlens.operators.readings import recent_samples, scan_samples_span
from yieldlens.schemas import READING_COLUMNS

# Folds with feedback, rainflow counting and change points have no form in Spark's own functions.
PYTHON_JOBS = {"throttle_decisions", "blocked_clients_summary", "battery_cycles", "performance_breaks"}
JOB_NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if f.__module__ == jobs.__name__ and not n.startswith("_"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in JOB_NAMES if n not in PYTHON_JOBS])
def test_batch_jobs_run_without_python(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_rollup_scan_reads_only_the_columns_it_needs(spark, data_root):
    plan = _plan(jobs.daily_rollup(spark, os.path.join(data_root, "sf0.001")))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("feedin_power", "soc", "powerdc1", "inverter_status", "utc_time"):
        assert unused not in read_schema


def test_history_scans_prune_months(spark, data_root, scratch_dir):
    path = f"{scratch_dir}/history"
    readings = spark.read.parquet(os.path.join(data_root, "sf0.001", "readings.parquet")).select(*READING_COLUMNS)
    history.write_history(readings, path)
    table = spark.read.parquet(path)
    span = scan_samples_span(table, dt.date(2026, 6, 1), dt.date(2026, 7, 1))
    recent = recent_samples(table, dt.date(2026, 12, 31), 35)
    for df in (span, recent):
        plan = _plan(df)
        assert "PartitionFilters: [isnotnull(month_start" in plan and "PushedFilters" in plan
    assert span.count() == readings.where("upload_time >= '2026-06-01' and upload_time < '2026-07-01'").count()
    assert recent.count() == readings.where("upload_time >= '2026-11-26'").count()


def test_span_reports_filter_days_before_the_dedup_shuffle(spark, data_root):
    plan = _plan(jobs.month_summary(spark, os.path.join(data_root, "sf0.001")))
    dedup_shuffle = plan.index("REPARTITION_BY_COL")
    assert "LeftSemi" in plan[dedup_shuffle:]


@pytest.fixture(scope="module")
def partitioned_tables(spark, data_root):
    """The tables with readings and daily figures in the month-partitioned layout."""
    source, target = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    history.write_history(spark.read.parquet(f"{source}/readings.parquet"), f"{target}/readings.parquet")
    daily_table.import_daily_table(spark.read.parquet(f"{source}/daily_yield.parquet"), f"{target}/daily_yield.parquet")
    for name in ("report_requests", "payload_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("name", [
    "day_energy", "recent_samples", "scan_samples_span", "scan_daily_span", "assign_period_spans", "period_energy",
    "best_day_energy", "headline_summary", "month_summary", "year_summary", "fill_month_days", "overlay_live_day",
    "month_series", "fleet_month_series", "rollup_changes", "append_new_samples"])
def test_date_bounded_jobs_skip_months(spark, data_root, partitioned_tables, name):
    pruned = getattr(jobs, name)(spark, partitioned_tables)
    assert re.search(r"PartitionFilters: \[[^\n]*month_start[^\n]*PushedFilters", _plan(pruned))
    plain = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert pruned.columns == plain.columns
    assert pruned.exceptAll(plain).isEmpty() and plain.exceptAll(pruned).isEmpty()
