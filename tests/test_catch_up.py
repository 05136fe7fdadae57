"""Compaction and catch-up lose nothing when a run stops halfway, and add nothing when rerun."""

import datetime as dt
import shutil

import pytest

from tests import rows
from tests.test_ingest import GOOD, envelope, lines_df
from yieldlens.operators.rollup import daily_rollup
from yieldlens.plans import daily_table, history, ingest

RUN = dt.datetime(2026, 6, 9, tzinfo=dt.timezone.utc)


def _at(second):
    return rows.RX + dt.timedelta(seconds=second)


def _key_rows(table):
    return sorted((str(r["upload_time"]), float(r["yield_today_kwh"])) for r in table.collect())


def test_compaction_keeps_the_first_received_row_of_each_reading(spark, scratch_dir):
    path = f"{scratch_dir}/readings"
    late = rows.readings(spark, [("2026-05-03 12:00:00", 100, 9, "INV1", "LOG1", _at(9)), ("2026-06-01 12:00:00", 1, 4)])
    history.write_history(late, path)
    history.append_history(rows.readings(spark, [("2026-05-03 12:00:00", 200, 2, "INV1", "LOG1", _at(1))]), path)
    history.append_history(rows.readings(spark, [("2026-06-01 12:00:00", 1, 4)]), path)
    before = daily_rollup(spark.read.parquet(path)).collect()
    history.compact_history(spark, path, [dt.date(2026, 5, 1)])
    assert _key_rows(spark.read.parquet(path)) == [("2026-05-03 12:00:00", 2), ("2026-06-01 12:00:00", 4), ("2026-06-01 12:00:00", 4)]
    history.compact_history(spark, path)
    assert _key_rows(spark.read.parquet(path)) == [("2026-05-03 12:00:00", 2), ("2026-06-01 12:00:00", 4)]
    assert sorted(before) == sorted(daily_rollup(spark.read.parquet(path)).collect())


def test_a_stopped_compaction_is_merged_with_readings_appended_since(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/readings"
    history.write_history(rows.readings(spark, [("2026-05-03 12:00:00", 1, 2), ("2026-06-01 12:00:00", 1, 4)]), path)

    def dies(months, table):
        shutil.rmtree(f"{table}/month_start=2026-05-01")
        raise OSError("executor lost")
    with monkeypatch.context() as patch:
        patch.setattr(history, "write_history", dies)
        with pytest.raises(OSError):
            history.compact_history(spark, path)
    history.append_history(rows.readings(spark, [("2026-05-04 12:00:00", 1, 3)]), path)
    history.compact_history(spark, path, [dt.date(2026, 6, 1)])
    assert _key_rows(spark.read.parquet(path)) == [("2026-05-03 12:00:00", 2), ("2026-05-04 12:00:00", 3), ("2026-06-01 12:00:00", 4)]


def test_catch_up_merges_only_touched_days_also_after_a_stop(spark, scratch_dir, monkeypatch):
    readings, daily = f"{scratch_dir}/readings", f"{scratch_dir}/daily"
    history.write_history(rows.readings(spark, [("2026-06-01 11:00:00", 1, 9), ("2026-06-02 11:00:00", 1, 7)]), readings)
    daily_table.import_daily_table(rows.daily(spark, [("2026-06-01", 20), ("2026-06-02", 1), ("2024-01-05", 6)]), daily)
    lines = lines_df(spark, [envelope(GOOD), envelope(dict(GOOD, uploadTime="2024-02-01 08:00:00")), "not json"])

    def run():
        return ingest.catch_up_daily(spark, lines, readings, f"{scratch_dir}/quarantine", daily, RUN)

    def dies(*args):
        raise OSError("executor lost")
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "merge_days", dies)
        with pytest.raises(OSError):
            run()
    got = {str(r["day"]): (r["appended"], float(r["energy_kwh"]), r["samples"], r["action"]) for r in run().collect()}
    assert got == {"2026-06-01": (1, 9.0, 2, "updated"), "2024-02-01": (1, 8.5, 1, "inserted")}
    stored = {str(r["day"]): float(r["energy_kwh"]) for r in spark.read.parquet(daily).collect()}
    assert stored == {"2026-06-01": 9, "2026-06-02": 1, "2024-01-05": 6, "2024-02-01": 8.5}
    assert run().isEmpty()
