"""Even intervals from odd reading times, with results worked out by hand."""

import pytest

from tests import rows
from yieldlens.operators import intervals
from yieldlens.operators.intervals import energy_by_interval


def test_gains_are_shared_out_over_the_time_between_readings(spark):
    readings = rows.readings(spark, [
        ("2026-03-29 00:30:00", 1, 2), ("2026-03-29 02:52:30", 1, 2), ("2026-03-29 03:07:30", 1, 5), ("2026-03-29 03:10:00", 1, 1),
        ("2026-03-29 03:10:00", 1, 1), ("2026-03-29 04:00:00", 1, None), ("2026-03-29 03:15:00", 1, 6, "INV1", "LOG2"),
        ("2026-03-30 00:00:00", 1, 3), ("2026-03-30 01:00:00", 1, 0, "INV2")])
    got = {(r.inverter_sn, str(r.interval_start)): r.energy_kwh for r in energy_by_interval(readings).collect()}
    assert got == pytest.approx({
        ("INV1", "2026-03-29 00:00:00"): 1.0, ("INV1", "2026-03-29 00:15:00"): 1.0,
        ("INV1", "2026-03-29 02:45:00"): 1.5, ("INV1", "2026-03-29 03:00:00"): 2.5, ("INV1", "2026-03-30 00:00:00"): 3.0})


def test_no_readings(spark):
    assert energy_by_interval(rows.readings(spark, [("2026-03-29 00:30:00", 1, 2)]).limit(0)).collect() == []


def test_more_readings_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(intervals, "ROWS_A_TASK", 5)
    log = rows.readings(spark, [(f"2026-03-{day:02d} 12:00:00", day, 1) for day in range(1, 29)] * 4)
    series = energy_by_interval(log)
    assert series.rdd.getNumPartitions() == 23 and series.agg({"energy_kwh": "sum"}).first()[0] == pytest.approx(28)
