"""Long-term views and single-installation reports on small rows with results worked out by hand."""

import datetime as dt

import pytest

from tests import rows
from yieldlens.operators import export, reports, series, trends
from yieldlens.operators.rollup import daily_rollup
from yieldlens.schemas import READINGS_SCHEMA

DEVICES = "inverter_sn string, capacity_kw decimal(8,2)"


def _counters(spark, log):
    """Rows are (upload_time, counter of the day, lifetime, fed in, drawn)."""
    out = []
    for i, (time, today, total, sold, bought) in enumerate(log):
        values = dict.fromkeys(READINGS_SCHEMA.names)
        values.update(inverter_sn="INV1", sn="LOG1", upload_time=rows.ts(time), yield_today_kwh=rows.dec(today),
                      yield_total_kwh=rows.dec(total), feedin_energy=rows.dec(sold), consume_energy=rows.dec(bought),
                      received_at=rows.RX + dt.timedelta(seconds=i))
        out.append(tuple(values.values()))
    return spark.createDataFrame(out, READINGS_SCHEMA)


@pytest.mark.parametrize("yields", [[4.0], [0.0, 3.125, 3.126, 9.0], [5.0, 5.0, 5.0, 0.0, 0.0], [2.0, 2.0, 7.0, 8.0], [0.0] * 6])
def test_peer_yield_is_the_exact_median(spark, yields):
    days = spark.createDataFrame([(dt.date(2026, 5, 1), y) for y in yields], "day date, per_kw double")
    middle = sorted(yields)[(len(yields) - 1) // 2] + sorted(yields)[len(yields) // 2]
    assert [r["peer_yield"] for r in trends.peer_yield_by_day(days).collect()] == [middle / 2]


def test_an_inverter_is_judged_only_on_days_it_has_energy(spark):
    daily = rows.daily(spark, [("2026-05-01", 10, "A"), ("2026-05-01", 40, "B"), ("2026-05-01", 9, "C"), ("2026-05-02", 30, "B"),
                               ("2026-05-02", None, "A"), ("2026-05-02", 99, "unrated")])
    devices = spark.createDataFrame([("A", rows.dec(5)), ("B", rows.dec(10)), ("C", rows.dec(3)), ("unrated", None)], DEVICES)
    got = {r["inverter_sn"]: (r["days"], r["energy_kwh"], r["expected_kwh"])
           for r in trends.peer_performance_by_month(daily, devices).collect()}
    assert got == {"A": (1, 10.0, 15.0), "B": (2, 70.0, 60.0), "C": (1, 9.0, 9.0)}


def test_degradation_compares_each_day_with_the_same_day_a_year_earlier(spark):
    """A makes 10 % less a year than B and C, which set the pace; 2024-02-29 and 2023 have no partner."""
    days = [("2024-02-29", 99), ("2024-03-01", 10), ("2024-03-02", 10), ("2024-03-03", 10), ("2025-03-01", 9), ("2025-03-02", 9), ("2025-03-03", 4),
            ("2025-03-04", 9), ("2026-03-02", 8.1), ("2023-02-28", 10)]
    daily = rows.daily(spark, [(day, energy, "A") for day, energy in days] + [(day, 20, name) for day, _ in days for name in "BC"])
    devices = spark.createDataFrame([(name, rows.dec(5)) for name in "ABC"], DEVICES)
    got = {r["inverter_sn"]: tuple(r)[1:] for r in trends.degradation_rate(daily, devices).collect()}
    assert got["A"] == pytest.approx((4, 0.9, 0.4, 0.9)) and got["B"] == (4, 1.0, 1.0, 1.0)


def test_trend_fills_silent_months_and_compares_whole_years(spark):
    daily = rows.daily(spark, [("2024-02-10", 100), ("2025-01-05", 20), ("2025-06-01", None), ("2026-01-31", 90)])
    got = {(r["year"], r["month"]): r for r in trends.lifetime_energy_trend(daily).collect()}
    assert len(got) == 24
    assert (got[2024, 12]["year_kwh"], got[2025, 1]["year_kwh"], got[2025, 2]["year_kwh"]) == (None, 120.0, 20.0)
    last = got[2026, 1]
    assert (last["lifetime_kwh"], last["year_kwh"], last["prior_year_kwh"], last["delta_pct"]) == (210.0, 90.0, 120.0, -25.0)
    assert (last["year_days"], got[2025, 6]["month_kwh"]) == (1, 0.0)


def test_self_consumption_spans_months_without_a_complete_reading(spark):
    log = _counters(spark, [("2026-01-30 12:00:00", 1, 100, 40, 10), ("2026-02-27 12:00:00", 1, 150, None, 12),
                            ("2026-03-02 12:00:00", 1, 160, 60, 20), ("2026-04-02 12:00:00", 1, 160, 60, 25)])
    march, april = trends.self_consumption_by_month(log).orderBy("month").collect()
    assert (march["since"], float(march["self_used_kwh"]), march["self_use_share"]) == (rows.ts("2026-01-30 12:00:00"), 40.0, 40 / 60)
    assert march["self_sufficiency"] == 0.8
    assert (april["self_use_share"], april["self_sufficiency"]) == (None, 0.0)


def test_a_string_that_falls_behind_shows_against_last_year(spark):
    """String 4 never reports; the third reading lacks string 2 and does not count."""
    log = [("2025-06-01 12:00:00", 100, 100, 200), ("2026-06-01 12:00:00", 100, 20, 100), ("2026-06-02 12:00:00", 900, None, 0),
           ("2026-06-03 12:00:00", 100, 30, 50), ("2026-07-01 12:00:00", 0, 0, 0)]
    out = []
    for time, *powers in log:
        values = dict.fromkeys(READINGS_SCHEMA.names) | {f"powerdc{i}": rows.dec(p) for i, p in enumerate(powers, 1)}
        out.append(tuple((values | {"inverter_sn": "INV1", "sn": "LOG1", "upload_time": rows.ts(time), "received_at": rows.RX}).values()))
    got = {tuple(r)[1:4]: tuple(r)[4:] for r in trends.string_losses_by_month(spark.createDataFrame(out, READINGS_SCHEMA)).collect()}
    assert len(got) == 9 and got[2026, 7, 1] == (1, None, None, None)
    assert got[2026, 6, 2] == (2, 0.125, 0.25, 0.5) and got[2026, 6, 1] == (2, 0.5, 0.25, 2.0) and got[2025, 6, 3] == (1, 0.5, None, None)


def test_outage_energy_comes_from_the_lifetime_counter(spark):
    log = _counters(spark, [("2026-01-01 10:00:00", 2, 102, 0, 0), ("2026-01-01 18:00:00", 5, None, 0, 0),
                            ("2026-01-04 08:00:00", None, 131, 0, 0), ("2026-01-04 09:00:00", 3, 133, 0, 0)])
    gap = trends.outage_energy(log).first()
    assert (gap["gap_start"], gap["gap_end"], gap["gap_days"]) == (rows.d("2026-01-02"), rows.d("2026-01-03"), 2)
    assert (gap["before_kwh"], gap["after_kwh"], gap["outage_kwh"]) == (102, 130, 28)


def _installation(spark, readings, stored, as_of):
    asked = rows.requests(spark, [("month", 2026, 6), ("month", 2025, 2), ("month", 2025, 13)])
    daily = daily_rollup(readings, ())
    days = series.month_days(stored, readings, daily, asked, as_of, ())
    out = export.month_reports(days, reports.month_summary(readings, daily, asked, as_of, ()), as_of, ())
    return {(r["year"], r["month"]): r for r in out.collect()}


def test_an_installation_reports_every_month_before_its_first_reading(spark):
    got = _installation(spark, rows.readings(spark, []), rows.daily(spark, []), dt.date(2026, 6, 7))
    assert {k: len(r["days"]) for k, r in got.items()} == {(2026, 6): 30, (2025, 2): 28}
    assert tuple(got[2026, 6]["summary"]) == (True, 0.0, 0.0, None, None, None, 0.0)
    assert tuple(got[2025, 2]["summary"]) == (False, 0.0, 0.0, None, None, None, None)


def test_an_installation_takes_the_largest_counter_of_a_day(spark):
    readings = rows.readings(spark, [("2026-06-07 12:00:00", 500, 6, "A"), ("2026-06-07 12:00:00", 700, 4, "B"),
                                     ("2026-06-02 12:00:00", 10, 3, "B")])
    stored = rows.daily(spark, [("2026-06-02", 3, "B"), ("2026-06-02", 2, "A"), ("2025-06-02", 8, "A"), ("2026-06-07", 50, "A")])
    june = _installation(spark, readings, stored, dt.date(2026, 6, 7))[2026, 6]
    days = {d["day"]: (d["kwh_this"], d["kwh_last_year"]) for d in june["days"]}
    assert (days[2], days[7], days[8]) == ((3.0, 8.0), (6.0, None), (None, None))
    assert (june["summary"]["total_kwh"], june["summary"]["current_power_w"], june["summary"]["today_kwh"]) == (9.0, 700.0, 6.0)


def test_a_day_series_without_a_date_shows_stored_values_only(spark):
    readings = rows.readings(spark, [("2026-06-07 12:00:00", 500, 6)])
    got = series.month_series(rows.daily(spark, [("2026-06-07", 9)]), readings, None,
                              rows.requests(spark, [("month", 2026, 6)]), None)
    assert {r["day"]: r["kwh_this"] for r in got.collect()}[7] == 9.0
