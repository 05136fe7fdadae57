import datetime as dt


from tests import rows
from yieldlens.operators import reports, rollup, series
from yieldlens.operators.periods import month_periods, month_spans, validate_report_requests


def _summary(spark, readings, as_of):
    return reports.headline_summary(readings, rollup.daily_rollup(readings), as_of).first()


def test_month_series_pairs_days_with_last_year_and_keeps_gaps(spark):
    stored = rows.daily(spark, [("2025-11-30", 1.5), ("2024-11-30", 2.25), ("2025-11-08", 0), ("2024-11-17", 3.5),
                                ("2025-12-01", 44), ("2023-11-08", 55)])
    none = rows.readings(spark, [])
    series_of = series.month_series(stored, none.select("inverter_sn"), rollup.daily_rollup(none),
                                    rows.requests(spark, [("month", 2025, 11)]), dt.date(2026, 1, 20)).collect()
    got = {r["day"]: (r["kwh_this"], r["kwh_last_year"]) for r in series_of}
    known = {30: (1.5, 2.25), 8: (0.0, None), 17: (None, 3.5)}
    assert got == {day: known.get(day, (None, None)) for day in range(1, 31)}


def test_live_value_replaces_todays_stored_value_even_when_lower(spark):
    stored = rows.daily(spark, [("2026-06-07", 9)])
    r = rows.readings(spark, [("2026-06-07 16:00:00", 800, 4)])
    req = rows.requests(spark, [("month", 2026, 6)])
    got = {x["day"]: x["kwh_this"] for x in
           series.month_series(stored, r, rollup.daily_rollup(r), req, dt.date(2026, 6, 7)).collect()}
    assert got[7] == 4.0


def test_headline_counts_the_month_up_to_today(spark):
    r = rows.readings(spark, [("2025-08-31 17:00:00", 400, 90), ("2025-09-03 17:00:00", 410, 12.5),
                              ("2025-09-21 10:15:00", 1930, 3.25), ("2025-09-21 10:20:00", 1875, 3.5)])
    s = _summary(spark, r, dt.date(2025, 9, 21))
    assert (s["today_kwh"], s["current_power_w"], s["month_to_date_kwh"]) == (3.5, 1875.0, 16.0)


def test_headline_loss_against_last_year(spark):
    r = rows.readings(spark, [("2025-09-21 12:00:00", 55, 3), ("2024-09-02 12:00:00", 55, 7), ("2024-09-20 12:00:00", 55, 5),
                              ("2024-09-29 12:00:00", 55, 70)])
    s = _summary(spark, r, dt.date(2025, 9, 21))
    assert (s["month_to_date_kwh"], s["month_to_date_last_year_kwh"], s["delta_pct"]) == (3.0, 12.0, -75.0)


def test_month_summary_of_the_running_and_a_closed_month(spark):
    log = [("2025-09-04", 6), ("2025-09-21", 2), ("2024-09-04", 3), ("2024-09-25", 80), ("2025-02-11", 9), ("2025-02-27", 3),
           ("2024-02-29", 5), ("2024-02-01", 11)]
    r = rows.readings(spark, [(f"{day} 13:30:00", 640, energy) for day, energy in log])
    asked = rows.requests(spark, [("month", 2025, 2), ("month", 2025, 9)])
    got = {x["month"]: x for x in reports.month_summary(r, rollup.daily_rollup(r), asked, dt.date(2025, 9, 21)).collect()}
    running, closed = got[9], got[2]
    assert (running["is_current_month"], closed["is_current_month"]) == (True, False)
    assert (running["total_kwh"], running["total_last_year_kwh"], running["best_day_kwh"]) == (8.0, 3.0, 6.0)
    assert (running["today_kwh"], running["current_power_w"], running["delta_pct"]) == (2.0, 640.0, 166.7)
    assert (closed["total_kwh"], closed["total_last_year_kwh"], closed["best_day_kwh"]) == (12.0, 16.0, 9.0)
    assert (closed["today_kwh"], closed["current_power_w"], closed["delta_pct"]) == (None, None, -25.0)


def test_year_summary_to_date_and_of_a_closed_year(spark):
    log = [("2025-01-31", 14), ("2025-09-21", 6), ("2024-04-02", 10), ("2024-09-22", 30), ("2023-07-07", 50)]
    r = rows.readings(spark, [(f"{day} 13:30:00", 640, energy) for day, energy in log])
    asked = rows.requests(spark, [("year", 2024, None), ("year", 2025, None)])
    got = {x["year"]: x for x in reports.year_summary(r, rollup.daily_rollup(r), asked, dt.date(2025, 9, 21)).collect()}
    assert (got[2025]["ytd_kwh"], got[2025]["ytd_last_year_kwh"], got[2025]["delta_pct"]) == (20.0, 10.0, 100.0)
    assert (got[2024]["ytd_kwh"], got[2024]["ytd_last_year_kwh"], got[2024]["delta_pct"]) == (40.0, 50.0, -20.0)


def test_leap_day_spans_and_series(spark):
    energies = [("2023-02-28", 1), ("2023-03-01", 50), ("2024-02-28", 2), ("2024-02-29", 4), ("2025-02-28", 3)]
    r = rows.readings(spark, [(f"{day} 12:00:00", 1, e) for day, e in energies])
    daily = rollup.daily_rollup(r)
    feb24 = reports.month_summary(r, daily, rows.requests(spark, [("month", 2024, 2)]), dt.date(2024, 2, 29)).first()
    assert (feb24["total_kwh"], feb24["total_last_year_kwh"]) == (6.0, 1.0)
    feb25 = rows.requests(spark, [("month", 2025, 2)])
    on_28 = reports.month_summary(r, daily, feb25, dt.date(2025, 2, 28)).first()
    on_mar1 = reports.month_summary(r, daily, feb25, dt.date(2025, 3, 1)).first()
    assert (on_28["total_kwh"], on_28["total_last_year_kwh"]) == (3.0, 2.0)
    assert (on_mar1["total_kwh"], on_mar1["total_last_year_kwh"]) == (3.0, 6.0)
    stored = rows.daily(spark, energies)
    s24 = {x["day"]: x for x in series.month_series(stored, r, daily, rows.requests(spark, [("month", 2024, 2)]),
                                                    dt.date(2026, 1, 1)).collect()}
    assert len(s24) == 29 and (s24[29]["kwh_this"], s24[29]["kwh_last_year"]) == (4.0, None)
    s25 = series.month_series(stored, r, daily, feb25, dt.date(2026, 1, 1)).collect()
    assert len(s25) == 28


def test_invalid_requests_are_rejected_before_any_date(spark):
    req = rows.requests(spark, [("month", 2026, 13), ("month", 1500, 6), ("year", 1500, None),
                                ("Month", 2026, 1), ("month", 2026, None), ("year", None, None)])
    got = [(x["valid"], x["reject_reason"], x["year"]) for x in validate_report_requests(req).orderBy("request_id").collect()]
    assert got == [(False, "bad_month", 2026), (False, "bad_year", 1500), (False, "bad_year", 1500),
                   (False, "bad_kind", 2026), (False, "bad_month", 2026), (True, None, 2026)]
    assert month_spans(month_periods(req), dt.date(2026, 6, 10)).count() == 0


def test_empty_readings_give_no_device_rows(spark):
    r = rows.readings(spark, [])
    assert reports.headline_summary(r, rollup.daily_rollup(r), dt.date(2026, 6, 10)).count() == 0


def test_without_keys_empty_input_still_gives_one_row(spark):
    r = rows.readings(spark, [])
    out = reports.headline_summary(r, rollup.daily_rollup(r, keys=()), dt.date(2026, 6, 10), keys=()).collect()
    assert len(out) == 1
    assert (out[0]["current_power_w"], out[0]["today_kwh"], out[0]["month_to_date_kwh"], out[0]["delta_pct"]) == \
        (None, 0.0, 0.0, None)


def test_without_keys_matches_the_single_device_view(spark):
    r = rows.readings(spark, [("2026-06-10 16:00:00", 800, 10), ("2025-06-05 16:00:00", 800, 8)])
    s = reports.headline_summary(r, rollup.daily_rollup(r, keys=()), dt.date(2026, 6, 10), keys=()).first()
    assert (s["current_power_w"], s["today_kwh"], s["delta_pct"]) == (800.0, 10.0, 25.0)
