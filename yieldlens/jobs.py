"""Ready-to-run jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables (``readings``,
``daily_yield``, ``devices``, ``report_requests``, ``payload_lines``,
``login_attempts``) and returns the job's result as a DataFrame, with the job's usual
parameters as keyword defaults.  Scans are projected to the columns a job uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from yieldlens.operators import (attempts, battery, breaks, campaigns, energy, export, health, ingest, intervals, merge, periods,
                                 readings as rd, reports, rollup, series, sketches, trends)
from yieldlens.schemas import READING_COLUMNS, READING_KEY
from yieldlens.sources.tables import read_table

# Usual parameters: the reporting date, the rollup's lookback and the nightly run time.
AS_OF = dt.date(2026, 12, 31)
OVERLAY_AS_OF = dt.date(2026, 12, 20)
LOOKBACK_DAYS = 35
RUN_TS = dt.datetime(2027, 1, 1, 0, 30, 0, tzinfo=dt.timezone.utc)

ROLLUP_INPUT = ("inverter_sn", "sn", "upload_time", "ac_power_w", "yield_today_kwh", "received_at")
DAILY_STORED = ("inverter_sn", "day", "energy_kwh", "peak_acpower", "samples", "updated_at")


def _with_layout(spark: SparkSession, tables_dir: str, name: str, columns) -> DataFrame:
    """``columns`` of a table and, where it stores them, the day and month that let date filters
    skip partitions and row groups."""
    table = read_table(spark, tables_dir, name)
    layout = [c for c in ("day", "month_start") if c in table.columns and c not in columns]
    return table.select(*columns, *layout)


def _readings(spark: SparkSession, tables_dir: str, columns=ROLLUP_INPUT) -> DataFrame:
    return _with_layout(spark, tables_dir, "readings", columns)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.daily_rollup(_readings(spark, tables_dir))


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _with_layout(spark, tables_dir, "daily_yield", DAILY_STORED)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_requests", ("request_id", "kind", "year", "month", "as_of"))


# Rollup and live figures ------------------------------------------------------------

def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(spark, tables_dir)


def day_energy(spark: SparkSession, tables_dir: str, day: dt.date = AS_OF) -> DataFrame:
    return rollup.day_energy(_readings(spark, tables_dir), day)


def latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup.latest_reading(_readings(spark, tables_dir))


def recent_samples(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                   days: int = LOOKBACK_DAYS) -> DataFrame:
    return rd.recent_samples(_readings(spark, tables_dir, READING_COLUMNS), as_of, days)


def scan_samples_span(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2026, 6, 1),
                      end: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    return rd.scan_samples_span(_readings(spark, tables_dir), start, end)


def scan_daily_span(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2025, 6, 1),
                    end: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    return series.scan_daily_span(_stored(spark, tables_dir), start, end)


# Periods ------------------------------------------------------------------------------

def validate_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.validate_report_requests(_requests(spark, tables_dir))


def month_spans(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return periods.month_spans(periods.month_periods(_requests(spark, tables_dir)), as_of)


def year_spans(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return periods.year_spans(periods.year_periods(_requests(spark, tables_dir)), as_of)


def assign_period_spans(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    requests = _requests(spark, tables_dir)
    daily = rollup.daily_rollup(periods.readings_in_all_spans(_readings(spark, tables_dir), requests, as_of))
    return periods.assign_period_spans(daily, requests, as_of)


# Energy ---------------------------------------------------------------------------------

def _span_rollup(readings: DataFrame, requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily rollup of only the days of the requested month spans."""
    return rollup.daily_rollup(periods.readings_in_month_spans(readings, requests, as_of))


def period_energy(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    r, requests = _readings(spark, tables_dir), _requests(spark, tables_dir)
    return energy.period_energy(rollup.device_list(r), _span_rollup(r, requests, as_of), requests, as_of)


def best_day_energy(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    r, requests = _readings(spark, tables_dir), _requests(spark, tables_dir)
    return energy.best_day_energy(rollup.device_list(r), _span_rollup(r, requests, as_of), requests, as_of)


def monthly_energy_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.monthly_energy_by_device(_daily(spark, tables_dir))


def monthly_yoy_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.monthly_yoy_by_device(_daily(spark, tables_dir))


def yearly_energy_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.yearly_energy_by_device(_daily(spark, tables_dir))


def fleet_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.fleet_daily_energy(_daily(spark, tables_dir))


def site_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.site_daily_energy(_daily(spark, tables_dir), read_table(spark, tables_dir, "devices"))


def site_monthly_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.site_monthly_yoy(_daily(spark, tables_dir), read_table(spark, tables_dir, "devices"))


def fleet_monthly_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.fleet_monthly_yoy(_daily(spark, tables_dir))


def fleet_period_energy(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    r, requests = _readings(spark, tables_dir), _requests(spark, tables_dir)
    return energy.fleet_period_energy(_span_rollup(r, requests, as_of), requests, as_of)


def device_day_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.device_day_yoy(_daily(spark, tables_dir))


def daily_energy_top_devices(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return energy.daily_energy_top_devices(_daily(spark, tables_dir), k)


def best_day_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return energy.best_day_by_month(_daily(spark, tables_dir))


# Reports --------------------------------------------------------------------------------

def headline_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    r = _readings(spark, tables_dir)
    return reports.headline_summary(r, rollup.daily_rollup(reports.headline_days(r, as_of)), as_of)


def fleet_headline_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.fleet_headline_summary(headline_summary(spark, tables_dir, as_of))


def worst_yoy_devices(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                      k: int = 10) -> DataFrame:
    return reports.worst_yoy_devices(headline_summary(spark, tables_dir, as_of), k)


def month_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    r, requests = _readings(spark, tables_dir), _requests(spark, tables_dir)
    return reports.month_summary(r, _span_rollup(r, requests, as_of), requests, as_of)


def year_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    r, requests = _readings(spark, tables_dir), _requests(spark, tables_dir)
    daily = rollup.daily_rollup(periods.readings_in_year_spans(r, requests, as_of))
    return reports.year_summary(r, daily, requests, as_of)


def installation_month_reports(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The month report with all inverters taken as one installation; every requested month
    has a row, also before the first reading."""
    r, requests = _readings(spark, tables_dir), _requests(spark, tables_dir)
    live = rollup.daily_rollup(rd.readings_between(r, (as_of, as_of)), ())
    daily = rollup.daily_rollup(periods.readings_in_month_spans(r, requests, as_of), ())
    return export.month_reports(series.month_days(_stored(spark, tables_dir), r, live, requests, as_of, ()),
                                reports.month_summary(r, daily, requests, as_of, ()), as_of, ())


def installation_year_reports(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The year report with all inverters taken as one installation."""
    r, requests = _readings(spark, tables_dir), _requests(spark, tables_dir)
    daily = rollup.daily_rollup(periods.readings_in_year_spans(r, requests, as_of), ())
    return reports.year_summary(r, daily, requests, as_of, ())


# Trends -------------------------------------------------------------------------------

COUNTERS = (*ROLLUP_INPUT, "yield_total_kwh")


def peer_performance_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.peer_performance_by_month(
        _daily(spark, tables_dir), read_table(spark, tables_dir, "devices", ("inverter_sn", "capacity_kw")))


def performance_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breaks.performance_breaks(
        _daily(spark, tables_dir), read_table(spark, tables_dir, "devices", ("inverter_sn", "capacity_kw")))


def degradation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.degradation_rate(
        _daily(spark, tables_dir), read_table(spark, tables_dir, "devices", ("inverter_sn", "capacity_kw")))


def string_losses_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.string_losses_by_month(_readings(spark, tables_dir, READING_COLUMNS))


def clock_offsets(spark: SparkSession, tables_dir: str, max_minutes: int = 15) -> DataFrame:
    return health.clock_offsets(
        read_table(spark, tables_dir, "readings", (*READING_KEY, "received_at")),
        read_table(spark, tables_dir, "devices", ("inverter_sn", "time_zone")), max_minutes)


def battery_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return battery.battery_cycles(_readings(spark, tables_dir, (*battery.CHARGE_INPUT, "received_at")))


def energy_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intervals.energy_by_interval(_readings(spark, tables_dir))


def lifetime_energy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.lifetime_energy_trend(_daily(spark, tables_dir))


def self_consumption_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.self_consumption_by_month(
        _readings(spark, tables_dir, (*COUNTERS, "feedin_energy", "consume_energy")))


def outage_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.outage_energy(_readings(spark, tables_dir, COUNTERS))


# Stored series ------------------------------------------------------------------------

def fill_month_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.fill_month_days(_stored(spark, tables_dir), _requests(spark, tables_dir))


def align_prior_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.align_prior_year(_stored(spark, tables_dir))


def _live_rollup(readings: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily rollup of the readings of ``as_of`` alone (its live figures)."""
    return rollup.daily_rollup(rd.readings_between(readings, (as_of, as_of)))


def overlay_live_day(spark: SparkSession, tables_dir: str, as_of: dt.date = OVERLAY_AS_OF) -> DataFrame:
    r = _readings(spark, tables_dir)
    return series.overlay_live_day(_stored(spark, tables_dir), r, _live_rollup(r, as_of), as_of)


def month_series(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    r = _readings(spark, tables_dir)
    return series.month_series(_stored(spark, tables_dir), r, _live_rollup(r, as_of),
                               _requests(spark, tables_dir), as_of)


def fleet_month_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.fleet_month_series(_stored(spark, tables_dir), _requests(spark, tables_dir))


# Ingest -------------------------------------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payload_lines", ("line", "received_at", "source_file"))


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_payloads(_lines(spark, tables_dir)).select(
        "line", "received_at", "source_file", "valid_json", "success_raw", "exception", "code", "result")


def classify_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.classify_payloads(_lines(spark, tables_dir))


def project_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.project_samples(_lines(spark, tables_dir))


def quarantined_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.quarantined_payloads(_lines(spark, tables_dir))


def append_new_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings an ingest run would append (the run itself is plans.ingest)."""
    return ingest.append_new_samples(_lines(spark, tables_dir),
                                     _readings(spark, tables_dir, READING_KEY))


def ingest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    existing = _readings(spark, tables_dir, READING_KEY)
    return ingest.outcome_counts(ingest.line_outcomes(_lines(spark, tables_dir), existing))


# Data health --------------------------------------------------------------------------

def conflicting_sample_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.conflicting_sample_keys(read_table(spark, tables_dir, "readings", READING_COLUMNS))


def silent_devices(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    return health.silent_devices(read_table(spark, tables_dir, "devices"), _readings(spark, tables_dir),
                                 as_of, days)


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.missing_days(_readings(spark, tables_dir))


def counter_reset_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.counter_reset_days(_readings(spark, tables_dir))


def late_samples_beyond_lookback(spark: SparkSession, tables_dir: str, days: int = LOOKBACK_DAYS) -> DataFrame:
    return health.late_samples_beyond_lookback(_readings(spark, tables_dir), days)


def registry_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.registry_mismatches(read_table(spark, tables_dir, "devices"), _readings(spark, tables_dir))


def null_energy_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.null_energy_days(_readings(spark, tables_dir))


def reading_cadence_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.reading_cadence_by_month(
        _readings(spark, tables_dir, (*ROLLUP_INPUT, "utc_time")))


def rollup_drift(spark: SparkSession, tables_dir: str, last_day: dt.date = OVERLAY_AS_OF) -> DataFrame:
    return health.rollup_drift(_daily(spark, tables_dir), _stored(spark, tables_dir), last_day)


def stale_rollup_days(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                      days: int = LOOKBACK_DAYS) -> DataFrame:
    return health.stale_rollup_days(_daily(spark, tables_dir), _stored(spark, tables_dir), as_of, days)


# Sign-in attempts -----------------------------------------------------------------------

def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "login_attempts", ("attempt_id", "client", "ts", "ok"))


def trailing_failures(spark: SparkSession, tables_dir: str, window_seconds: int = 900,
                      limit: int = 5) -> DataFrame:
    return attempts.trailing_failures(_attempts(spark, tables_dir), window_seconds, limit)


def throttle_decisions(spark: SparkSession, tables_dir: str, window_seconds: int = 900,
                       limit: int = 5) -> DataFrame:
    return attempts.throttle_decisions(_attempts(spark, tables_dir), window_seconds, limit)


def blocked_clients_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempts.blocked_clients_summary(throttle_decisions(spark, tables_dir))


def approx_top_failing_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempts.top_failing_clients(_attempts(spark, tables_dir))


def sign_in_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.sign_in_campaigns(_attempts(spark, tables_dir))


# Sketches -----------------------------------------------------------------------------

def approx_active_devices_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_active_devices_by_day(_readings(spark, tables_dir, ("inverter_sn", "upload_time")))


def approx_daily_energy_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_daily_energy_quantiles(_daily(spark, tables_dir))


# Daily table merge and export ------------------------------------------------------

def upsert_daily(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The stored daily table merged with a full-history rollup, with each row's action."""
    return merge.upsert_daily(_stored(spark, tables_dir), _daily(spark, tables_dir), run_ts)


def rollup_changes(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                   days: int = LOOKBACK_DAYS, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Action counts a nightly refresh would produce (the refresh itself is
    plans.daily_table.refresh_daily, which returns the same counts)."""
    fresh = rollup.daily_rollup(rd.recent_samples(_readings(spark, tables_dir), as_of, days))
    return merge.rollup_changes(merge.upsert_daily(_stored(spark, tables_dir), fresh, run_ts))


def export_month_reports(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Nested month reports; plans write them with export.write_month_reports."""
    r = _readings(spark, tables_dir)
    requests = _requests(spark, tables_dir)
    stored = _stored(spark, tables_dir)
    return export.month_reports(series.month_days(stored, r, _live_rollup(r, as_of), requests, as_of),
                                reports.month_summary(r, _span_rollup(r, requests, as_of), requests, as_of),
                                as_of)
