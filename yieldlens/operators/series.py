"""Day series read from the stored daily table.

A month series has one row per calendar day; a day without a stored value is NULL,
never 0.  The prior-year value is matched on month and day of month, so February 29
has no counterpart and last year's February 29 is off a 28-day axis.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.functions.dates import first_of_month, prior_year_same_day
from yieldlens.operators.energy import device_grid
from yieldlens.operators.periods import month_periods, rows_on_days
from yieldlens.operators.readings import readings_between
from yieldlens.operators.rollup import DEVICE, device_list


def scan_daily_span(daily_table: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Stored daily energy for the closed span ``[start, end]``.

    On a month-partitioned table the ``month_start`` bounds prune partitions.
    """
    df = daily_table.where(F.col("day").between(F.lit(start), F.lit(end)))
    if "month_start" in daily_table.columns:
        df = df.where(F.col("month_start").between(F.lit(start.replace(day=1)), F.lit(end)))
    return df.select("inverter_sn", "day", "energy_kwh")


def period_days(periods: DataFrame) -> DataFrame:
    """Every calendar date of each (year, month): year, month, day, date, prior_date."""
    first = first_of_month(F.col("year"), F.col("month"))
    days = periods.select("year", "month",
                          F.explode(F.sequence(first, F.last_day(first))).alias("date"))
    return days.select("year", "month", F.dayofmonth("date").alias("day"), "date",
                       prior_year_same_day(F.col("date")).alias("prior_date"))


def _stored_on(stored: DataFrame, dates: DataFrame, date_col: str) -> DataFrame:
    """Stored energies restricted to the dates a series needs (broadcast semi join)."""
    return rows_on_days(stored, dates.select(F.col(date_col).alias("day")))


def fill_month_days(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Every calendar day of each valid requested month per stored inverter."""
    days = period_days(month_periods(requests))
    grid = device_grid(stored.select("inverter_sn").distinct(), days)
    values = _stored_on(stored, days, "date").select(
        "inverter_sn", F.col("day").alias("date"), "energy_kwh")
    return (grid.join(values, ["inverter_sn", "date"], "left")
            .select("inverter_sn", "year", "month", "day", "date", "energy_kwh"))


def align_prior_year(stored: DataFrame) -> DataFrame:
    """Each stored day with the stored energy of the same month and day a year back."""
    prior = stored.select("inverter_sn", F.col("day").alias("prior_day"),
                          F.col("energy_kwh").alias("prior_energy_kwh"))
    base = stored.select("inverter_sn", "day", "energy_kwh",
                         prior_year_same_day(F.col("day")).alias("prior_day"))
    return base.join(prior, ["inverter_sn", "prior_day"], "left").select(
        "inverter_sn", "day", "energy_kwh", "prior_day", "prior_energy_kwh")


def live_day_energy(daily_live: DataFrame, as_of: dt.date, keys: tuple[str, ...] = DEVICE) -> DataFrame:
    """Non-NULL live energy of ``as_of`` per inverter (``keys``), from a rollup of readings."""
    return daily_live.where((F.col("day") == F.lit(as_of)) & F.col("energy_kwh").isNotNull()) \
        .select(*keys, F.col("energy_kwh").alias("live_kwh"))


def overlay_live_day(stored: DataFrame, readings_devices: DataFrame, daily_live: DataFrame,
                     as_of: dt.date) -> DataFrame:
    """For ``as_of``: stored energy, live energy, and the value shown (live wins,
    even when lower)."""
    devices = stored.select("inverter_sn").unionByName(device_list(readings_devices)).distinct()
    stored_today = readings_between(stored, (as_of, as_of)).select(
        "inverter_sn", F.col("energy_kwh").alias("stored_kwh"))
    return (devices.join(stored_today, "inverter_sn", "left")
            .join(live_day_energy(daily_live, as_of), "inverter_sn", "left")
            .select("inverter_sn", "stored_kwh", "live_kwh",
                    F.coalesce(F.col("live_kwh"), F.col("stored_kwh")).alias("shown_kwh")))


def _shown_days(stored: DataFrame, live: DataFrame | None, days: DataFrame, as_of: dt.date | None,
                keys: tuple[str, ...]) -> DataFrame:
    """Per inverter (``keys``) and month with any value: ``found``, a map from the day of the
    month to its energy and that of a year earlier.

    A stored day counts on its own date and on the same date a year later, so one pass over
    the stored table gives both.
    """
    wanted = days.select(F.col("date").alias("day")).unionByName(days.select(F.col("prior_date").alias("day")))
    day, kwh, none = F.col("day"), F.col("energy_kwh"), F.lit(None).cast("decimal(10,2)")
    next_year = F.when(~((F.month(day) == 2) & (F.dayofmonth(day) == 29)), F.add_months(day, 12))

    def entry(date, live, this, last):
        return F.struct(date.alias("date"), live.alias("live"), this.alias("this"), last.alias("last"))

    values = rows_on_days(stored, wanted).select(
        *keys, F.inline(F.array(entry(day, none, kwh, none), entry(next_year, none, none, kwh))))
    if live is not None:
        today = live_day_energy(live, as_of, keys)
        values = values.unionByName(today.select(*keys, F.lit(as_of).alias("date"), F.col("live_kwh").alias("live"),
                                                 none.alias("this"), none.alias("last")))
    by_date = values.groupBy(*keys, "date").agg(F.max("live").alias("live"), F.max("this").alias("this"),
                                                F.max("last").alias("last"))
    return (by_date.where("date is not null").groupBy(*keys, F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.map_from_entries(F.collect_list(F.struct(
                F.dayofmonth("date"), F.struct(F.coalesce("live", "this").cast("double").alias("kwh_this"),
                                               F.col("last").cast("double").alias("kwh_last_year"))))).alias("found")))


def month_days(stored: DataFrame, readings_devices: DataFrame, daily_live: DataFrame | None, requests: DataFrame,
               as_of: dt.date | None, keys: tuple[str, ...] = DEVICE) -> DataFrame:
    """Per inverter (``keys``) and valid requested month: ``days``, its day series in order.

    Each entry has the day of the month, the stored energy and that of the same day a year
    earlier; ``as_of`` shows the live value when the readings have one.  Without ``as_of``
    all values are stored ones.  With ``keys=()`` a day's energy is the largest of any
    inverter, and every month has a row even without data.
    """
    periods = month_periods(requests)
    live = None if as_of is None else daily_live
    found = _shown_days(stored, live, period_days(periods), as_of, keys)
    grid = device_grid(device_list(stored, readings_devices, keys=keys), periods)
    first = first_of_month(F.col("year"), F.col("month"))

    def entry(day):
        value = F.try_element_at("found", day)
        return F.struct(day.alias("day"), value["kwh_this"].alias("kwh_this"), value["kwh_last_year"].alias("kwh_last_year"))

    return (grid.join(found, [*keys, "year", "month"], "left")
            .select(*keys, "year", "month",
                    F.transform(F.sequence(F.lit(1), F.dayofmonth(F.last_day(first))), entry).alias("days")))


def month_series(stored: DataFrame, readings_devices: DataFrame, daily_live: DataFrame | None,
                 requests: DataFrame, as_of: dt.date | None, keys: tuple[str, ...] = DEVICE) -> DataFrame:
    """``month_days`` with one row per calendar day.  The series is not cut at ``as_of``."""
    return month_days(stored, readings_devices, daily_live, requests, as_of, keys).select(
        *keys, "year", "month", F.inline("days"))


def fleet_month_series(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Per valid requested month and calendar day: the fleet's stored energy against
    the same day a year earlier; NULL (never 0) when no inverter has a value."""
    days = period_days(month_periods(requests))
    by_day = (_stored_on(stored, days.select(F.col("date")).unionByName(
        days.select(F.col("prior_date").alias("date"))), "date")
        .groupBy("day").agg(F.sum("energy_kwh").cast("double").alias("kwh"),
                            F.count("energy_kwh").alias("n")))
    this = by_day.select(F.col("day").alias("date"), F.col("kwh").alias("kwh_this"),
                         F.col("n").alias("devices_this"))
    last = by_day.select(F.col("day").alias("prior_date"), F.col("kwh").alias("kwh_last_year"))
    return (days.join(this, "date", "left").join(last, "prior_date", "left")
            .select("year", "month", "day", "kwh_this", "kwh_last_year",
                    F.coalesce(F.col("devices_this"), F.lit(0)).cast("bigint").alias("devices_this")))
