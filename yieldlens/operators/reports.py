"""Per-inverter report figures: headline, month and year summaries.

Summaries read raw readings (through ``daily_rollup``) so they are current even before
the nightly rollup runs; the month series reads the stored daily table instead, so the
two can disagree until the next refresh.  Each report covers every inverter and every
requested period in one job: device-days are tagged with a broadcast span table and
reduced by conditional aggregation, instead of one query per span.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldlens.functions.dates import day_after_year_earlier
from yieldlens.functions.numeric import delta_pct
from yieldlens.operators.energy import device_grid
from yieldlens.operators.periods import (month_periods, month_spans, span_days, year_periods,
                                         year_spans)
from yieldlens.operators.readings import readings_between
from yieldlens.operators.rollup import DEVICE, attach, device_list, latest_reading


def current_power(readings: DataFrame, keys: tuple[str, ...] = DEVICE) -> DataFrame:
    """Per inverter (``keys``): power of the newest reading, as double."""
    return latest_reading(readings, keys).select(
        *keys, F.col("ac_power_w").cast("double").alias("current_power_w"))


def headline_days(readings: DataFrame, as_of: dt.date) -> DataFrame:
    """The readings a headline needs: this month through ``as_of`` and the same month a
    year earlier (a static range filter on each side)."""
    first = as_of.replace(day=1)
    prior_first = dt.date(first.year - 1, first.month, 1)
    prior_last = dt.date(prior_first.year, prior_first.month,
                         calendar.monthrange(prior_first.year, prior_first.month)[1])
    return readings_between(readings, (first, as_of), (prior_first, prior_last))


def headline_summary(readings: DataFrame, daily: DataFrame, as_of: dt.date,
                     keys: tuple[str, ...] = DEVICE) -> DataFrame:
    """Per inverter (``keys``) as of a date: current power, today's energy, month to
    date against the same span a year earlier, and the percent change.

    Today's energy and both month-to-date sums come from one conditional aggregate
    over the device-days; only the newest-reading lookup reads the readings again.
    ``daily`` needs only the days of the two month-to-date spans (see
    ``headline_days``); every inverter of ``readings`` gets a row.  With ``keys=()``
    (``daily`` rolled up with the same keys) the result is one row, even for empty
    input.
    """
    first = as_of.replace(day=1)
    this_span = (F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(as_of))
    last_start = F.add_months(F.lit(first), -12)
    last_span = (F.col("day") >= last_start) & (F.col("day") < day_after_year_earlier(F.lit(as_of)))
    mtd = (daily.groupBy(*keys)
           .agg(F.sum(F.when(this_span, F.col("energy_kwh"))).alias("_this"),
                F.sum(F.when(last_span, F.col("energy_kwh"))).alias("_last"),
                F.max(F.when(F.col("day") == F.lit(as_of), F.col("energy_kwh"))).alias("_today")))
    this = F.coalesce(F.col("_this"), F.lit(0)).cast("double")
    last = F.coalesce(F.col("_last"), F.lit(0)).cast("double")
    # The newest-reading aggregate has exactly one row per inverter in the readings, so it
    # doubles as the device list.
    rows = attach(current_power(readings, keys), mtd, keys)
    return (rows
            .select(*keys, "current_power_w",
                    F.coalesce(F.col("_today").cast("double"), F.lit(0.0)).alias("today_kwh"),
                    this.alias("month_to_date_kwh"), last.alias("month_to_date_last_year_kwh"),
                    delta_pct(this, last).alias("delta_pct")))


def fleet_headline_summary(headline: DataFrame) -> DataFrame:
    """The headline card for the whole fleet: each inverter's own figures summed (a
    fleet's energy is never one maximum across inverters), with the percent change of
    the summed month-to-date figures.  One row, also for an empty fleet."""
    this = F.coalesce(F.sum("month_to_date_kwh"), F.lit(0.0))
    last = F.coalesce(F.sum("month_to_date_last_year_kwh"), F.lit(0.0))
    totals = headline.agg(
        F.count(F.lit(1)).alias("devices"),
        F.count("current_power_w").alias("devices_with_power"),
        F.sum("current_power_w").alias("current_power_w"),
        F.coalesce(F.sum("today_kwh"), F.lit(0.0)).alias("today_kwh"),
        this.alias("month_to_date_kwh"), last.alias("month_to_date_last_year_kwh"))
    return totals.select("*", delta_pct(F.col("month_to_date_kwh"), F.col("month_to_date_last_year_kwh"))
                         .alias("delta_pct"))


def worst_yoy_devices(headline: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` inverters whose month-to-date energy fell most against last year.

    ``orderBy(...).limit(k)`` plans as a distributed top-k; only ``k`` rows reach the
    final ranking.
    """
    top = (headline.where(F.col("delta_pct").isNotNull())
           .orderBy(F.col("delta_pct").asc(), F.col("inverter_sn").asc()).limit(k))
    w = Window.orderBy(F.col("delta_pct").asc(), F.col("inverter_sn").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "inverter_sn", "delta_pct",
                      "month_to_date_kwh", "month_to_date_last_year_kwh")


def _span_sums(daily: DataFrame, spans: DataFrame, id_cols: list[str], as_of: dt.date,
               keys: tuple[str, ...]) -> DataFrame:
    """Per inverter (``keys``) and period: both span sums, the best day and as_of's energy, from
    one broadcast join of device-days with the bounded span-day table."""
    tagged = daily.join(F.broadcast(span_days(spans, id_cols)), "day")
    this_side = F.col("side") == "this"
    return (tagged.groupBy(*keys, *id_cols)
            .agg(F.sum(F.when(this_side, F.col("energy_kwh"))).alias("_this"),
                 F.sum(F.when(F.col("side") == "last_year", F.col("energy_kwh"))).alias("_last"),
                 F.max(F.when(this_side, F.col("energy_kwh"))).alias("_best"),
                 F.max(F.when(this_side & (F.col("day") == F.lit(as_of)), F.col("energy_kwh")))
                 .alias("_today")))


def month_summary(readings: DataFrame, daily: DataFrame, requests: DataFrame,
                  as_of: dt.date, keys: tuple[str, ...] = DEVICE) -> DataFrame:
    """Per inverter and valid requested month: totals against last year, delta, best
    day, and the live power and today figures for the current month only.

    Rows: every inverter in the readings times every period.  as_of lies in the
    current month's span, so its energy comes from the same span aggregate.  With
    ``keys=()`` (``daily`` rolled up with the same keys) there is one row per period, even
    without readings.
    """
    spans = month_spans(month_periods(requests), as_of)
    sums = _span_sums(daily, spans, ["year", "month"], as_of, keys)
    # One row per inverter in the readings, already carrying its current power.
    grid = device_grid(current_power(readings, keys),
                       spans.select("year", "month", F.col("is_current").alias("is_current_month")))
    this = F.coalesce(F.col("_this"), F.lit(0)).cast("double")
    last = F.coalesce(F.col("_last"), F.lit(0)).cast("double")
    current = F.col("is_current_month")
    return (grid.join(sums, [*keys, "year", "month"], "left")
            .select(*keys, "year", "month", "is_current_month",
                    this.alias("total_kwh"), last.alias("total_last_year_kwh"),
                    delta_pct(this, last).alias("delta_pct"),
                    F.col("_best").cast("double").alias("best_day_kwh"),
                    F.when(current, F.col("current_power_w")).alias("current_power_w"),
                    F.when(current, F.coalesce(F.col("_today").cast("double"), F.lit(0.0)))
                    .alias("today_kwh")))


def year_summary(readings: DataFrame, daily: DataFrame, requests: DataFrame, as_of: dt.date,
                 keys: tuple[str, ...] = DEVICE) -> DataFrame:
    """Per inverter and valid requested year: year to date (current year) or whole
    year against the same span of the prior year.  ``keys`` as in ``month_summary``."""
    spans = year_spans(year_periods(requests), as_of)
    sums = _span_sums(daily, spans, ["year"], as_of, keys)
    grid = device_grid(device_list(readings, keys=keys),
                       spans.select("year", F.col("is_current").alias("is_current_year")))
    this = F.coalesce(F.col("_this"), F.lit(0)).cast("double")
    last = F.coalesce(F.col("_last"), F.lit(0)).cast("double")
    return (grid.join(sums, [*keys, "year"], "left")
            .select(*keys, "year", "is_current_year", this.alias("ytd_kwh"),
                    last.alias("ytd_last_year_kwh"), delta_pct(this, last).alias("delta_pct")))
