"""Energy over periods, devices, sites and the fleet.

Every figure here sums *daily maxima* (``daily_rollup``), never raw readings.  Sums of
decimal(10,2) energies stay exact as decimals and become doubles only at the end.
Fleet and site totals add each inverter's own daily energy; taking one maximum across
the fleet would report the largest inverter instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldlens.functions.numeric import delta_pct
from yieldlens.functions.dates import prior_year_same_day
from yieldlens.operators.periods import month_periods, month_spans, span_days

SIDES = ("this", "last_year")


def _sum_kwh(col: str = "energy_kwh") -> F.Column:
    """Exact decimal sum of non-NULL energies as double, 0.0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("double")


def device_grid(devices: DataFrame, periods: DataFrame) -> DataFrame:
    """Every device paired with every period.

    The report surface returns one row per device and period, silent devices included,
    so this product is the output itself.  ``periods`` is a validated, bounded table
    (at most 1,212 month periods, or their 37,000-odd calendar days), so it is gathered
    once by a scalar subquery into one array and expanded beside each device row: no
    join and no shuffle of the device side.
    """
    fields = periods.columns
    bundle = periods.agg(F.collect_list(F.struct(*fields))).scalar()
    return devices.select(*devices.columns, F.inline(bundle))


def with_year_month(df: DataFrame, day: str = "day") -> DataFrame:
    return df.withColumn("year", F.year(day)).withColumn("month", F.month(day))


def period_energy(devices: DataFrame, daily: DataFrame, requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Energy per inverter (every one of ``devices``), valid month period and side.

    Device-days are tagged by a broadcast equi-join on ``day`` with the span-day table,
    then summed; devices without data in a span get 0.0 and 0 days.
    """
    spans = month_spans(month_periods(requests), as_of)
    tagged = daily.join(F.broadcast(span_days(spans, ["year", "month"])), "day")
    sums = (tagged.groupBy("inverter_sn", "year", "month", "side")
            .agg(F.sum("energy_kwh").alias("_kwh"), F.count("energy_kwh").alias("_days")))
    sides = spans.select("year", "month", F.explode(F.array(*[F.lit(s) for s in SIDES])).alias("side"))
    grid = device_grid(devices, sides)
    return (grid.join(sums, ["inverter_sn", "year", "month", "side"], "left")
            .select("inverter_sn", "year", "month", "side",
                    F.coalesce(F.col("_kwh"), F.lit(0)).cast("double").alias("energy_kwh"),
                    F.coalesce(F.col("_days"), F.lit(0)).cast("bigint").alias("days")))


def best_day_energy(devices: DataFrame, daily: DataFrame, requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Largest daily energy in each requested month's current span, per inverter."""
    spans = month_spans(month_periods(requests), as_of)
    this_days = span_days(spans, ["year", "month"]).where(F.col("side") == "this").drop("side")
    best = (daily.join(F.broadcast(this_days), "day")
            .groupBy("inverter_sn", "year", "month")
            .agg(F.max("energy_kwh").cast("double").alias("best_day_kwh")))
    grid = device_grid(devices, spans.select("year", "month"))
    return grid.join(best, ["inverter_sn", "year", "month"], "left")


def monthly_energy_by_device(daily: DataFrame) -> DataFrame:
    """Per inverter and calendar month: energy, days with energy, readings, peak."""
    return (with_year_month(daily).groupBy("inverter_sn", "year", "month")
            .agg(_sum_kwh().alias("energy_kwh"),
                 F.count("energy_kwh").alias("days_with_energy"),
                 F.sum("samples").cast("bigint").alias("samples"),
                 F.max("peak_acpower").alias("peak_acpower")))


def _with_last_year(df: DataFrame, keys: list[str], by_month: bool = True) -> DataFrame:
    """Attach the same period's energy a year earlier (0.0 if absent) and the delta."""
    prior = df.select(*keys, (F.col("year") + 1).alias("year"),
                      *(["month"] if by_month else []), F.col("energy_kwh").alias("last_year_kwh"))
    join_keys = [*keys, "year", *(["month"] if by_month else [])]
    out = df.join(prior, join_keys, "left").withColumn(
        "last_year_kwh", F.coalesce(F.col("last_year_kwh"), F.lit(0.0)))
    return out.withColumn("delta_pct", delta_pct(F.col("energy_kwh"), F.col("last_year_kwh")))


def monthly_yoy_by_device(daily: DataFrame) -> DataFrame:
    """Whole-month energy per inverter against the same month a year earlier."""
    monthly = monthly_energy_by_device(daily).select("inverter_sn", "year", "month", "energy_kwh")
    return _with_last_year(monthly, ["inverter_sn"]).select(
        "inverter_sn", "year", "month", "energy_kwh", "last_year_kwh", "delta_pct")


def yearly_energy_by_device(daily: DataFrame) -> DataFrame:
    """Per inverter and calendar year: energy, days with energy and best day."""
    return (daily.withColumn("year", F.year("day")).groupBy("inverter_sn", "year")
            .agg(_sum_kwh().alias("energy_kwh"),
                 F.count("energy_kwh").alias("days_with_energy"),
                 F.max("energy_kwh").cast("double").alias("best_day_kwh")))


def fleet_daily_energy(daily: DataFrame) -> DataFrame:
    """Fleet energy per local day: the sum of each inverter's own daily maximum."""
    return (daily.groupBy("day")
            .agg(_sum_kwh().alias("energy_kwh"),
                 F.count(F.lit(1)).alias("devices_reporting"),
                 F.count("energy_kwh").alias("devices_with_energy"),
                 F.max("energy_kwh").cast("double").alias("largest_device_kwh")))


def with_site(daily: DataFrame, devices: DataFrame) -> DataFrame:
    """Map each inverter to its registered site; unregistered ones get site_id NULL."""
    registry = devices.select("inverter_sn", "site_id")
    return daily.join(registry, "inverter_sn", "left")


def site_daily_energy(daily: DataFrame, devices: DataFrame) -> DataFrame:
    """Energy per site and local day, summing the site's inverters' daily maxima."""
    return (with_site(daily, devices).groupBy("site_id", "day")
            .agg(_sum_kwh().alias("energy_kwh"), F.count(F.lit(1)).alias("devices_reporting")))


def site_monthly_yoy(daily: DataFrame, devices: DataFrame) -> DataFrame:
    """Per site and calendar month: energy against the same month a year earlier.

    The prior-year join uses null-safe equality so the unregistered group (site_id
    NULL) compares with itself.
    """
    monthly = (with_year_month(with_site(daily, devices)).groupBy("site_id", "year", "month")
               .agg(_sum_kwh().alias("energy_kwh")))
    prior = monthly.select(F.col("site_id").alias("p_site"), (F.col("year") + 1).alias("p_year"),
                           F.col("month").alias("p_month"), F.col("energy_kwh").alias("last_year_kwh"))
    cond = (F.col("site_id").eqNullSafe(F.col("p_site")) & (F.col("year") == F.col("p_year"))
            & (F.col("month") == F.col("p_month")))
    out = monthly.join(prior, cond, "left").withColumn(
        "last_year_kwh", F.coalesce(F.col("last_year_kwh"), F.lit(0.0)))
    return out.select("site_id", "year", "month", "energy_kwh", "last_year_kwh",
                      delta_pct(F.col("energy_kwh"), F.col("last_year_kwh")).alias("delta_pct"))


def fleet_monthly_yoy(daily: DataFrame) -> DataFrame:
    """Fleet energy per calendar month against the same month a year earlier."""
    monthly = (with_year_month(daily).groupBy("year", "month")
               .agg(_sum_kwh().alias("energy_kwh"),
                    F.countDistinct("inverter_sn").alias("devices")))
    prior = monthly.select((F.col("year") + 1).alias("year"), "month",
                           F.col("energy_kwh").alias("last_year_kwh"))
    out = monthly.join(prior, ["year", "month"], "left").withColumn(
        "last_year_kwh", F.coalesce(F.col("last_year_kwh"), F.lit(0.0)))
    return out.select("year", "month", "energy_kwh", "last_year_kwh",
                      delta_pct(F.col("energy_kwh"), F.col("last_year_kwh")).alias("delta_pct"),
                      "devices")


def fleet_period_energy(daily: DataFrame, requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Fleet totals per valid month period, this span against last year's."""
    spans = month_spans(month_periods(requests), as_of)
    tagged = daily.join(F.broadcast(span_days(spans, ["year", "month"])), "day")
    sums = (tagged.groupBy("year", "month")
            .agg(F.sum(F.when(F.col("side") == "this", F.col("energy_kwh"))).alias("_this"),
                 F.sum(F.when(F.col("side") == "last_year", F.col("energy_kwh"))).alias("_last"),
                 F.countDistinct(F.when(F.col("energy_kwh").isNotNull(), F.col("inverter_sn")))
                 .alias("_devices")))
    out = spans.select("year", "month", F.col("is_current").alias("is_current_month")).join(
        sums, ["year", "month"], "left")
    this = F.coalesce(F.col("_this"), F.lit(0)).cast("double")
    last = F.coalesce(F.col("_last"), F.lit(0)).cast("double")
    return out.select("year", "month", "is_current_month", this.alias("total_kwh"),
                      last.alias("total_last_year_kwh"), delta_pct(this, last).alias("delta_pct"),
                      F.coalesce(F.col("_devices"), F.lit(0)).cast("bigint").alias("devices"))


def device_day_yoy(daily: DataFrame) -> DataFrame:
    """Every device-day against the same calendar day a year earlier."""
    prior = daily.select("inverter_sn", F.col("day").alias("prior_day"),
                         F.col("energy_kwh").alias("prior_energy_kwh"))
    base = daily.select("inverter_sn", "day", "energy_kwh",
                        prior_year_same_day(F.col("day")).alias("prior_day"))
    out = base.join(prior, ["inverter_sn", "prior_day"], "left")
    return out.select("inverter_sn", "day", "energy_kwh", "prior_day", "prior_energy_kwh",
                      (F.col("energy_kwh") - F.col("prior_energy_kwh")).cast("decimal(11,2)")
                      .alias("diff_kwh"))


def daily_energy_top_devices(daily: DataFrame, k: int = 3) -> DataFrame:
    """For every local day, the ``k`` inverters with the highest daily energy.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before the
    shuffle, so each day ships at most ``k`` rows per input partition.
    """
    w = Window.partitionBy("day").orderBy(F.col("energy_kwh").desc(), F.col("inverter_sn").asc())
    ranked = daily.where(F.col("energy_kwh").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), "inverter_sn", "energy_kwh")


def best_day_by_month(daily: DataFrame) -> DataFrame:
    """Per inverter and month: the best day's energy and the earliest date reaching it."""
    best = (with_year_month(daily.where(F.col("energy_kwh").isNotNull()))
            .groupBy("inverter_sn", "year", "month")
            .agg(F.max(F.struct(F.col("energy_kwh").alias("e"),
                                (-F.unix_date("day")).alias("neg_day"))).alias("_b")))
    return best.select("inverter_sn", "year", "month",
                       F.date_from_unix_date(-F.col("_b.neg_day")).alias("best_day"),
                       F.col("_b.e").alias("best_day_kwh"))
