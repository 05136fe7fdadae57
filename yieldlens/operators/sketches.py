"""Approximate fleet statistics from mergeable sketches (HyperLogLog++, quantile
summaries), aggregated partially on every partition before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.operators.readings import local_day


def approx_active_devices_by_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct inverters reporting per local day (HLL++, ``rsd``)."""
    return (readings.select("inverter_sn", local_day().alias("day")).groupBy("day")
            .agg(F.approx_count_distinct("inverter_sn", rsd).cast("double").alias("approx_devices")))


def approx_daily_energy_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per calendar month: exact count and approximate median and 90th percentile of
    the non-NULL device-day energies (rank error about n / accuracy)."""
    values = daily.where(F.col("energy_kwh").isNotNull()).select(
        F.year("day").alias("year"), F.month("day").alias("month"),
        F.col("energy_kwh").cast("double").alias("e"))
    q = (values.groupBy("year", "month")
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx("e", [0.5, 0.9], accuracy).alias("_q")))
    return q.select("year", "month", "n", F.col("_q")[0].alias("p50_kwh"), F.col("_q")[1].alias("p90_kwh"))
