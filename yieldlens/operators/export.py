"""The month report as one nested record per inverter and requested month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.operators.rollup import DEVICE

SUMMARY_FIELDS = ("is_current_month", "total_kwh", "total_last_year_kwh", "delta_pct",
                  "best_day_kwh", "current_power_w", "today_kwh")


def month_reports(days: DataFrame, summary: DataFrame, as_of: dt.date,
                  keys: tuple[str, ...] = DEVICE) -> DataFrame:
    """Put each device-period's day series (``series.month_days``) beside its summary.  Devices in the series without readings get the empty-input summary:
    totals 0.0, today 0.0 in the current month, everything else NULL."""
    current = (F.col("year") == as_of.year) & (F.col("month") == as_of.month)
    joined = days.join(summary, [*keys, "year", "month"], "left")
    filled = {
        "is_current_month": F.coalesce(F.col("is_current_month"), current),
        "total_kwh": F.coalesce(F.col("total_kwh"), F.lit(0.0)),
        "total_last_year_kwh": F.coalesce(F.col("total_last_year_kwh"), F.lit(0.0)),
        "delta_pct": F.col("delta_pct"),
        "best_day_kwh": F.col("best_day_kwh"),
        "current_power_w": F.col("current_power_w"),
        "today_kwh": F.when(F.col("is_current_month").isNull(),
                            F.when(current, F.lit(0.0))).otherwise(F.col("today_kwh")),
    }
    return joined.select(*keys, "year", "month", "days",
                         F.struct(*[filled[f].alias(f) for f in SUMMARY_FIELDS]).alias("summary"))


def write_month_reports(reports: DataFrame, path: str) -> None:
    """Write one JSON record per row, keeping NULL members as explicit nulls."""
    reports.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
