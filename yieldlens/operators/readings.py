"""Reading-level operators: deduplication, day columns and span scans.

A reading's key is ``(inverter_sn, sn, upload_time)``; the first row stored for a key
wins.  ``upload_time`` is local wall-clock time (timestamp_ntz), so its date is the
local day under any session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.schemas import READING_COLUMNS, READING_KEY


def local_day(upload_time: Column | str = "upload_time") -> Column:
    """Local calendar day of a wall-clock reading time."""
    return F.to_date(F.col(upload_time) if isinstance(upload_time, str) else upload_time)


def with_day(readings: DataFrame) -> DataFrame:
    """Add ``day`` (date of upload_time) unless the table already stores it."""
    if "day" in readings.columns:
        return readings
    return readings.withColumn("day", local_day())


def dedup_readings(readings: DataFrame, columns: list[str] | tuple[str, ...] = (),
                   cluster: tuple[str, ...] = ("inverter_sn", "day", "sn"), tasks: int | None = None) -> DataFrame:
    """One row per reading key: the row received first.

    Ties on ``received_at`` go to the smallest ``yield_today_kwh``, then the smallest
    ``ac_power_w``, NULLs last (any further requested column breaks remaining ties the
    same way).  Output: the key, ``day`` and the requested ``columns`` of the winning
    row.

    The input is clustered on ``cluster`` (by default ``(inverter_sn, day, sn)``) before
    the key aggregate.  That one shuffle serves both this dedup and any later
    per-device-day aggregate, whose partial aggregation then runs on co-located rows; a
    single logger's day is bounded by its polling rate, so no partition can grow with
    the fleet's hottest inverter.  A caller may cluster on other columns it has already
    derived from the reading key (all copies of a key then still meet), so that a
    following window or aggregate on those columns needs no second shuffle; such columns
    are kept in the output.  ``tasks`` fixes how many tasks share the rows; by default the
    session's settings do.
    """
    extra = [c for c in columns if c not in (*READING_KEY, "day", "received_at",
                                             "yield_today_kwh", "ac_power_w")]
    df = with_day(readings)
    order = F.struct(
        F.col("received_at").alias("received_at"),
        F.col("yield_today_kwh").isNull().alias("_y_null"),
        F.col("yield_today_kwh").alias("yield_today_kwh"),
        F.col("ac_power_w").isNull().alias("_p_null"),
        F.col("ac_power_w").alias("ac_power_w"),
        *[x for c in extra for x in (F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(c))],
    )
    derived = [c for c in cluster if c not in (*READING_KEY, "day")]
    first = ((df.repartition(tasks, *cluster) if tasks else df.repartition(*cluster))
               .groupBy("inverter_sn", "day", *derived, "sn", "upload_time")
               .agg(F.min(order).alias("_first")))
    wanted = ["received_at", "yield_today_kwh", "ac_power_w", *extra]
    keep = [c for c in wanted if c in columns]
    return first.select("inverter_sn", "sn", "upload_time", "day", *derived,
                        *[F.col(f"_first.{c}").alias(c) for c in keep])


def _midnight(day: dt.date) -> Column:
    """Local midnight of ``day`` as a timestamp_ntz literal (no time zone involved)."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def recent_samples(readings: DataFrame, as_of: dt.date, days: int = 35) -> DataFrame:
    """Readings from midnight of ``as_of - days`` on, with no upper bound.

    The lookback covers ``days + 1`` dates counting ``as_of``; readings dated after
    ``as_of`` are kept.  Filtering on the stored ``day`` column lets Parquet statistics
    and month partitions skip old data.
    """
    start = as_of - dt.timedelta(days=days)
    if "day" in readings.columns:
        out = readings.where(F.col("day") >= F.lit(start))
        if "month_start" in readings.columns:
            out = out.where(F.col("month_start") >= F.lit(start.replace(day=1)))
        return out.select(*[c for c in READING_COLUMNS if c in readings.columns])
    return readings.where(F.col("upload_time") >= _midnight(start))


def scan_samples_span(readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Raw readings of the half-open local-day span ``[start, end)``."""
    df = readings
    if "day" in df.columns:
        df = df.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end)))
        if "month_start" in df.columns:
            df = df.where((F.col("month_start") >= F.lit(start.replace(day=1)))
                          & (F.col("month_start") < F.lit(end)))
    else:
        df = df.where((F.col("upload_time") >= _midnight(start)) & (F.col("upload_time") < _midnight(end)))
    return df.select("inverter_sn", "sn", "upload_time", local_day().alias("day"),
                     "ac_power_w", "yield_today_kwh")


def readings_between(readings: DataFrame, *ranges: tuple[dt.date, dt.date]) -> DataFrame:
    """Readings whose local day lies in any of the closed ``(first, last)`` ranges.

    The ranges are static, so the filter reaches the scan: on ``upload_time`` for a
    plain readings table, on the stored ``day`` and ``month_start`` partitions for the
    history table.
    """
    cond = F.lit(False)
    for first, last in ranges:
        if "day" in readings.columns:
            part = F.col("day").between(F.lit(first), F.lit(last))
            if "month_start" in readings.columns:
                part = part & F.col("month_start").between(F.lit(first.replace(day=1)), F.lit(last))
        else:
            part = ((F.col("upload_time") >= _midnight(first))
                    & (F.col("upload_time") < _midnight(last + dt.timedelta(days=1))))
        cond = cond | part
    return readings.where(cond)
