"""Daily rollup and the live figures read straight from readings.

The inverter's ``yield_today_kwh`` counter resets at local midnight, so a day's energy
is the day's *largest* counter value, and a longer period's energy is the sum of those
daily maxima.  Raw readings are never summed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.operators.readings import dedup_readings, readings_between

DAILY_ROLLUP_COLUMNS = ("inverter_sn", "day", "energy_kwh", "peak_acpower", "samples")

# Grouping keys of the device-level figures.  Every operator taking ``keys`` also
# accepts ``()``: the whole table then counts as one device, so a day's energy is the
# largest counter of any device that day (the single-inverter view), not a fleet total.
DEVICE = ("inverter_sn",)


def attach(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Left-join ``right`` on ``keys``; with no keys both sides hold one row, and the
    right side's columns are attached as scalar subqueries instead of a join."""
    if keys:
        return left.join(right, list(keys), "left")
    return left.select("*", *[right.select(c).scalar().alias(c) for c in right.columns])


def daily_rollup(readings: DataFrame, keys: tuple[str, ...] = DEVICE) -> DataFrame:
    """Per inverter (``keys``) and local day: largest counter, largest power, reading
    count.

    Readings are deduplicated on their key first (first received wins).  NULL measures
    are ignored by the maxima but still counted in ``samples``; a day whose counters are
    all NULL gets a NULL energy instead of failing.  The two maxima may come from
    different readings, and a counter that drops mid-day is not repaired.
    """
    deduped = dedup_readings(readings, ("yield_today_kwh", "ac_power_w"))
    return (deduped.groupBy(*keys, "day")
            .agg(F.max("yield_today_kwh").alias("energy_kwh"),
                 F.max("ac_power_w").alias("peak_acpower"),
                 F.count(F.lit(1)).alias("samples")))


def device_list(*frames: DataFrame, keys: tuple[str, ...] = DEVICE) -> DataFrame:
    """Distinct ``keys`` over one or more tables (partial-aggregated); one empty row
    when there are no keys."""
    if not keys:
        return frames[0].sparkSession.range(1).select()
    out = None
    for df in frames:
        ids = df.select(*keys)
        out = ids if out is None else out.unionByName(ids)
    return out.distinct()


def day_energy(readings: DataFrame, day: dt.date, keys: tuple[str, ...] = DEVICE) -> DataFrame:
    """Live energy of one local day per inverter; NULL for inverters silent that day.

    Only that day's readings are deduplicated and aggregated; every inverter found in
    the readings gets a row.
    """
    on_day = readings_between(readings, (day, day))
    energy = (dedup_readings(on_day, ("yield_today_kwh",))
              .groupBy(*keys).agg(F.max("yield_today_kwh").alias("energy_kwh")))
    return attach(device_list(readings, keys=keys), energy, keys)


def newest_reading_struct() -> F.Column:
    """Ordering struct whose maximum is a device's newest reading.

    Largest ``(upload_time, sn)`` first, then the inverter's serial; among rows repeating that key, the row received
    first (smallest ``received_at``, then smallest counter and power, NULLs last).  The
    last field carries the power of the chosen row.
    """
    return F.struct(
        F.col("upload_time").alias("upload_time"),
        F.col("sn").alias("sn"),
        F.col("inverter_sn").alias("inverter_sn"),
        (-F.unix_micros("received_at")).alias("neg_received"),
        F.col("yield_today_kwh").isNotNull().alias("y_present"),
        (-F.col("yield_today_kwh")).alias("neg_y"),
        F.col("ac_power_w").isNotNull().alias("p_present"),
        (-F.col("ac_power_w")).alias("neg_p"),
        F.col("ac_power_w").alias("ac_power_w"),
    )


def latest_reading(readings: DataFrame, keys: tuple[str, ...] = DEVICE) -> DataFrame:
    """Each inverter's (``keys``) newest reading over all history and its AC power.

    One aggregate with map-side partial aggregation: a hot inverter collapses to one
    row per input partition before the shuffle.  A NULL power on the newest reading
    stays NULL; readings dated in the future count.
    """
    newest = (readings.groupBy(*keys)
              .agg(F.max(newest_reading_struct()).alias("_n")))
    return newest.select(*keys, F.col("_n.upload_time").alias("upload_time"),
                         F.col("_n.sn").alias("sn"), F.col("_n.ac_power_w").alias("ac_power_w"))
