"""Data-health checks over readings, the registry and the stored rollup.

These find what the daily figures silently absorb: conflicting repeated keys, silent
or unregistered inverters, gaps, counter resets, readings too late for the nightly
refresh, days without a usable counter, wrong clocks, and stored days that drifted from
readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldlens.functions.dates import wall_clock_micros
from yieldlens.operators.medians import exact_median
from yieldlens.operators.readings import dedup_readings, with_day
from yieldlens.schemas import READING_COLUMNS, READING_KEY

# Slice width for ordered per-day scans: bounds one window partition by time, however
# many loggers an inverter has.
SLICE_MINUTES = 15


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def conflicting_sample_keys(readings: DataFrame) -> DataFrame:
    """Reading keys stored with more than one distinct version of their values.

    Rows are clustered once on the key; versions (all columns but ``received_at``,
    NULL equal to NULL) and then keys are aggregated on co-located rows.
    """
    value_cols = [c for c in READING_COLUMNS if c not in (*READING_KEY, "received_at")]
    versions = (readings.repartition(*READING_KEY)
                .groupBy(*READING_KEY, *value_cols)
                .agg(F.count(F.lit(1)).alias("_rows"), F.min("received_at").alias("_first_rx")))
    first = F.struct(F.col("_first_rx").alias("rx"), F.col("yield_today_kwh").isNull().alias("y_null"),
                     F.col("yield_today_kwh").alias("y"))
    keys = (versions.groupBy(*READING_KEY)
            .agg(F.sum("_rows").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("version_count"),
                 F.min("yield_today_kwh").alias("min_yield_today_kwh"),
                 F.max("yield_today_kwh").alias("max_yield_today_kwh"),
                 F.min("_first_rx").alias("first_received_at"),
                 F.min(first).alias("_kept")))
    return keys.where(F.col("version_count") >= 2).select(
        *READING_KEY, "row_count", "version_count", "min_yield_today_kwh", "max_yield_today_kwh",
        "first_received_at", F.col("_kept.y").alias("kept_yield_today_kwh"))


def silent_devices(devices: DataFrame, readings: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Active registered inverters with no reading in the ``days`` local days ending
    ``as_of``, with the last time they were heard from (on or before ``as_of``)."""
    window_start = as_of - dt.timedelta(days=days - 1)
    heard = (with_day(readings.select("inverter_sn", "upload_time"))
             .where(F.col("day") <= F.lit(as_of))
             .groupBy("inverter_sn")
             .agg(F.max("upload_time").alias("last_upload_time"),
                  F.max(F.col("day") >= F.lit(window_start)).alias("_recent")))
    active = devices.where((F.col("install_date") <= F.lit(as_of))
                           & (F.col("decommissioned_on").isNull()
                              | (F.col("decommissioned_on") > F.lit(as_of))))
    out = active.select("inverter_sn", "site_id").join(heard, "inverter_sn", "left")
    return out.where(F.col("_recent").isNull() | ~F.col("_recent")).select(
        "inverter_sn", "site_id", "last_upload_time",
        F.datediff(F.lit(as_of), F.to_date("last_upload_time")).cast("int").alias("days_silent"))


def _zone_names(spark: SparkSession) -> list[str]:
    """The names of time zones that Spark can convert to; a few hundred."""
    return list(spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()) + ["EST", "HST", "MST"]


def clock_offsets(readings: DataFrame, devices: DataFrame, max_minutes: int = 15) -> DataFrame:
    """Per registered inverter and month: how far its clock is from the time readings arrive.

    ``offset_s`` is the median of reading time less arrival time on the wall clock of the
    inverter's zone, so late arrivals do not count; usually readings arrive a few minutes after
    they are taken.  A clock is ``wrong`` if it is off by more than ``max_minutes``, as after a
    mistaken zone or a missed change to summer time.  Both are NULL if the zone's name is unknown.
    """
    # Of repeated readings the one received first counts, and nothing but its arrival matters.
    arrivals = readings.groupBy(*READING_KEY).agg(F.min("received_at").alias("received_at"))
    known = F.col("time_zone").isin(_zone_names(readings.sparkSession))
    zones = devices.select("inverter_sn", F.when(known, F.col("time_zone")).alias("zone"))
    arrived = F.unix_micros(F.from_utc_timestamp("received_at", F.col("zone")))
    offsets = arrivals.join(zones, "inverter_sn").select(
        "inverter_sn", F.year("upload_time").alias("year"), F.month("upload_time").alias("month"),
        F.isnotnull("zone").alias("known"),
        F.coalesce((wall_clock_micros(F.col("upload_time")) - arrived) / 1e6, F.lit(0.0)).alias("offset"))
    months = exact_median(offsets, ("inverter_sn", "year", "month", "known"), "offset", cell=10)
    offset = F.when(F.col("known"), F.col("median"))
    return months.select("inverter_sn", "year", "month", F.col("total").alias("readings"), offset.alias("offset_s"),
                         (F.abs(offset) > max_minutes * 60).alias("wrong"))


def missing_days(readings: DataFrame) -> DataFrame:
    """Runs of local days without a reading between each inverter's first and last
    reporting day."""
    days = with_day(readings.select("inverter_sn", "upload_time")).select("inverter_sn", "day").distinct()
    w = Window.partitionBy("inverter_sn").orderBy("day")
    gaps = days.withColumn("_prev", F.lag("day").over(w)).where(F.datediff("day", "_prev") > 1)
    return gaps.select("inverter_sn", F.date_add("_prev", 1).alias("gap_start"),
                       F.date_sub("day", 1).alias("gap_end"),
                       (F.datediff("day", "_prev") - 1).cast("int").alias("gap_days"))


def counter_reset_days(readings: DataFrame) -> DataFrame:
    """Device-days on which the daily counter dropped below the previous non-NULL
    reading of the same day (readings ordered by upload_time, then sn).

    Drops inside each time slice come from ``lag`` over that slice; a slice's first
    reading is then compared with the previous non-empty slice's last reading.  No
    window ever spans more than one slice of one device-day, or one device-day's
    slice summaries.
    """
    sliced = readings.withColumn(
        "_slice", F.floor((F.hour("upload_time") * 60 + F.minute("upload_time")) / SLICE_MINUTES).cast("int"))
    rows = (dedup_readings(with_day(sliced), ("yield_today_kwh",), cluster=("inverter_sn", "day", "_slice"))
            .where(F.col("yield_today_kwh").isNotNull()))
    in_slice = Window.partitionBy("inverter_sn", "day", "_slice").orderBy("upload_time", "sn")
    flagged = rows.withColumn("_drop", (F.col("yield_today_kwh")
                                        < F.lag("yield_today_kwh").over(in_slice)).cast("int"))
    pos = F.struct("upload_time", "sn")
    slices = (flagged.groupBy("inverter_sn", "day", "_slice")
              .agg(F.coalesce(F.sum("_drop"), F.lit(0)).alias("_drops"),
                   F.max("yield_today_kwh").alias("_max"),
                   F.min_by("yield_today_kwh", pos).alias("_first"),
                   F.max_by("yield_today_kwh", pos).alias("_last")))
    by_day = Window.partitionBy("inverter_sn", "day").orderBy("_slice")
    stitched = slices.withColumn(
        "_edge", F.coalesce((F.col("_first") < F.lag("_last").over(by_day)).cast("int"), F.lit(0)))
    days = (stitched.groupBy("inverter_sn", "day")
            .agg((F.sum("_drops") + F.sum("_edge")).cast("bigint").alias("drops"),
                 F.max("_max").alias("max_kwh"),
                 F.max_by("_last", "_slice").alias("last_kwh")))
    return days.where(F.col("drops") > 0)


def late_samples_beyond_lookback(readings: DataFrame, days: int = 35) -> DataFrame:
    """Device-days with readings whose local day is more than ``days`` before the UTC
    date they were received, so a nightly refresh with that lookback misses them."""
    deduped = dedup_readings(readings, ("received_at",))
    delay = F.datediff(utc_date(F.col("received_at")), F.col("day"))
    late = deduped.withColumn("_delay", delay).where(F.col("_delay") > days)
    return (late.groupBy("inverter_sn", "day")
            .agg(F.count(F.lit(1)).alias("late_readings"),
                 F.max("_delay").cast("int").alias("max_delay_days")))


def registry_mismatches(devices: DataFrame, readings: DataFrame) -> DataFrame:
    """Inverters reporting without registration, and registered ones never heard."""
    seen = (readings.groupBy("inverter_sn")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("upload_time").alias("first_upload_time"),
                 F.max("upload_time").alias("last_upload_time")))
    registered = devices.select("inverter_sn").distinct()
    unregistered = seen.join(registered, "inverter_sn", "left_anti").select(
        "inverter_sn", F.lit("unregistered").alias("kind"), "readings",
        "first_upload_time", "last_upload_time")
    never = registered.join(seen.select("inverter_sn"), "inverter_sn", "left_anti").select(
        "inverter_sn", F.lit("never_reported").alias("kind"), F.lit(0).cast("bigint").alias("readings"),
        F.lit(None).cast("timestamp_ntz").alias("first_upload_time"),
        F.lit(None).cast("timestamp_ntz").alias("last_upload_time"))
    return unregistered.unionByName(never)


def null_energy_days(readings: DataFrame) -> DataFrame:
    """Device-days with readings but no non-NULL energy counter."""
    deduped = dedup_readings(readings, ("yield_today_kwh", "ac_power_w"))
    days = (deduped.groupBy("inverter_sn", "day")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.count("yield_today_kwh").alias("_with_counter"),
                 F.count(F.when(F.col("ac_power_w").isNull(), True)).alias("power_nulls")))
    return days.where(F.col("_with_counter") == 0).select("inverter_sn", "day", "samples", "power_nulls")


def reading_cadence_by_month(readings: DataFrame) -> DataFrame:
    """Per inverter and month: deduplicated readings, reporting days, readings per
    reporting day and readings carrying a UTC time."""
    deduped = dedup_readings(readings, ("utc_time",))
    per_day = (deduped.groupBy("inverter_sn", "day")
               .agg(F.count(F.lit(1)).alias("_n"), F.count("utc_time").alias("_utc")))
    month = (per_day.groupBy("inverter_sn", F.year("day").alias("year"), F.month("day").alias("month"))
             .agg(F.sum("_n").cast("bigint").alias("readings"),
                  F.count(F.lit(1)).alias("reporting_days"),
                  F.sum("_utc").cast("bigint").alias("with_utc")))
    return month.select("inverter_sn", "year", "month", "readings", "reporting_days",
                        (F.col("readings") / F.col("reporting_days")).cast("double").alias("per_day"),
                        "with_utc")


def rollup_drift(fresh: DataFrame, stored: DataFrame, last_day: dt.date) -> DataFrame:
    """Device-days up to ``last_day`` whose stored energy differs from the readings.

    kinds: ``missing_in_store`` (only fresh), ``no_readings`` (only stored) and
    ``changed`` (energy differs, NULL equal to NULL).
    """
    f = fresh.where(F.col("day") <= F.lit(last_day)).select(
        "inverter_sn", "day", F.col("energy_kwh").alias("fresh_energy_kwh"),
        F.col("samples").alias("fresh_samples"), F.lit(True).alias("_f"))
    s = stored.where(F.col("day") <= F.lit(last_day)).select(
        "inverter_sn", "day", F.col("energy_kwh").alias("stored_energy_kwh"),
        F.col("samples").alias("stored_samples"), F.lit(True).alias("_s"))
    both = f.join(s, ["inverter_sn", "day"], "full")
    kind = (F.when(F.col("_s").isNull(), F.lit("missing_in_store"))
            .when(F.col("_f").isNull(), F.lit("no_readings"))
            .when(~F.col("stored_energy_kwh").eqNullSafe(F.col("fresh_energy_kwh")), F.lit("changed")))
    return both.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "inverter_sn", "day", "kind", "stored_energy_kwh", "fresh_energy_kwh",
        "stored_samples", "fresh_samples")


def stale_rollup_days(fresh: DataFrame, stored: DataFrame, as_of: dt.date, days: int = 35) -> DataFrame:
    """Stored device-days before the nightly window (older than ``as_of - days``) whose
    stored energy is below what the readings now give, or NULL where readings give a
    value: the nightly refresh never revisits them, only a backfill corrects them."""
    start = F.lit(as_of - dt.timedelta(days=days))
    s = stored.where(F.col("day") < start).select(
        "inverter_sn", "day", F.col("energy_kwh").alias("stored_energy_kwh"))
    f = fresh.where((F.col("day") < start) & F.col("energy_kwh").isNotNull()).select(
        "inverter_sn", "day", F.col("energy_kwh").alias("fresh_energy_kwh"))
    both = s.join(f, ["inverter_sn", "day"])
    stale = both.where(F.col("stored_energy_kwh").isNull()
                       | (F.col("stored_energy_kwh") < F.col("fresh_energy_kwh")))
    return stale.select("inverter_sn", "day", "stored_energy_kwh", "fresh_energy_kwh",
                        (F.col("fresh_energy_kwh") - F.coalesce(F.col("stored_energy_kwh"), F.lit(0)))
                        .cast("decimal(11,2)").alias("missing_kwh"))
