"""Streaming daily rollup with late-data correction.

Readings carry local wall-clock times; they are mapped to an instant whose UTC clock
reads the same, so one-day event-time windows are exactly local days under any
session time zone.  A 36-day watermark bounds the state, which holds the readings of each
logger's open days.  Update mode emits the full figures of every changed logger-day, which
each micro-batch merges into a month-partitioned daily table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldlens.plans.daily_table import finish_interrupted_write, read_daily_table, write_daily_months
from yieldlens.plans.journal import finish_replacing, replace_safely
from yieldlens.operators.merge import upsert_daily
from yieldlens.sources.tables import exists
from yieldlens.streaming.batches import each_batch

LATENESS = "36 days"


def wall_clock_instant(ntz: Column) -> Column:
    """The instant whose UTC rendering equals a wall-clock timestamp_ntz."""
    return F.make_timestamp(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz),
                            F.date_part(F.lit("SECOND"), ntz), F.lit("UTC"))


def logger_days_stream(readings: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming energy, peak power and reading count per inverter, logger and local day.

    The state of a logger's day is its set of readings, which the polling rate bounds.  Of the
    rows of one reading the first received counts, in whatever order and batches they arrive.
    """
    row = F.struct("upload_time", "received_at", F.col("yield_today_kwh").isNull().alias("no_counter"),
                   "yield_today_kwh", F.col("ac_power_w").isNull().alias("no_power"), "ac_power_w")
    days = (readings.withColumn("event_time", wall_clock_instant(F.col("upload_time")))
            .withWatermark("event_time", lateness)
            .groupBy("inverter_sn", "sn", F.window("event_time", "1 day").alias("w"))
            .agg(F.sort_array(F.collect_set(row)).alias("_rows")))
    firsts = F.filter("_rows", lambda r, i: (i == 0) | (
        r["upload_time"] != F.get(F.col("_rows"), i - 1)["upload_time"]))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / F.lit(86400)).cast("int"))
    return days.withColumn("_firsts", firsts).select(
        "inverter_sn", "sn", day.alias("day"),
        F.array_max(F.col("_firsts.yield_today_kwh")).alias("energy_kwh"),
        F.array_max(F.col("_firsts.ac_power_w")).alias("peak_acpower"),
        F.size("_firsts").cast("bigint").alias("samples"))


def _overwrite_logger_months(rows: DataFrame, path: str) -> None:
    (rows.repartitionByRange("month_start", "day", "inverter_sn", "sn")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month_start").parquet(path))


def _merge_logger_days(fresh: DataFrame, path: str) -> DataFrame:
    """Put new figures of logger-days into their table; returns the touched months' rows."""
    spark = fresh.sparkSession
    finish_replacing(spark, path, "months", _overwrite_logger_months)
    rows = fresh.withColumn("_new", F.lit(True))
    if exists(spark, path):
        months = fresh.select("month_start").distinct()
        stored = spark.read.parquet(path).join(F.broadcast(months), "month_start", "left_semi")
        rows = rows.unionByName(stored.withColumn("_new", F.lit(False)))
    newest = F.max(F.struct("_new", "energy_kwh", "peak_acpower", "samples")).alias("_n")
    merged = (rows.groupBy("inverter_sn", "sn", "day", "month_start").agg(newest)
              .select("inverter_sn", "sn", "day", "month_start", "_n.energy_kwh", "_n.peak_acpower", "_n.samples")
              .checkpoint(eager=True))
    replace_safely(merged, path, "months", _overwrite_logger_months)
    return merged


def merge_updates(updates: DataFrame, batch_id: int, table_path: str) -> None:
    """Merge one micro-batch of updated logger-days into the daily table.

    Figures per logger are kept beside the daily table, because a day of an inverter adds up
    all its loggers and a batch may bring only some of them.
    """
    spark = updates.sparkSession
    finish_interrupted_write(spark, table_path)
    fresh = updates.withColumn("month_start", F.trunc("day", "month")).checkpoint(eager=True)
    if fresh.isEmpty():
        return
    loggers = _merge_logger_days(fresh, f"{table_path.rstrip('/')}_loggers")
    days = (loggers.join(fresh.select("inverter_sn", "day").distinct(), ["inverter_sn", "day"], "left_semi")
            .groupBy("inverter_sn", "day")
            .agg(F.max("energy_kwh").alias("energy_kwh"), F.max("peak_acpower").alias("peak_acpower"),
                 F.sum("samples").alias("samples")))
    months = fresh.select("month_start").distinct()
    stored = read_daily_table(spark, table_path).join(F.broadcast(months), "month_start", "left_semi")
    write_daily_months(upsert_daily(stored.drop("month_start"), days, dt.datetime.now(dt.timezone.utc)), table_path)


def start_daily_rollup_stream(readings: DataFrame, table_path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    writer = (logger_days_stream(readings).writeStream.outputMode("update")
              .foreachBatch(each_batch(readings, lambda df, batch_id: merge_updates(df, batch_id, table_path)))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
