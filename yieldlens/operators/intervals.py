"""Energy in even intervals, from counters that are read at odd times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldlens.functions.dates import since_midnight
from yieldlens.operators.readings import dedup_readings

ROWS_A_TASK = 1 << 19


def energy_by_interval(readings: DataFrame, minutes: int = 15) -> DataFrame:
    """Per inverter and interval of the day, the energy made in it, where there is any.

    The day's energy so far is the largest counter seen that day.  What it gains between two
    readings is shared out evenly over the time between them, so a day's intervals add up to
    its daily energy.  ``minutes`` must divide a day.  An inverter's day is worked on by
    itself; its readings are bounded by the polling rate.

    Readings are counted first.  A task sorts and sums its rows several times over, so their
    number is kept near ``ROWS_A_TASK``, however many readings there are.
    """
    width = minutes * 60_000_000
    day = ("inverter_sn", "day")
    tasks = max(readings.count() // ROWS_A_TASK + 1, readings.sparkSession.sparkContext.defaultParallelism)
    counters = dedup_readings(readings, ("yield_today_kwh",), cluster=day, tasks=tasks).where("yield_today_kwh is not null")
    times = (counters.groupBy(*day, since_midnight(F.col("upload_time")).alias("until"))
             .agg(F.max("yield_today_kwh").cast("double").alias("counter")))
    in_order = Window.partitionBy(*day).orderBy("until")
    so_far = F.greatest(F.lit(0.0), F.max("counter").over(in_order))
    gains = (times.withColumn("so_far", so_far)
             .withColumn("since", F.lag("until", 1, 0).over(in_order))
             .withColumn("gain", F.col("so_far") - F.lag("so_far", 1, 0.0).over(in_order)).where("gain > 0"))
    last = F.greatest(F.col("since"), F.col("until") - 1)
    spread = gains.select("*", F.explode(F.sequence(F.floor(F.col("since") / width), F.floor(last / width))).alias("interval"))
    inside = F.least("until", (F.col("interval") + 1) * width) - F.greatest("since", F.col("interval") * width)
    share = F.when(F.col("until") == F.col("since"), F.col("gain")).otherwise(
        F.col("gain") * inside / (F.col("until") - F.col("since")))
    start = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), (F.col("interval") * minutes).cast("int"))
    return (spread.groupBy(*day, "interval").agg(F.sum(share).alias("energy_kwh"))
            .select("inverter_sn", start.alias("interval_start"), "energy_kwh"))
