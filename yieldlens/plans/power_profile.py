"""The usual power of each inverter by season and time of day, kept up to date run by run.

Each run stores small sketches of the values it brings, as a part of the profile of its own.
Reading the profile merges the parts, so old readings are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.operators.readings import dedup_readings

SLOT = ("inverter_sn", "month", "hour")
# Values a sketch holds before it starts to approximate; ranks are then off by some 0.3 %.
SKETCH_SIZE = 1000


def add_to_profile(readings: DataFrame, path: str, run: str) -> None:
    """Add new readings to the profile at ``path``, creating it when missing.

    Bring each reading in one run only, as the ingest job does with the rows it appends; copies
    within a run count once.  ``run`` names the run: one that is repeated under its name
    replaces what it stored before, so a retry counts nothing twice.
    """
    power = dedup_readings(readings, ("ac_power_w",)).where("ac_power_w is not null")
    sketches = (power.groupBy("inverter_sn", F.month("upload_time").alias("month"), F.hour("upload_time").alias("hour"))
                .agg(F.kll_sketch_agg_double(F.col("ac_power_w").cast("double"), SKETCH_SIZE).alias("sketch")))
    (sketches.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run").parquet(path))


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Per inverter, month of the year and hour: how many values, and the power that a tenth,
    half and nine tenths of them do not exceed."""
    merged = (spark.read.parquet(path).groupBy(*SLOT)
              .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
    powers = [F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(f"p{rank * 100:.0f}_w") for rank in (0.1, 0.5, 0.9)]
    return merged.select(*SLOT, F.kll_sketch_get_n_double("sketch").alias("n"), *powers)
