"""Merging a fresh daily rollup into the stored daily table.

The stored table is never pruned: a key only in the fresh rollup is inserted, a key in
both takes the fresh measures (even lower ones), and a stored key without fresh data is
kept as it is.  ``updated_at`` moves to the run time only when a measure changed, NULL
equal to NULL, so a rerun changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("energy_kwh", "peak_acpower", "samples")
ACTIONS = ("inserted", "updated", "unchanged", "retained")
MERGED_COLUMNS = ("inverter_sn", "day", "energy_kwh", "peak_acpower", "samples", "updated_at")


def upsert_daily(stored: DataFrame, fresh: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Full outer merge on (inverter_sn, day), labelling each row's action."""
    s = stored.select("inverter_sn", "day", *[F.col(m).alias(f"_s_{m}") for m in MEASURES],
                      F.col("updated_at").alias("_s_updated_at"), F.lit(True).alias("_in_s"))
    f = fresh.select("inverter_sn", "day", *[F.col(m).alias(f"_f_{m}") for m in MEASURES],
                     F.lit(True).alias("_in_f"))
    both = s.join(f, ["inverter_sn", "day"], "full")
    changed = F.lit(False)
    for m in MEASURES:
        changed = changed | ~F.col(f"_s_{m}").eqNullSafe(F.col(f"_f_{m}"))
    action = (F.when(F.col("_in_s").isNull(), F.lit("inserted"))
              .when(F.col("_in_f").isNull(), F.lit("retained"))
              .when(changed, F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    run = F.lit(run_ts).cast("timestamp")
    merged = both.withColumn("action", action)
    take_fresh = F.col("action").isin("inserted", "updated", "unchanged")
    return merged.select(
        "inverter_sn", "day",
        *[F.when(take_fresh, F.col(f"_f_{m}")).otherwise(F.col(f"_s_{m}")).alias(m) for m in MEASURES],
        F.when(F.col("action").isin("inserted", "updated"), run)
        .otherwise(F.col("_s_updated_at")).alias("updated_at"),
        "action")


def rollup_changes(merged: DataFrame) -> DataFrame:
    """Rows per merge action, all four present, with the database-style affected count
    (1 per insert, 2 per update)."""
    counts = merged.groupBy("action").agg(F.count(F.lit(1)).alias("_rows"))
    actions = merged.sparkSession.createDataFrame([(a,) for a in ACTIONS], "action string")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    return actions.join(counts, "action", "left").select(
        "action", rows.alias("rows"),
        (F.when(F.col("action") == "inserted", rows)
         .when(F.col("action") == "updated", rows * 2)
         .otherwise(F.lit(0))).cast("bigint").alias("affected"))
