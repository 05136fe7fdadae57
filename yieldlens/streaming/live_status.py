"""Live per-inverter status kept current from a stream of readings.

State per inverter: its newest local day and, for every reading of that day, the row
received first, so a row received later never overrides it, in whatever order rows arrive.
State is bounded by one day of one inverter's readings; older days are dropped as soon as
a newer day appears.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from yieldlens.plans.journal import finish_replacing, replace_safely
from yieldlens.sources.tables import exists
from yieldlens.streaming.batches import each_batch

# Functions here run on Python workers; ship them by value so executors need not
# import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = ("inverter_sn string, latest_upload_time timestamp_ntz, current_power_w decimal(10,2), "
                 "latest_day date, latest_day_energy_kwh decimal(10,2)")
STATE_SCHEMA = "latest_day date, day_keys string"


def _status_fold():
    """The per-inverter state function, built as a closure so it is shipped to
    Python workers by value."""
    def _update(key_of: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Fold one inverter's new readings into its status.

        Of the rows of one reading, the first by time of receipt counts, then the smaller
        counter and power.  That choice does not depend on how rows are dealt into batches.
        """
        day, readings = None, {}
        if state.exists:
            day, keys = state.get
            day = pd.Timestamp(day).date()
            readings = {tuple(k): (rx, yn, Decimal(y), pn, Decimal(p)) for k, (rx, yn, y, pn, p) in json.loads(keys)}
        for pdf in batches:
            columns = (pdf[c] for c in ("upload_time", "sn", "_rx", "_y_null", "yield_today_kwh", "_p_null", "ac_power_w"))
            for up, sn, rx, no_counter, counter, no_power, power in zip(*columns):
                up = pd.Timestamp(up)
                if day is None or up.date() > day:
                    day, readings = up.date(), {}
                if up.date() == day:
                    row = (int(rx), bool(no_counter), Decimal(0) if no_counter else counter,
                           bool(no_power), Decimal(0) if no_power else power)
                    key = (up.isoformat(timespec="microseconds"), sn)
                    readings[key] = min(row, readings.get(key, row))
        state.update((day, json.dumps([[k, (rx, yn, str(y), pn, str(p))] for k, (rx, yn, y, pn, p) in readings.items()])))
        newest = max(readings)
        _, _, _, no_power, power = readings[newest]
        yield pd.DataFrame({
            "inverter_sn": [key_of[0]], "latest_upload_time": [pd.Timestamp(newest[0])],
            "current_power_w": [None if no_power else power], "latest_day": [day],
            "latest_day_energy_kwh": [max((y for _, none, y, _, _ in readings.values() if not none), default=None)]})
    return _update


def live_status_stream(readings: DataFrame) -> DataFrame:
    """Per-inverter live status rows, updated as readings arrive."""
    prepared = readings.select(
        "inverter_sn", "sn", "upload_time", "ac_power_w", "yield_today_kwh",
        F.unix_micros("received_at").alias("_rx"),
        F.col("yield_today_kwh").isNull().alias("_y_null"), F.col("ac_power_w").isNull().alias("_p_null"))
    return prepared.groupBy("inverter_sn").applyInPandasWithState(
        _status_fold(), OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


STATUS_BUCKETS = 64


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("inverter_sn"), F.lit(STATUS_BUCKETS)).cast("int")


def _overwrite_buckets(rows: DataFrame, table_path: str) -> None:
    (rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(table_path))


def replace_status(updates: DataFrame, batch_id: int, table_path: str) -> None:
    """Merge one micro-batch of updated inverters into the live status table.

    The table is partitioned into hash buckets of inverter_sn; only the buckets holding
    updated inverters are read, merged and overwritten, so a batch rewrites a fraction
    of the fleet's rows, not all of them.  A run that stops while it overwrites them loses no
    inverter: the next batch finishes its work first.
    """
    spark = updates.sparkSession
    finish_replacing(spark, table_path, "status", _overwrite_buckets)
    fresh = updates.withColumn("bucket", _bucket()).checkpoint(eager=True)
    table = fresh
    if exists(spark, table_path):
        touched = fresh.select("bucket").distinct()
        current = spark.read.parquet(table_path).join(F.broadcast(touched), "bucket", "left_semi")
        kept = current.join(fresh.select("inverter_sn"), "inverter_sn", "left_anti")
        table = kept.unionByName(fresh)
    replace_safely(table, table_path, "status", _overwrite_buckets)


def start_live_status_stream(readings: DataFrame, table_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    writer = (live_status_stream(readings).writeStream.outputMode("update")
              .foreachBatch(each_batch(readings, lambda df, batch_id: replace_status(df, batch_id, table_path)))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_status(spark: SparkSession, table_path: str) -> DataFrame:
    """The live status table, one row per inverter."""
    return spark.read.parquet(table_path).select(
        "inverter_sn", "latest_upload_time", "current_power_w", "latest_day", "latest_day_energy_kwh")
