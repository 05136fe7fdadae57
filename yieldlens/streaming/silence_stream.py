"""Alerts for inverters that fall silent, raised while they still are.

An inverter's state is when it was last heard from.  A timer fires once the stream's time,
the newest arrival from any inverter, has left that behind by the allowed silence.  An
inverter that comes back and falls silent again gives another alert.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERT_SCHEMA = "inverter_sn string, silent_since timestamp, due_at timestamp, last_upload_time timestamp_ntz"
STATE_SCHEMA = "heard long, newest long, alerted boolean"
HOUR_US = 3_600_000_000


def _arrivals(batches: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    """First and last arrival of each hour and the newest reading in it, in order.

    Silences last at least an hour, so nothing else matters, however many readings arrive.
    """
    hours = None
    for batch in batches:
        rows = pd.DataFrame({"hour": batch["_heard"] // HOUR_US, "first": batch["_heard"], "last": batch["_heard"],
                             "newest": batch["_newest"]})
        hours = (rows if hours is None else pd.concat([hours, rows])).groupby("hour", as_index=False).agg(
            {"first": "min", "last": "max", "newest": "max"})
    return hours


def _watch(hours: int):
    allowed = hours * HOUR_US

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        heard, newest, alerted = state.get if state.exists else (None, None, False)
        alerts = []
        if state.hasTimedOut:
            alerts.append((heard, newest))
            alerted = True
        elif (arrivals := _arrivals(batches)) is not None:
            for first, last, latest in zip(arrivals["first"], arrivals["last"], arrivals["newest"]):
                if heard is not None and first - heard > allowed and not alerted:
                    alerts.append((heard, newest))
                if heard is None or last > heard:
                    heard, alerted = int(last), False
                newest = int(latest) if newest is None else max(newest, int(latest))
        state.update((heard, newest, alerted))
        if not alerted:
            # The watermark stays a millisecond behind the newest arrival.
            state.setTimeoutTimestamp(max((heard + allowed) // 1000 - 1, state.getCurrentWatermarkMs() + 1))
        if alerts:
            since, latest = (pd.Series(values, dtype="int64") for values in zip(*alerts))
            yield pd.DataFrame({"inverter_sn": key[0], "silent_since": pd.to_datetime(since, unit="us", utc=True),
                                "due_at": pd.to_datetime(since + allowed, unit="us", utc=True),
                                "last_upload_time": pd.to_datetime(latest, unit="us")})
    return watch


def silence_alerts(readings: DataFrame, hours: int = 24) -> DataFrame:
    """One row per inverter and silence of more than ``hours``, from a stream of readings.

    Readings count by their time of arrival, ``received_at``, to the millisecond; they must come in that
    order from file to file.
    """
    wall_clock = F.make_timestamp(F.year("upload_time"), F.month("upload_time"), F.dayofmonth("upload_time"), F.hour("upload_time"),
                                  F.minute("upload_time"), F.date_part(F.lit("SECOND"), F.col("upload_time")), F.lit("UTC"))
    heard = (readings.withWatermark("received_at", "1 millisecond")
             .select("inverter_sn", "received_at", F.unix_micros("received_at").alias("_heard"), F.unix_micros(wall_clock).alias("_newest")))
    return heard.groupBy("inverter_sn").applyInPandasWithState(
        _watch(hours), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def start_silence_alerts(readings: DataFrame, table_path: str, checkpoint: str, hours: int = 24,
                         available_now: bool = True) -> StreamingQuery:
    """Append alerts to the table at ``table_path``; a restart neither loses nor repeats any."""
    writer = (silence_alerts(readings, hours).writeStream.outputMode("append").format("parquet")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
