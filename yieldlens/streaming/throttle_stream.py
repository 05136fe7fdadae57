"""Sign-in attempt streams: the limiter and trailing failure counts, per client.

Both keep per-client state of recent failure times and decide a client's attempts in
(ts, attempt_id) order within a micro-batch; across batches attempts are assumed to
arrive in order per client.  Clients are independent: one client's skewed clock or
late attempt affects only that client, which is why neither stream uses a global
event-time watermark on ``ts``.  Time is instead the log's own: when the file holding an
attempt was written.  It does not depend on when the stream runs, so a backlog after a long
stop is decided as it would have been without the stop.  Repeated attempt rows (copies of one
logged attempt) are dropped however late they land; for that, the state store keeps every
attempt's id, a few bytes each on disk.  A client's state expires once nothing has landed for
it for one window.  Files may land up to ``LATENESS_DAYS`` after newer ones.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from yieldlens.operators.attempts import MICROS

# Functions here run on Python workers; ship them by value so executors need not
# import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECISION_SCHEMA = ("attempt_id bigint, client string, ts timestamp, ok boolean, "
                   "recent_failures bigint, decision string")
FAILURES_SCHEMA = ("attempt_id bigint, client string, ts timestamp, ok boolean, "
                   "failures bigint, flagged boolean")
# Parallel arrays, one element for each client with recent failures.
STATE_SCHEMA = "clients array<string>, failures array<array<bigint>>, due array<bigint>"
BUCKETS = 1024


LATENESS_DAYS = 7


def arrivals(attempts: DataFrame) -> DataFrame:
    """Attempts of a stream of files, each id once, with the attempt time in microseconds.

    ``ts`` itself is left out: Python takes far longer to convert a timestamp than a number.
    """
    return (attempts.select("attempt_id", "client", "ts", "ok",
                            F.col("_metadata.file_modification_time").alias("_arrival"))
            .withWatermark("_arrival", f"{LATENESS_DAYS} days")
            .dropDuplicates(["attempt_id"])
            .select("attempt_id", "client", "ok", F.unix_micros("ts").alias("_t"), "_arrival",
                    F.unix_millis("_arrival").alias("_arrival_ms")))


def _decide_by_client(decide, window_seconds: int):
    """The state function of a bucket of clients.

    ``decide`` gets the clients, times and successes of a batch's attempts in order of time, and
    the recent failures of each client, which it brings up to date; it returns the output columns
    that it adds.  A batch has few attempts for most buckets, so this works on arrays and lists,
    where sorting and indexing cost less a call than on data frames.
    """
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        failures, due = {}, {}
        if state.exists:
            clients, times, dues = state.get
            failures = {c: list(t) for c, t in zip(clients, times)}
            due = dict(zip(clients, dues))
        watermark = state.getCurrentWatermarkMs()
        frames = [] if state.hasTimedOut else [pdf for pdf in batches if not pdf.empty]
        if frames:
            pdf = frames[0] if len(frames) == 1 else pd.concat(frames)
            order = np.lexsort((pdf["attempt_id"], pdf["_t"]))
            attempts = {c: pdf[c].to_numpy()[order] for c in ("attempt_id", "client", "_t", "ok")}
            clients = attempts["client"].tolist()
            added = decide(clients, attempts["_t"].tolist(), attempts["ok"].tolist(), failures)
            # A client's state ends one window after its latest arrival.  The watermark, which
            # the timer waits for, runs behind the newest arrival by the lateness.
            behind = window_seconds * 1000 - LATENESS_DAYS * 86_400_000
            latest = dict.fromkeys(clients, 0)
            for client, arrival in zip(clients, pdf["_arrival_ms"].to_numpy()[order].tolist()):
                latest[client] = max(latest[client], arrival)
            due.update((client, max(int(ms) + behind, watermark + 1)) for client, ms in latest.items())
        kept = [c for c, times in failures.items() if times and due[c] >= watermark]
        if kept:
            state.update((kept, [failures[c] for c in kept], [due[c] for c in kept]))
            state.setTimeoutTimestamp(max(min(due[c] for c in kept), watermark + 1))
        elif state.exists:
            state.remove()
        if frames:
            yield pd.DataFrame(attempts | added)
    return run


def _limiter(window_seconds: int, limit: int):
    window_us = window_seconds * MICROS

    def decide(clients: list, times: list, oks: list, failures: dict) -> dict:
        recent, decision = [], []
        for client, t, ok in zip(clients, times, oks):
            recorded = [r for r in failures.get(client, ()) if r > t - window_us]
            n = len(recorded)
            recent.append(n)
            if n >= limit:
                decision.append("blocked")
            elif ok:
                decision.append("ok")
                recorded = []
            else:
                decision.append("failed")
                recorded.append(int(t))
            failures[client] = recorded
        return {"recent_failures": recent, "decision": decision}
    return _decide_by_client(decide, window_seconds)


def _trailing(window_seconds: int, limit: int):
    window_us = window_seconds * MICROS

    def count(clients: list, times: list, oks: list, failures: dict) -> dict:
        newest = dict(zip(clients, times))
        for client, t, ok in zip(clients, times, oks):
            if not ok:
                failures.setdefault(client, []).append(int(t))
        for client in newest.keys() & failures.keys():
            failures[client].sort()
        counts = []
        for client, t in zip(clients, times):
            failed = failures.get(client, ())
            counts.append(bisect_right(failed, t) - bisect_right(failed, t - window_us))
        for client in newest.keys() & failures.keys():
            failures[client] = [f for f in failures[client] if f > newest[client] - window_us]
        return {"failures": counts, "flagged": [n >= limit for n in counts]}
    return _decide_by_client(count, window_seconds)


def _by_bucket(attempts: DataFrame, decide, schema: str) -> DataFrame:
    """Clients share a bucket's state, because a call of Python for each client takes far longer
    than its few attempts."""
    bucket = F.pmod(F.xxhash64("client"), F.lit(BUCKETS))
    decided = arrivals(attempts).withColumn("_bucket", bucket).groupBy("_bucket").applyInPandasWithState(
        decide, schema.replace("ts timestamp", "_t bigint"), STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    return decided.withColumn("_t", F.timestamp_micros("_t")).withColumnRenamed("_t", "ts")


def throttle_stream(attempts: DataFrame, window_seconds: int = 900, limit: int = 5) -> DataFrame:
    """Limiter decisions (blocked, failed, ok) for a stream of sign-in attempts."""
    return _by_bucket(attempts, _limiter(window_seconds, limit), DECISION_SCHEMA)


def trailing_failures_stream(attempts: DataFrame, window_seconds: int = 900, limit: int = 5) -> DataFrame:
    """Each attempt's failures in the client's trailing window and the limit flag."""
    return _by_bucket(attempts, _trailing(window_seconds, limit), FAILURES_SCHEMA)


def _start(df: DataFrame, sink_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode("append").format("parquet")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_throttle_stream(attempts: DataFrame, sink_path: str, checkpoint: str, window_seconds: int = 900,
                          limit: int = 5, available_now: bool = True) -> StreamingQuery:
    return _start(throttle_stream(attempts, window_seconds, limit), sink_path, checkpoint, available_now)


def start_trailing_failures_stream(attempts: DataFrame, sink_path: str, checkpoint: str,
                                   window_seconds: int = 900, limit: int = 5,
                                   available_now: bool = True) -> StreamingQuery:
    return _start(trailing_failures_stream(attempts, window_seconds, limit), sink_path, checkpoint,
                  available_now)
