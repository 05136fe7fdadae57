"""Sign-in attempt analysis: trailing failure counts and the limiter replay.

The limiter blocks a client once ``limit`` failures it recorded lie within the last
``window``; a failure exactly one window old has expired.  A blocked attempt is not
recorded and cannot clear the history, even with correct credentials; an allowed
success clears it.  Rows repeating an ``attempt_id`` are one attempt.
"""

from __future__ import annotations

import sys
from collections import deque

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Functions here run on Python workers; ship them by value so executors need not
# import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MICROS = 1_000_000


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt_id (repeats are copies), with the time in microseconds."""
    return (attempts.select("attempt_id", "client", "ts", "ok").distinct()
            .withColumn("_t", F.unix_micros("ts")))


def trailing_failures(attempts: DataFrame, window_seconds: int = 900, limit: int = 5) -> DataFrame:
    """Per attempt: the client's failures in ``(ts - window, ts]`` and whether the limit
    is reached.  Successes never reset this count.

    Time is cut into buckets one window wide.  Each failure is also copied into the
    next bucket, so a range frame inside ``(client, bucket)`` sees every failure that
    can fall in the trailing window.  A window partition is thus bounded by one
    client's attempts in two windows of time, however active the client is overall.
    """
    w_us = window_seconds * MICROS
    rows = distinct_attempts(attempts).withColumn("_bucket", F.floor(F.col("_t") / w_us))
    fail = (~F.col("ok")).cast("int")
    own = rows.select("attempt_id", "client", "ts", "ok", "_t", "_bucket",
                      fail.alias("_fail"), F.lit(True).alias("_own"))
    carried = rows.where(~F.col("ok")).select(
        "attempt_id", "client", "ts", "ok", "_t", (F.col("_bucket") + 1).alias("_bucket"),
        F.lit(1).alias("_fail"), F.lit(False).alias("_own"))
    frame = (Window.partitionBy("client", "_bucket").orderBy("_t")
             .rangeBetween(-(w_us - 1), 0))
    counted = own.unionByName(carried).withColumn("failures", F.sum("_fail").over(frame))
    return counted.where("_own").select(
        "attempt_id", "client", "ts", "ok", F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") >= limit).alias("flagged"))


def _segments(rows: DataFrame, w_us: int) -> DataFrame:
    """Number each client's independent stretches of attempts.

    When an attempt comes at least one window after the previous one, every recorded
    failure has expired and the limiter starts empty, so the log can be cut there.
    Gaps are found within time buckets and stitched across buckets through per-bucket
    summaries, so no window spans a whole client's history.
    """
    bucketed = rows.withColumn("_bucket", F.floor(F.col("_t") / w_us))
    in_bucket = Window.partitionBy("client", "_bucket").orderBy("_t", "attempt_id")
    local = bucketed.withColumn("_prev_t", F.lag("_t").over(in_bucket))
    summary = (local.groupBy("client", "_bucket")
               .agg(F.min("_t").alias("_first_t"), F.max("_t").alias("_last_t"),
                    F.count(F.when((F.col("_t") - F.col("_prev_t")) >= w_us, True)).alias("_inner")))
    across = Window.partitionBy("client").orderBy("_bucket")
    summary = summary.withColumn("_prev_last", F.lag("_last_t").over(across))
    summary = summary.withColumn(
        "_edge", (F.col("_prev_last").isNull()
                  | ((F.col("_first_t") - F.col("_prev_last")) >= w_us)).cast("int"))
    running = across.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(
        "_before", F.coalesce(F.sum(F.col("_edge") + F.col("_inner")).over(running), F.lit(0)))
    starts = F.when(F.col("_prev_t").isNull(), F.col("_edge")).otherwise(
        ((F.col("_t") - F.col("_prev_t")) >= w_us).cast("int"))
    local = local.join(summary.select("client", "_bucket", "_before", "_edge"), ["client", "_bucket"])
    return local.withColumn("_start", starts).withColumn(
        "_segment", F.col("_before") + F.sum("_start").over(
            in_bucket.rowsBetween(Window.unboundedPreceding, 0)))


def _limiter(window_us: int, limit: int):
    """Arrow-batch fold over rows sorted by (client, segment, time, attempt_id).

    State is at most ``limit`` recorded failure times for the current client; it is
    carried across batches of the same partition and reset at each new segment.
    """
    def run(batches):
        current = None
        recorded: deque = deque()
        for pdf in batches:
            recent, decision = [], []
            for key, t, ok in zip(zip(pdf["client"], pdf["_segment"]), pdf["_t"], pdf["ok"]):
                if key != current:
                    current, recorded = key, deque()
                while recorded and recorded[0] <= t - window_us:
                    recorded.popleft()
                n = len(recorded)
                recent.append(n)
                if n >= limit:
                    decision.append("blocked")
                elif ok:
                    decision.append("ok")
                    recorded.clear()
                else:
                    decision.append("failed")
                    recorded.append(t)
            yield pd.DataFrame({"attempt_id": pdf["attempt_id"], "client": pdf["client"], "ts": pdf["ts"],
                                "ok": pdf["ok"], "recent_failures": pd.Series(recent, dtype="int64"),
                                "decision": pd.Series(decision, dtype="object")})
    return run


def throttle_decisions(attempts: DataFrame, window_seconds: int = 900, limit: int = 5) -> DataFrame:
    """Replay the limiter: each attempt is ``blocked``, ``failed`` or ``ok``.

    Per client, attempts run in (ts, attempt_id) order.  The replay is a fold with
    feedback (blocked attempts are not recorded), so it runs as a streaming pass over
    sorted partitions with bounded state; independent segments of one client go to
    different partitions.
    """
    w_us = window_seconds * MICROS
    rows = _segments(distinct_attempts(attempts), w_us)
    ordered = (rows.select("attempt_id", "client", "ts", "ok", "_t", "_segment")
               .repartition("client", "_segment")
               .sortWithinPartitions("client", "_segment", "_t", "attempt_id"))
    schema = "attempt_id bigint, client string, ts timestamp, ok boolean, recent_failures bigint, decision string"
    return ordered.mapInPandas(_limiter(w_us, limit), schema)


def blocked_clients_summary(decisions: DataFrame) -> DataFrame:
    """Per client: attempts, counts per decision, first blocked time and last attempt."""
    return (decisions.groupBy("client")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 *[F.count(F.when(F.col("decision") == d, True)).alias(d) for d in ("ok", "failed", "blocked")],
                 F.min(F.when(F.col("decision") == "blocked", F.col("ts"))).alias("first_blocked_at"),
                 F.max("ts").alias("last_attempt_at")))


def top_failing_clients(attempts: DataFrame, share: float = 0.01) -> DataFrame:
    """Clients with at least ``share`` of all failed attempts, with their counts.

    Counts are exact (a partial-aggregated group-by is cheaper on Spark than a sketch
    and trivially within any error bound); the fleet total is a scalar subquery.
    """
    failed = distinct_attempts(attempts).where(~F.col("ok"))
    per_client = failed.groupBy("client").agg(F.count(F.lit(1)).alias("_f"))
    total = failed.agg(F.count(F.lit(1))).scalar()
    return per_client.where(F.col("_f") >= F.lit(share) * total).select(
        "client", F.col("_f").cast("double").alias("approx_failures"))
