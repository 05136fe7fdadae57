"""The sign-in streams' state: shared by clients, and ended client by client."""

import os

from tests import rows
from yieldlens.operators.attempts import throttle_decisions, trailing_failures
from yieldlens.schemas import LOGIN_ATTEMPTS_SCHEMA
from yieldlens.streaming.throttle_stream import BUCKETS, arrivals, start_throttle_stream, start_trailing_failures_stream

DAY = 86_400


def _follow(spark, folder, start):
    """A function that lands attempts (made up for the test) in a file of a given time and follows the stream."""
    landing, sink, checkpoint = (f"{folder}/{name}" for name in ("landing", "sink", "checkpoint"))

    def run(number, written, frame):
        part = f"{landing}/chunk={number}"
        frame.coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            os.utime(f"{part}/{name}", (written, written))
        query = start(spark.readStream.schema(LOGIN_ATTEMPTS_SCHEMA).parquet(landing), sink, checkpoint)
        query.awaitTermination()
        return query, spark.read.parquet(sink)
    return run


def _attempts(spark, first_id, log):
    return rows.attempts(spark, log).selectExpr(f"attempt_id + {first_id} as attempt_id", "client", "ts", "ok", "username")


def test_a_clients_failures_count_until_nothing_came_for_a_window(spark, scratch_dir):
    for name, start, column in (("limiter", start_throttle_stream, "recent_failures"),
                                ("trailing", start_trailing_failures_stream, "failures")):
        run, begin = _follow(spark, f"{scratch_dir}/{name}", start), 1_780_000_000
        run(0, begin, _attempts(spark, 0, [(t, False, "A") for t in range(5)] + [(0, False, "B")]))
        run(1, begin + 60, _attempts(spark, 10, [(60, True, "A")]))
        run(2, begin + 8 * DAY, _attempts(spark, 20, [(70, True, "C")]))
        _, found = run(3, begin + 8 * DAY, _attempts(spark, 30, [(80, True, "A")]))
        counts = {r["attempt_id"]: r[column] for r in found.collect()}
        assert len(counts) == 9 and (counts[11], counts[21], counts[31]) == (5, 0, 0)


def test_clients_share_state(spark, scratch_dir):
    many = _attempts(spark, 0, [(i, False, f"client {i}") for i in range(2 * BUCKETS)])
    query, found = _follow(spark, scratch_dir, start_throttle_stream)(0, 1_780_000_000, many)
    assert found.where("decision = 'failed'").count() == 2 * BUCKETS
    assert min(o["numRowsTotal"] for o in query.lastProgress["stateOperators"]) <= BUCKETS


def test_attempts_of_one_moment_and_fractions_of_seconds_are_decided_as_in_batch(spark, scratch_dir):
    log = [(t, ok, client) for client in ("A", "B") for t, ok in
           [(900.000001, False), (900, True), (3, False), (3, False), (0.000001, False), (0, False), (3, True), (2, False), (1, False)]]
    attempts = _attempts(spark, 0, log)
    for name, start, batch in (("limiter", start_throttle_stream, throttle_decisions),
                               ("trailing", start_trailing_failures_stream, trailing_failures)):
        _, found = _follow(spark, f"{scratch_dir}/{name}", start)(0, 1_780_000_000, attempts.unionByName(attempts))
        want = batch(attempts)
        assert found.dtypes == want.dtypes and sorted(found.collect()) == sorted(want.collect())


def test_python_gets_no_timestamp_but_the_arrival(spark, scratch_dir):
    stream = spark.readStream.schema(LOGIN_ATTEMPTS_SCHEMA).parquet(scratch_dir)
    assert [name for name, kind in arrivals(stream).dtypes if kind.startswith("timestamp")] == ["_arrival"]
