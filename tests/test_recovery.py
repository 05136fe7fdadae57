"""Interrupted writes and streams with awkward arrival order lose and double nothing."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tests import rows
from tests.test_ingest import GOOD, envelope, lines_df
from yieldlens.operators.attempts import throttle_decisions
from yieldlens.operators.rollup import daily_rollup
from yieldlens.plans import daily_table, history
from yieldlens.schemas import LOGIN_ATTEMPTS_SCHEMA, READINGS_SCHEMA
from yieldlens.sources.payload_files import stream_landed_table
from yieldlens.streaming import ingest_stream, live_status, rollup_stream, throttle_stream

RUN = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def _same(a, b):
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def test_a_refresh_that_dies_between_removing_and_writing_a_month_loses_no_day(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/daily"
    daily_table.import_daily_table(rows.daily(spark, [("2026-01-30", 3), ("2026-03-01", 4), ("2026-03-02", 5)]), path)
    readings = rows.readings(spark, [("2026-03-08 12:00:00", 700, 6)])

    def dies(months, table):
        shutil.rmtree(f"{table}/month_start=2026-03-01")
        raise OSError("executor lost")
    with monkeypatch.context() as patch:
        patch.setattr(daily_table, "_overwrite_months", dies)
        with pytest.raises(OSError):
            daily_table.refresh_daily(spark, readings, path, dt.date(2026, 3, 8), RUN, days=3)
    daily_table.refresh_daily(spark, readings, path, dt.date(2026, 3, 8), RUN, days=3)
    stored = {str(r["day"]): float(r["energy_kwh"]) for r in spark.read.parquet(path).collect()}
    assert stored == {"2026-01-30": 3, "2026-03-01": 4, "2026-03-02": 5, "2026-03-08": 6}


def test_rollup_stream_keeps_the_first_received_row_in_any_file_order(spark, scratch_dir):
    def at(second):
        return rows.RX + dt.timedelta(seconds=second)
    first = rows.readings(spark, [("2026-03-08 12:00:00", 500, 5, "INV1", "LOG1", at(1)),
                                  ("2026-03-08 12:00:00", 400, 2, "INV1", "LOG2", at(2))])
    repeats = [("2026-03-08 12:00:00", 900, 9, "INV1", "LOG1", at(50))] * 3
    later = rows.readings(spark, repeats + [("2026-03-08 13:00:00", 100, 3, "INV1", "LOG2", at(51))])
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/daily"

    def run():
        stream = spark.readStream.schema(READINGS_SCHEMA).parquet(landing)
        rollup_stream.start_daily_rollup_stream(stream, table, f"{scratch_dir}/state").awaitTermination()
    later.coalesce(1).write.mode("append").parquet(landing)
    run()
    first.coalesce(1).write.mode("append").parquet(landing)
    run()
    assert _same(daily_rollup(first.unionByName(later)), spark.read.parquet(table))


def test_a_backlog_after_a_long_stop_is_decided_as_without_the_stop(spark, scratch_dir):
    """Five failures in the first file must block the client in the last one, although the
    files between hold other clients only."""
    attempts = rows.attempts(spark, [(i, False) for i in range(5)] + [(20, False, "c2"), (40, False, "c3"), (60, True)])
    landing, sink = f"{scratch_dir}/landing", f"{scratch_dir}/decisions"
    os.makedirs(landing)
    landed = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp()
    for n, ids in enumerate([(1, 5), (6, 6), (7, 7), (8, 8)]):
        part = attempts.where(attempts.attempt_id.between(*ids)).toPandas()
        spark.createDataFrame(part, LOGIN_ATTEMPTS_SCHEMA).coalesce(1).write.parquet(f"{landing}/part={n}")
        for name in os.listdir(f"{landing}/part={n}"):
            os.utime(f"{landing}/part={n}/{name}", (landed + 100 * n, landed + 100 * n))
        if n == 0 or n == 3:
            stream = (spark.readStream.schema(LOGIN_ATTEMPTS_SCHEMA).option("maxFilesPerTrigger", 1)
                      .option("recursiveFileLookup", "true").parquet(landing))
            throttle_stream.start_throttle_stream(stream, sink, f"{scratch_dir}/state").awaitTermination()
    assert _same(throttle_decisions(attempts), spark.read.parquet(sink))


def test_live_status_that_dies_while_it_replaces_buckets_loses_no_inverter(spark, scratch_dir, monkeypatch):
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/status"

    def run(names, hour):
        log = [(f"2026-03-08 {hour}:00:00", 10 * i, i, name) for i, name in enumerate(names)]
        rows.readings(spark, log).coalesce(1).write.mode("append").parquet(landing)
        restart()

    def restart():
        stream = spark.readStream.schema(READINGS_SCHEMA).parquet(landing)
        live_status.start_live_status_stream(stream, table, f"{scratch_dir}/state").awaitTermination()
    names = [f"INV{i}" for i in range(200)]
    run(names, 10)

    def dies(table_rows, path):
        for row in table_rows.select("bucket").distinct().collect():
            shutil.rmtree(f"{path}/bucket={row['bucket']}")
        raise OSError("executor lost")
    with monkeypatch.context() as patch:
        patch.setattr(live_status, "_overwrite_buckets", dies)
        with pytest.raises(StreamingQueryException):
            run(names[:60], 11)
    restart()
    found = {r["inverter_sn"]: r["latest_upload_time"].hour for r in live_status.read_status(spark, table).collect()}
    assert found == {name: 11 if i < 60 else 10 for i, name in enumerate(names)}


def test_rollup_stream_that_dies_while_it_replaces_a_month_keeps_all_loggers(spark, scratch_dir, monkeypatch):
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/daily"
    both = rows.readings(spark, [("2026-03-08 12:00:00", 5, 5, "INV1", "LOG1"), ("2026-03-08 12:00:00", 4, 2, "INV1", "LOG2")])
    later = rows.readings(spark, [("2026-03-08 13:00:00", 100, 3, "INV1", "LOG2")])

    def run():
        stream = spark.readStream.schema(READINGS_SCHEMA).parquet(landing)
        rollup_stream.start_daily_rollup_stream(stream, table, f"{scratch_dir}/state").awaitTermination()

    def dies(_, path):
        shutil.rmtree(f"{path}/month_start=2026-03-01")
        raise OSError("executor lost")
    both.coalesce(1).write.parquet(landing)
    run()
    later.coalesce(1).write.mode("append").parquet(landing)
    with monkeypatch.context() as patch:
        patch.setattr(rollup_stream, "_overwrite_logger_months", dies)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    assert _same(daily_rollup(both.unionByName(later)), spark.read.parquet(table))


def test_an_ingest_stream_with_a_new_checkpoint_loses_no_line(spark, scratch_dir):
    history.write_history(rows.readings(spark, [("2026-05-03 12:00:00", 1, 2)]), f"{scratch_dir}/readings")
    for n, time in enumerate(("2026-06-01 08:00:00", "2026-06-01 09:00:00")):
        landing = f"{scratch_dir}/landing{n}"
        lines_df(spark, [envelope(dict(GOOD, uploadTime=time))]).coalesce(1).write.parquet(landing)
        ingest_stream.start_ingest_stream(stream_landed_table(spark, landing), f"{scratch_dir}/readings", f"{scratch_dir}/log",
                                          f"{scratch_dir}/state{n}").awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/readings").count() == 3
    assert ingest_stream.appended_readings(spark, f"{scratch_dir}/log").count() == 2


def test_an_ingest_batch_that_dies_while_it_appends_is_completed_once(spark, scratch_dir, monkeypatch):
    path, log = f"{scratch_dir}/readings", f"{scratch_dir}/log"
    history.write_history(rows.readings(spark, [("2026-06-01 07:00:00", 1, 2)]), path)
    lines = lines_df(spark, [envelope(dict(GOOD, uploadTime=f"2026-06-01 {hour:02d}:00:00")) for hour in (7, 8, 9, 10)])

    def dies(readings, table):
        history.append_history(readings.where("hour(upload_time) = 9"), table)
        raise OSError("executor lost")
    with monkeypatch.context() as patch:
        patch.setattr(ingest_stream, "append_history", dies)
        with pytest.raises(OSError):
            ingest_stream.ingest_batch(lines, "0", path, log)
    for _ in range(2):
        ingest_stream.ingest_batch(lines, "0", path, log)
        assert sorted(r["upload_time"].hour for r in spark.read.parquet(path).collect()) == [7, 8, 9, 10]
    counts = {r["outcome"]: r["lines"] for r in ingest_stream.running_outcomes(spark, log).collect()}
    assert counts == {"saved": 3, "duplicate": 1, "empty": 0, "failed": 0, "rejected": 0}


def test_a_copy_of_a_sign_in_that_lands_much_later_changes_nothing(spark, scratch_dir):
    attempts = rows.attempts(spark, [(0, False), (9 * 86_400, False, "c2"), (10 * 86_400, False, "c2")])
    landing, sink = f"{scratch_dir}/landing", f"{scratch_dir}/decisions"
    os.makedirs(landing)
    landed = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp()
    for n, (attempt, days) in enumerate([(1, 0), (2, 9), (1, 9.5), (3, 10)]):
        attempts.where(attempts.attempt_id == attempt).coalesce(1).write.parquet(f"{landing}/part={n}")
        for name in os.listdir(f"{landing}/part={n}"):
            os.utime(f"{landing}/part={n}/{name}", (landed + 86_400 * days, landed + 86_400 * days))
        stream = (spark.readStream.schema(LOGIN_ATTEMPTS_SCHEMA).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(landing))
        query = throttle_stream.start_throttle_stream(stream, sink, f"{scratch_dir}/state")
        query.awaitTermination()
    assert _same(throttle_decisions(attempts), spark.read.parquet(sink))
    clients = [op for op in query.lastProgress["stateOperators"] if "applyInPandas" in op["operatorName"]
               or "flatMapGroups" in op["operatorName"]]
    assert [op["numRowsTotal"] for op in clients] == [1]  # the first client's state is gone
