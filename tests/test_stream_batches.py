"""The batches of a stream take few tasks and read the stored tables no more than needed."""

import glob

from tests import rows
from tests.test_ingest import GOOD, envelope, lines_df
from yieldlens.operators import ingest
from yieldlens.plans import history
from yieldlens.schemas import READINGS_SCHEMA
from yieldlens.streaming import ingest_stream, rollup_stream


def test_a_small_batch_is_merged_into_one_file_a_month(spark, scratch_dir):
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/daily"
    for day in (8, 9):
        readings = [(f"2026-03-{day:02d} 12:00:00", 500, 5, f"INV{i}") for i in range(40)]
        rows.readings(spark, [r + ("LOG1", rows.RX) for r in readings]).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(READINGS_SCHEMA).parquet(landing)
        rollup_stream.start_daily_rollup_stream(stream, table, f"{scratch_dir}/state").awaitTermination()
    assert spark.read.parquet(table).count() == 80
    for merged in (table, f"{table}_loggers"):
        assert len(glob.glob(f"{merged}/month_start=2026-03-01/*.parquet")) == 1


def test_an_ingest_batch_compares_its_lines_with_the_stored_readings_once(spark, scratch_dir, monkeypatch):
    path, log = f"{scratch_dir}/readings", f"{scratch_dir}/log"
    # A stored key may repeat, on a day with a line and on one without.
    stored = [("2026-06-01 11:00:00", 1, 1)] * 2 + [("2026-05-03 11:00:00", 1, 1)] * 2
    history.write_history(rows.readings(spark, stored), path)
    lines = lines_df(spark, [envelope(GOOD), envelope(dict(GOOD, acpower=999)), envelope(dict(GOOD, sn="")), "not json",
                             envelope(dict(GOOD, uploadTime="2026-06-01 11:00:00")), envelope()])
    whole_table, stored_keys = [], ingest.stored_keys

    def noted(existing, candidates):
        whole_table.append("month_start" in existing.columns)
        return stored_keys(existing, candidates)
    for module in (ingest, ingest_stream):
        monkeypatch.setattr(module, "stored_keys", noted)
    ingest_stream.ingest_batch(lines, "0", path, log)
    assert sum(whole_table) == 1
    counts = {r["outcome"]: r["lines"] for r in ingest_stream.running_outcomes(spark, log).collect()}
    assert counts == {"saved": 1, "duplicate": 2, "empty": 1, "failed": 1, "rejected": 1}
    assert [r["ac_power_w"] for r in ingest_stream.appended_readings(spark, log).collect()] == [1500]
    assert spark.read.parquet(path).count() == 5
