"""Alerts for silent inverters from a stream that stops and starts again."""

import datetime as dt

from tests import rows
from yieldlens.schemas import READINGS_SCHEMA
from yieldlens.streaming.silence_stream import ALERT_SCHEMA, start_silence_alerts


def _hours(n):
    return rows.RX + dt.timedelta(hours=n)


def test_alerts_come_during_the_silence_and_once(spark, scratch_dir):
    landing, table, checkpoint = (f"{scratch_dir}/{name}" for name in ("landing", "alerts", "checkpoint"))

    def run(number, arrivals):
        """Land a file of (inverter, hour of arrival, upload_time) and follow the stream to its end."""
        log = [(time, 1, 1, inverter, "LOG1", _hours(hour)) for inverter, hour, time in arrivals]
        rows.readings(spark, log).coalesce(1).write.parquet(f"{landing}/chunk={number}")
        stream = spark.readStream.schema(READINGS_SCHEMA).parquet(landing)
        start_silence_alerts(stream, table, checkpoint).awaitTermination()
        found = spark.read.schema(ALERT_SCHEMA).parquet(table).collect()
        return sorted((r.inverter_sn, r.silent_since.astimezone(dt.timezone.utc), str(r.last_upload_time)) for r in found)

    assert run(0, [("A", 0, "2026-01-01 09:00:00"), ("A", 1, "2026-01-01 08:00:00"), ("B", 2, "2026-01-01 08:00:00")]) == []
    assert run(1, [("B", 25, "2026-01-02 08:00:00")]) == []  # exactly 24 hours are no silence yet
    first = ("A", _hours(1), "2026-01-01 09:00:00")
    assert run(2, [("B", 26, "2026-01-02 09:00:00")]) == [first]
    assert run(3, [("A", 30, "2026-01-02 10:00:00"), ("B", 31, "2026-01-02 10:00:00")]) == [first]
    late = run(4, [("A", 80, "2026-01-05 10:00:00"), ("B", 80, "2026-01-05 10:00:00")])
    assert late == [first, ("A", _hours(30), "2026-01-02 10:00:00"), ("B", _hours(31), "2026-01-02 10:00:00")]
