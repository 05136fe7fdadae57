import json

from pyspark.sql import functions as F

from tests import rows
from yieldlens.operators import ingest
from yieldlens.plans import history
from yieldlens.plans.ingest import append_readings, run_ingest

# Envelopes below are made up for the tests; serials and values are invented.
GOOD = {"inverterSN": "INV1", "sn": "LOG1", "acpower": 1500, "yieldtoday": 8.5, "yieldtotal": 4200.1,
        "uploadTime": "2026-06-01 12:00:00", "utcDateTime": "2026-06-01T10:00:00Z"}


def envelope(result=None, **top):
    body = {"success": True, "exception": None, "code": 0, "result": result}
    body.update(top)
    return json.dumps(body)


def lines_df(spark, lines, rx_seconds=None):
    import datetime as dt
    base = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)
    data = [(line, base + dt.timedelta(seconds=(rx_seconds[i] if rx_seconds else i)), f"f{i % 2}")
            for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "line string, received_at timestamp, source_file string")


def test_statuses_first_match_wins(spark):
    lines = ['{"success": true, "result": {"inverterSN": "X", "yieldtoday": 4.2,}}',
             "<html>502</html>", "",
             envelope(GOOD, success=False, exception="Gerät offline"),
             envelope(GOOD, success=0), envelope(GOOD, success=""), envelope(GOOD, success="0"),
             envelope({}), envelope(None), '{"success": true}', envelope([1, 2]),
             envelope(GOOD), '{"Success": true, "result": {"a": 1}}']
    got = [r["status"] for r in ingest.classify_payloads(lines_df(spark, lines)).orderBy("received_at").collect()]
    assert got == ["malformed", "malformed", "malformed", "api_error", "api_error", "api_error", "ok",
                   "empty", "empty", "empty", "malformed", "ok", "api_error"]


def test_parse_keeps_exact_text_and_integer_codes(spark):
    exact = ('{"success": true, "code": 7, "result": {"acpower": 1500.50, '
             '"big": 12345678901234567890.5, "s": "x", "n": null}}')
    lines = [exact,
             envelope({}, code=1.5), envelope({}, code="7")]
    got = ingest.parse_payloads(lines_df(spark, lines)).orderBy("received_at").collect()
    assert got[0]["result"] == {"acpower": "1500.5", "big": "12345678901234567890.5", "s": "x", "n": None}
    assert [r["code"] for r in got] == [7, None, None]
    assert got[0]["success_raw"] == "true"


def test_typing_rejects_bad_keys_times_and_numbers(spark):
    bad = [dict(GOOD, inverterSN=None), dict(GOOD, sn=""), dict(GOOD, uploadTime="2026-02-30 10:00:00"),
           dict(GOOD, utcDateTime="2026-06-01 10:00"), dict(GOOD, yieldtotal=123456789012.5),
           dict(GOOD, acpower="abc"), dict(GOOD, utcDateTime=""), dict(GOOD, acpower="1500.255")]
    typed = ingest.project_samples(lines_df(spark, [envelope(b) for b in bad])).orderBy("received_at").collect()
    assert [r["reject_reason"] for r in typed] == ["bad_key", "bad_key", "bad_time", "bad_time", "bad_number",
                                                  "bad_number", None, None]
    assert typed[6]["utc_time"] is None
    assert str(typed[7]["ac_power_w"]) == "1500.26"


def test_first_write_wins_and_rerun_appends_nothing(spark, scratch_dir):
    stored = rows.readings(spark, [("2026-06-01 11:00:00", 1, 1)])
    path = f"{scratch_dir}/readings"
    history.write_history(stored, path)
    resent = dict(GOOD, acpower=999)
    old_key = dict(GOOD, uploadTime="2026-06-01 11:00:00")
    lines = lines_df(spark, [envelope(GOOD), envelope(resent), envelope(old_key), "not json",
                             envelope(dict(GOOD, sn=""))])
    by_file = run_ingest(spark, lines, path, f"{scratch_dir}/quarantine").collect()
    totals = {k: sum(r[k] for r in by_file) for k in ("lines", "saved", "duplicate", "failed", "rejected")}
    assert totals == {"lines": 5, "saved": 1, "duplicate": 2, "failed": 1, "rejected": 1}
    table = spark.read.parquet(path)
    assert table.count() == 2
    assert table.where(F.col("upload_time") == F.lit("2026-06-01 12:00:00").cast("timestamp_ntz")) \
        .first()["ac_power_w"] == 1500
    again = run_ingest(spark, lines, path, f"{scratch_dir}/quarantine").collect()
    assert sum(r["saved"] for r in again) == 0 and spark.read.parquet(path).count() == 2
    assert spark.read.parquet(f"{scratch_dir}/quarantine").where("reason = 'malformed'").count() == 1


def test_outcomes_always_list_all_five(spark):
    existing = rows.readings(spark, [])
    counts = {r["outcome"]: r["lines"] for r in
              ingest.outcome_counts(ingest.line_outcomes(lines_df(spark, [envelope(GOOD)]), existing)).collect()}
    assert counts == {"saved": 1, "duplicate": 0, "empty": 0, "failed": 0, "rejected": 0}


def test_landed_text_files_carry_arrival_time_and_path(spark, scratch_dir):
    import os
    from yieldlens.sources.payload_files import read_landed_text
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "polls-01.jsonl"), "w") as fh:
        fh.write(envelope(GOOD) + "\n" + "not json\n")
    lines = read_landed_text(spark, folder)
    got = ingest.classify_payloads(lines).collect()
    assert sorted(r["status"] for r in got) == ["malformed", "ok"]
    assert all(r["received_at"] is not None and r["source_file"].endswith("polls-01.jsonl") for r in got)


def test_a_line_is_exactly_one_object(spark):
    """The lines are damaged on purpose."""
    good = '{"success": true, "code": 0, "result": {"sn": "L"}}'
    lines = {good: "ok", f" {good} ": "ok", f"{good} {good}": "malformed", f"{good},{good}": "malformed", f"{good}}}": "malformed",
             f"{good} left }}": "malformed", f"{good}] x [{good}": "malformed",
             '{"success": false, "success": true, "result": {"sn": "L"}}': "ok",
             '{"success": [], "result": {"sn": "L"}}': "ok", '{"success": {}, "result": {"sn": "L"}}': "ok",
             '{"success": "", "result": {"sn": "L"}}': "api_error"}
    frame = spark.createDataFrame([(line, None, "f") for line in lines], "line string, received_at timestamp, source_file string")
    assert {r["line"]: r["status"] for r in ingest.classify_payloads(frame).collect()} == lines


def test_times_followed_by_a_line_break_are_bad(spark):
    lines = [envelope(dict(GOOD, uploadTime="2026-06-01 12:00:00\n")), envelope(dict(GOOD, utcDateTime="2026-06-01T10:00:00Z\n")), envelope(GOOD)]
    typed = ingest.project_samples(lines_df(spark, lines))
    assert sorted(str(r["reject_reason"]) for r in typed.collect()) == ["None", "bad_time", "bad_time"]


def test_appending_types_each_line_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        read.add(1)
        return line

    lines = lines_df(spark, [envelope({**GOOD, "uploadTime": f"2026-06-01 10:0{i}:00"}) for i in range(5)])
    history.write_history(rows.readings(spark, [("2026-06-01 10:00:00", 1, 1)]), f"{scratch_dir}/readings")
    append_readings(spark, lines.withColumn("line", counted("line")), f"{scratch_dir}/readings")
    assert read.value == 5
