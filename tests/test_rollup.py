import datetime as dt
from decimal import Decimal

from tests import rows
from yieldlens.operators import rollup
from yieldlens.operators.merge import rollup_changes, upsert_daily
from yieldlens.plans import daily_table

RUN = dt.datetime(2027, 1, 1, 0, 30, tzinfo=dt.timezone.utc)


def _by_day(df):
    return {r["day"]: r for r in df.collect()}


def test_daily_energy_is_the_days_largest_counter(spark):
    r = rows.readings(spark, [("2024-11-03 23:55:00", 0, 4.25), ("2024-11-03 07:10:00", 90, 0.4),
                              ("2024-11-04 00:00:00", 2310, 0.1), ("2024-11-03 11:45:00", 2740, 4.25)])
    days = _by_day(rollup.daily_rollup(r))
    third, fourth = days[dt.date(2024, 11, 3)], days[dt.date(2024, 11, 4)]
    assert (third["energy_kwh"], third["peak_acpower"], third["samples"]) == (Decimal("4.25"), Decimal("2740.00"), 3)
    assert (fourth["energy_kwh"], fourth["peak_acpower"], fourth["samples"]) == (Decimal("0.10"), Decimal("2310.00"), 1)


def test_counter_drop_keeps_the_maximum(spark):
    r = rows.readings(spark, [("2025-06-01 08:00:00", 1, 5), ("2025-06-01 09:00:00", 1, 0),
                              ("2025-06-01 10:00:00", 1, 3)])
    assert rollup.daily_rollup(r).first()["energy_kwh"] == Decimal("5.00")


def test_all_null_day_is_stored_as_null_with_its_samples(spark):
    r = rows.readings(spark, [("2025-06-01 08:00:00", None, None), ("2025-06-01 09:00:00", None, None)])
    row = rollup.daily_rollup(r).first()
    assert row["energy_kwh"] is None and row["peak_acpower"] is None and row["samples"] == 2


def test_devices_keep_their_own_maxima(spark):
    r = rows.readings(spark, [("2025-06-01 12:00:00", 1, 10, "A"), ("2025-06-01 12:00:00", 1, 7, "B")])
    got = {x["inverter_sn"]: x["energy_kwh"] for x in rollup.daily_rollup(r).collect()}
    assert got == {"A": Decimal("10.00"), "B": Decimal("7.00")}


def test_repeated_key_keeps_the_first_received_row(spark):
    first = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    r = rows.readings(spark, [("2025-06-01 12:00:00", 1, 9, "A", "L", first + dt.timedelta(hours=1)),
                              ("2025-06-01 12:00:00", 1, 5, "A", "L", first),
                              ("2025-06-01 12:00:00", 1, 5, "A", "L", first)])
    row = rollup.daily_rollup(r).first()
    assert row["energy_kwh"] == Decimal("5.00") and row["samples"] == 1


def test_receive_time_ties_prefer_the_smallest_counter_nulls_last(spark):
    same = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    r = rows.readings(spark, [("2025-06-01 12:00:00", 1, None, "A", "L", same),
                              ("2025-06-01 12:00:00", 1, 8, "A", "L", same),
                              ("2025-06-01 12:00:00", 1, 6, "A", "L", same)])
    assert rollup.daily_rollup(r).first()["energy_kwh"] == Decimal("6.00")


def test_latest_reading_keeps_a_null_power(spark):
    r = rows.readings(spark, [("2025-06-01 12:00:00", 800, 1), ("2025-06-02 12:00:00", None, 2)])
    row = rollup.latest_reading(r).first()
    assert row["ac_power_w"] is None and row["upload_time"] == dt.datetime(2025, 6, 2, 12)


def test_backfill_twice_changes_nothing_and_a_late_reading_one_day(spark, scratch_dir):
    path = f"{scratch_dir}/daily"
    log = [("2024-12-30 10:20:00", 310, 1.7), ("2024-12-31 13:05:00", 620, 2.9), ("2025-01-01 09:30:00", 45, 0.2)]
    daily_table.backfill_daily(spark, rows.readings(spark, log), path, RUN)
    again = daily_table.backfill_daily(spark, rows.readings(spark, log), path, RUN).collect()
    assert {c["action"]: c["rows"] for c in again} == {"inserted": 0, "updated": 0, "unchanged": 3, "retained": 0}
    late = rows.readings(spark, [*log, ("2024-12-31 15:40:00", 150, 3.6)])
    changes = {c["action"]: c["rows"] for c in daily_table.backfill_daily(spark, late, path, RUN).collect()}
    assert changes == {"inserted": 0, "updated": 1, "unchanged": 2, "retained": 0}
    got = {r["day"].day: (r["energy_kwh"], r["samples"]) for r in spark.read.parquet(path).collect()}
    assert got == {30: (Decimal("1.70"), 1), 31: (Decimal("3.60"), 2), 1: (Decimal("0.20"), 1)}


def test_backfill_keeps_stored_days_without_readings(spark, scratch_dir):
    path = f"{scratch_dir}/daily"
    daily_table.import_daily_table(rows.daily(spark, [("2025-05-01", 7)]), path)
    before = spark.read.parquet(path).first()
    daily_table.backfill_daily(spark, rows.readings(spark, [("2025-06-01 12:00:00", 1, 2)]), path, RUN)
    after = {r["day"]: r for r in spark.read.parquet(path).collect()}
    assert after[dt.date(2025, 5, 1)]["updated_at"] == before["updated_at"]
    assert after[dt.date(2025, 6, 1)]["updated_at"] != before["updated_at"]


def test_refresh_window_starts_at_midnight_of_the_lookback(spark, scratch_dir):
    path = f"{scratch_dir}/daily"
    stored = rows.daily(spark, [(f"2026-05-0{i}", 1) for i in range(1, 7)])
    daily_table.import_daily_table(stored, path)
    late = rows.readings(spark, [("2026-05-05 23:59:59", 1, 50), ("2026-05-06 00:00:00", 1, 60)])
    daily_table.refresh_daily(spark, late, path, dt.date(2026, 6, 10), RUN, days=35)
    got = {r["day"]: r["energy_kwh"] for r in spark.read.parquet(path).collect()}
    assert got[dt.date(2026, 5, 6)] == Decimal("60.00")
    assert all(got[dt.date(2026, 5, i)] == Decimal("1.00") for i in range(1, 6))


def test_upsert_labels_every_action_and_counts_affected_rows(spark):
    stored = rows.daily(spark, [("2025-06-01", 5), ("2025-06-02", 6), ("2025-06-03", 7)])
    fresh = rows.daily(spark, [("2025-06-01", 5), ("2025-06-02", 4), ("2025-06-04", 1)]).drop("updated_at")
    merged = upsert_daily(stored, fresh, RUN)
    actions = {r["day"].day: r["action"] for r in merged.collect()}
    assert actions == {1: "unchanged", 2: "updated", 3: "retained", 4: "inserted"}
    counts = {r["action"]: (r["rows"], r["affected"]) for r in rollup_changes(merged).collect()}
    assert counts == {"inserted": (1, 1), "updated": (1, 2), "unchanged": (1, 0), "retained": (1, 0)}


def test_without_keys_the_day_is_the_largest_device(spark):
    r = rows.readings(spark, [("2025-06-01 12:00:00", 1, 10, "A"), ("2025-06-01 12:00:00", 1, 7, "B")])
    out = rollup.daily_rollup(r, keys=()).collect()
    assert [(x["day"], x["energy_kwh"], x["samples"]) for x in out] == [(dt.date(2025, 6, 1), Decimal("10.00"), 2)]
    assert rollup.latest_reading(r, keys=()).count() == 1
    assert rollup.day_energy(r, dt.date(2025, 6, 1), keys=()).first()["energy_kwh"] == Decimal("10.00")
