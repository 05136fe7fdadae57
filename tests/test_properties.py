"""Properties of the daily rollup and the month report on small random inputs."""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import rows
from yieldlens.operators import export, reports, rollup, series

READING = st.tuples(
    st.integers(0, 3),                                    # day offset
    st.integers(0, 5),                                    # hour
    st.one_of(st.none(), st.integers(0, 5000)),           # power
    st.one_of(st.none(), st.integers(0, 3000)),           # counter, hundredths
    st.sampled_from(["A", "B"]),                          # inverter
    st.sampled_from(["L1", "L2"]),                        # logger
    st.integers(0, 3),                                    # arrival order
)


def _brute_force(data):
    first = {}
    for day, hour, power, counter, inv, sn, rx in data:
        key = (inv, sn, day, hour)
        rank = (rx, counter is None, counter or 0, power is None, power or 0)
        if key not in first or rank < first[key][0]:
            first[key] = (rank, power, counter)
    out = {}
    for (inv, sn, day, hour), (_, power, counter) in first.items():
        e, p, n = out.get((inv, day), (None, None, 0))
        e = counter if e is None else (e if counter is None else max(e, counter))
        p = power if p is None else (p if power is None else max(p, power))
        out[(inv, day)] = (e, p, n + 1)
    return out


@settings(max_examples=20, deadline=None)
@given(st.lists(READING, min_size=1, max_size=40))
def test_rollup_equals_brute_force_and_ignores_order_and_repeats(spark, data):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    def frame(items):
        return rows.readings(spark, [(f"2025-06-0{1 + d} {h:02d}:00:00", p, None if c is None else c / 100, inv, sn,
                                      base + dt.timedelta(hours=rx)) for d, h, p, c, inv, sn, rx in items])
    want = {(inv, dt.date(2025, 6, 1 + d)): (None if e is None else Decimal(e) / 100,
                                             None if p is None else Decimal(p), n)
            for (inv, d), (e, p, n) in _brute_force(data).items()}
    for items in (data, list(reversed(data)) + data[:3]):
        got = {(r["inverter_sn"], r["day"]): (r["energy_kwh"], r["peak_acpower"], r["samples"])
               for r in rollup.daily_rollup(frame(items)).collect()}
        assert got == want


def test_exported_reports_keep_null_members(spark, scratch_dir):
    stored = rows.daily(spark, [("2026-06-01", 10), ("2025-06-01", 9)])
    r = rows.readings(spark, [])
    daily = rollup.daily_rollup(r)
    req = rows.requests(spark, [("month", 2026, 6)])
    as_of = dt.date(2026, 6, 10)
    out = export.month_reports(series.month_days(stored, r, daily, req, as_of),
                               reports.month_summary(r, daily, req, as_of), as_of)
    export.write_month_reports(out, f"{scratch_dir}/reports")
    lines = spark.read.text(f"{scratch_dir}/reports").collect()
    record = json.loads(lines[0][0])
    assert len(lines) == 1 and len(record["days"]) == 30
    assert record["days"][0] == {"day": 1, "kwh_this": 10.0, "kwh_last_year": 9.0}
    assert record["days"][1] == {"day": 2, "kwh_this": None, "kwh_last_year": None}
    assert record["summary"] == {"is_current_month": True, "total_kwh": 0.0, "total_last_year_kwh": 0.0,
                                 "delta_pct": None, "best_day_kwh": None, "current_power_w": None,
                                 "today_kwh": 0.0}


def test_refresh_equals_backfill_inside_the_lookback(spark, data_root, scratch_dir):
    import os
    from pyspark.sql import functions as F
    from yieldlens.plans import daily_table
    from yieldlens.schemas import READING_COLUMNS
    tables = os.path.join(data_root, "sf0.001")
    readings = spark.read.parquet(f"{tables}/readings.parquet").select(*READING_COLUMNS)
    stored = spark.read.parquet(f"{tables}/daily_yield.parquet")
    run = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    as_of, days = dt.date(2026, 12, 31), 35
    paths = {}
    for kind in ("refresh", "backfill"):
        paths[kind] = f"{scratch_dir}/{kind}"
        daily_table.import_daily_table(stored, paths[kind])
    daily_table.refresh_daily(spark, readings, paths["refresh"], as_of, run, days)
    daily_table.backfill_daily(spark, readings, paths["backfill"], run)
    window = F.col("day") >= F.lit(as_of - dt.timedelta(days=days))
    cols = ["inverter_sn", "day", "energy_kwh", "peak_acpower", "samples", "updated_at"]
    a = spark.read.parquet(paths["refresh"]).where(window).select(*cols)
    b = spark.read.parquet(paths["backfill"]).where(window).select(*cols)
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    outside = spark.read.parquet(paths["refresh"]).where(~window).select(*cols)
    assert outside.exceptAll(stored.where(~window).select(*cols)).count() == 0


def test_fresh_past_month_series_sums_to_its_total(spark):
    r = rows.readings(spark, [(f"2026-03-{d:02d} 12:00:00", 1, d / 4) for d in range(1, 32, 2)]
                      + [("2025-03-05 12:00:00", 1, 7)])
    daily = rollup.daily_rollup(r)
    stored = daily.withColumn("updated_at", daily["day"].cast("timestamp"))
    req = rows.requests(spark, [("month", 2026, 3)])
    as_of = dt.date(2026, 6, 10)
    total = sum(x["kwh_this"] or 0.0 for x in series.month_series(stored, r, daily, req, as_of).collect())
    summary = reports.month_summary(r, daily, req, as_of).first()
    assert abs(total - summary["total_kwh"]) < 1e-9 and summary["total_last_year_kwh"] == 7.0
