"""Sketch accuracy against exact answers on the sample tables."""

import math
import os

from pyspark.sql import functions as F

from yieldlens import jobs


def test_active_devices_within_error_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    approx = jobs.approx_active_devices_by_day(spark, tables)
    exact = (spark.read.parquet(f"{tables}/readings.parquet")
             .groupBy(F.to_date("upload_time").alias("day")).agg(F.countDistinct("inverter_sn").alias("n")))
    rows = approx.join(exact, "day", "full").collect()
    assert all(r["approx_devices"] is not None and r["n"] is not None for r in rows)
    errors = [abs(r["approx_devices"] - r["n"]) / r["n"] for r in rows]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_energy_quantiles_rank_within_one_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {(r["year"], r["month"]): r for r in jobs.approx_daily_energy_quantiles(spark, tables).collect()}
    values = {}
    for r in jobs.daily_rollup(spark, tables).where("energy_kwh is not null").collect():
        values.setdefault((r["day"].year, r["day"].month), []).append(float(r["energy_kwh"]))
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50_kwh"), (0.9, "p90_kwh")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[key][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 0)
