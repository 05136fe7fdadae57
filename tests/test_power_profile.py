"""The stored power profile against plain ranks.  All figures are made up for the test."""

import math
import random
from collections import defaultdict

from tests import rows
from yieldlens.plans.power_profile import add_to_profile, read_profile


def test_a_profile_grows_run_by_run(spark, scratch_dir):
    draw = random.Random(5)
    log = [(f"202{year}-0{month}-{day:02} {hour:02}:{minute:02}:00", draw.choice([None, draw.randint(0, 5000)]), 1)
           for year in (5, 6) for month in (1, 7) for day in range(1, 21) for hour in (9, 12) for minute in (0, 30)]
    path = f"{scratch_dir}/profile"
    for run, part in (("first", log[:100]), ("second", log[100:]), ("second", log[100:])):
        add_to_profile(rows.readings(spark, part + part[:7]), path, run)
    slots = defaultdict(list)
    for time, power, _ in log:
        if power is not None:
            slots[int(time[5:7]), int(time[11:13])].append(float(power))
    got = {(r.month, r.hour): tuple(r)[3:] for r in read_profile(spark, path).collect()}
    assert got == {slot: (len(v), *(sorted(v)[math.ceil(q * len(v) / 10) - 1] for q in (1, 5, 9))) for slot, v in slots.items()}


def test_large_groups_stay_within_one_percent(spark, scratch_dir):
    power = [(f"2026-05-{1 + i // 3600 % 28:02} 12:{i // 60 % 60:02}:{i % 60:02}", i * 7919 % 30000, 1) for i in range(30000)]
    for run in range(3):
        add_to_profile(rows.readings(spark, power[run::3]), f"{scratch_dir}/profile", f"run{run}")
    found = read_profile(spark, f"{scratch_dir}/profile").first()
    assert found.n == 30000
    assert all(abs(value - q * 30000) <= 300 for value, q in ((found.p10_w, 0.1), (found.p50_w, 0.5), (found.p90_w, 0.9)))
