"""Level stretches of a series against all ways to cut it.  All figures are made up for the test."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from tests import rows
from yieldlens.operators.breaks import cut_series, performance_breaks


@pytest.mark.parametrize("seed", range(12))
def test_cuts_are_the_cheapest_of_all(seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([rng.normal(level, 0.3, rng.integers(3, 7)) for level in rng.integers(0, 4, 4)])
    n, penalty = len(values), 3 * np.log(len(values)) * np.mean(np.diff(values) ** 2) / 2

    def cost(cuts):
        parts = np.split(values, cuts)
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(cuts)

    ways = [cuts for k in range(n // 3) for cuts in combinations(range(3, n - 2), k)
            if all(b - a >= 3 for a, b in zip((0, *cuts), (*cuts, n)))]
    assert tuple(cut_series(values, 3)[1:]) == min(ways, key=cost)


def test_a_series_without_noise_stays_whole():
    assert cut_series(np.full(500, 0.1 + 0.2)) == [0]
    assert cut_series(np.arange(59.0)) == [0]


def test_an_inverter_that_loses_half_its_output(spark):
    start = dt.date(2026, 1, 1)
    days = [(str(start + dt.timedelta(days=i)), energy, name) for i in range(90)
            for name, energy in (("A", 10 if i < 40 else 5), ("B", 10 + i % 3), ("C", 12 + i % 2), ("D", 11))]
    devices = spark.createDataFrame([(name, rows.dec(2)) for name in "ABCD"] + [("none", None)], "inverter_sn string, capacity_kw decimal(8,2)")
    found = {(r.inverter_sn, r.from_day): r for r in performance_breaks(rows.daily(spark, days), devices).collect()}
    before, after = found["A", start], found["A", start + dt.timedelta(days=40)]
    assert (before.days, before.to_day, before.previous_performance) == (40, start + dt.timedelta(days=39), None)
    assert after.days == 50 and after.previous_performance == before.performance > 1.8 * after.performance
    assert len([key for key in found if key[0] == "A"]) == 2
