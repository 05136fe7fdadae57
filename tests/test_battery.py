"""Charge cycles against counting by hand and in any order.  All charges are made up for the test."""

import datetime as dt
import random
from collections import Counter

import pytest

from tests import rows
from yieldlens.operators.battery import battery_cycles, count_cycles
from yieldlens.schemas import READINGS_SCHEMA


def _charges(spark, log):
    """Rows are (inverter, upload_time, charge, seconds until received)."""
    out = []
    for inverter, time, charge, received in log:
        values = dict.fromkeys(READINGS_SCHEMA.names)
        values.update(inverter_sn=inverter, sn="LOG1", upload_time=rows.ts(time), soc=rows.dec(charge),
                      received_at=rows.RX + dt.timedelta(seconds=received))
        out.append(tuple(values.values()))
    return spark.createDataFrame(out, READINGS_SCHEMA).repartition(3)


def _taken_out_anywhere(values, rng):
    """Halves of each size when closed swings are taken out in a random order."""
    values = [v for i, v in enumerate(values) if i == 0 or v != values[i - 1]]
    values = [v for i, v in enumerate(values) if i in (0, len(values) - 1) or (v > values[i - 1]) != (values[i + 1] > v)]
    halves = Counter()
    while closed := [i for i in range(1, len(values) - 2) if abs(values[i] - values[i + 1])
                     <= min(abs(values[i] - values[i - 1]), abs(values[i + 2] - values[i + 1]))]:
        i = rng.choice(closed)
        halves[abs(values[i] - values[i + 1])] += 2
        del values[i:i + 2]
    halves.update(abs(a - b) for a, b in zip(values, values[1:]))
    return halves


@pytest.mark.parametrize("seed", range(20))
def test_slices_count_like_the_whole_in_any_order(seed):
    rng = random.Random(seed)
    values = [rng.randrange(12) for _ in range(rng.randrange(1, 80))]
    cut = rng.randrange(len(values) + 1)
    (one, left), (other, right) = count_cycles(values[:cut]), count_cycles(values[cut:])
    joined, rest = count_cycles(left + right)
    halves = Counter({size: 2 * n for size, n in (one + other + joined).items()})
    halves.update(abs(a - b) for a, b in zip(rest, rest[1:]))
    assert halves == _taken_out_anywhere(values, rng)


def test_cycles_by_depth_over_two_months(spark):
    log = [("A", "2026-05-31 08:00:00", 20, 1), ("A", "2026-05-31 09:00:00", 80, 2), ("A", "2026-05-31 10:00:00", 70, 3),
           ("A", "2026-05-31 10:00:00", 5, 9), ("A", "2026-06-01 09:00:00", 90, 4), ("A", "2026-06-01 10:00:00", 110, 5),
           ("A", "2026-06-01 11:00:00", None, 6), ("A", "2026-06-02 09:00:00", 10, 7), ("flat", "2026-06-02 09:00:00", 50, 8)]
    got = {(r.inverter_sn, r.depth_band): (r.cycles, r.full_cycles) for r in battery_cycles(_charges(spark, log)).collect()}
    assert got == {("A", 10): (1.0, 0.1), ("A", 70): (0.5, 0.35), ("A", 80): (0.5, 0.4)}
    assert battery_cycles(_charges(spark, log).limit(0)).collect() == []
