"""Days on which an inverter's output changed for good."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.operators.trends import with_peer_yield

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORTEST = 30
EQUAL = 1e-9


def cut_series(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where to cut a series into level stretches: the first place of each.

    The cuts with the least total cost are found exactly, from the end backwards: the squared
    differences from each stretch's mean, and for each cut 3 ln(n) times the noise, which is
    judged by neighbouring values.  Of equal solutions the one with the fewest cuts counts,
    then the one that cuts earliest.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    centred = values - values.mean()
    penalty = 3 * np.log(n) * np.mean(np.diff(centred) ** 2) / 2
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (centred, centred ** 2))
    ends = np.arange(n + 1)
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -penalty  # the last stretch is not followed by a cut
    for start in range(n - shortest, -1, -1):
        at = ends[start + shortest:]
        own = squares[at] - squares[start] - (sums[at] - sums[start]) ** 2 / (at - start)
        total = np.maximum(own, 0) + penalty + cost[at]
        least = total.min()
        near = np.flatnonzero(total <= least + EQUAL * (squares[n] + 1e-300))
        best = near[np.lexsort((near, cuts[at[near]] + (at[near] < n)))[0]]
        cost[start], following[start] = total[best], at[best]
        cuts[start] = cuts[at[best]] + (at[best] < n)
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _stretches(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    starts = cut_series(days["share"].to_numpy())
    rows, before = [], None
    for start, end in zip(starts, [*starts[1:], len(days)]):
        own = days.iloc[start:end]
        expected = own["expected_kwh"].sum()
        performance = own["own_kwh"].sum() / expected if expected > 0 else None
        rows.append((own["inverter_sn"].iloc[0], own["day"].iloc[0], own["day"].iloc[-1], len(own), performance, before))
        before = performance
    return pd.DataFrame(rows, columns=["inverter_sn", "from_day", "to_day", "days", "performance", "previous_performance"])


def performance_breaks(daily: DataFrame, devices: DataFrame) -> DataFrame:
    """Per inverter, the stretches of days over which its performance stayed level.

    An inverter is compared with its peers on the same days, so weather does not count.  Each
    begins with the day of a lasting change: a failed string, new shade or a cleaning.  An
    inverter's days are judged together; there is one row for each day of its history.
    """
    expected = with_peer_yield(daily, devices)
    shares = (expected.where(F.col("per_kw") + F.col("peer_yield") > 0)
              .select("inverter_sn", "day", (F.col("per_kw") / (F.col("per_kw") + F.col("peer_yield"))).alias("share"),
                      F.col("energy_kwh").cast("double").alias("own_kwh"), (F.col("peer_yield") * F.col("kw")).alias("expected_kwh")))
    return shares.groupBy("inverter_sn").applyInPandas(
        _stretches, "inverter_sn string, from_day date, to_day date, days long, performance double, previous_performance double")
