"""Battery wear: charge cycles of every depth, by rainflow counting.

Small swings of the charge are cycles within larger ones.  Counting takes out the smallest
closed swings first, whatever their order in time, and leaves a short remainder of ever
larger and then ever smaller steps.  Each month of an inverter is counted by itself, and the
months' remainders are counted again in order, which gives the same cycles as the whole
history at once.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.operators.readings import dedup_readings, local_day
from yieldlens.schemas import READING_COLUMNS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Everything up to the charge decides which row of a repeated reading counts.
CHARGE_INPUT = READING_COLUMNS[:READING_COLUMNS.index("soc") + 1]


def count_cycles(values: Iterable[int]) -> tuple[Counter, list[int]]:
    """How many closed cycles of each size a series of values has, and the values left."""
    cycles, left = Counter(), []
    for value in values:
        if left and value == left[-1]:
            continue
        if len(left) > 1 and (left[-1] > left[-2]) == (value > left[-1]):
            left.pop()  # neither a high nor a low
        left.append(value)
        while len(left) > 3 and (middle := abs(left[-2] - left[-3])) <= min(abs(left[-3] - left[-4]), abs(left[-1] - left[-2])):
            cycles[middle] += 1
            del left[-3:-1]
    return cycles, left


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _monthly(batches):
    for (inverter, month), charges in groupby(_rows(batches), lambda row: row[:2]):
        cycles, left = count_cycles(charge for *_, charge in charges)
        yield pa.record_batch([pa.array([inverter], pa.string()), pa.array([month], pa.date32()),
                               pa.array([left], pa.list_(pa.int64())), pa.array([list(cycles.items())], pa.map_(pa.int64(), pa.int64()))],
                              ["inverter_sn", "month_start", "left", "cycles"])


def _joined(batches):
    """Sizes of steps and how many half cycles they make, over an inverter's months in order."""
    for inverter, months in groupby(_rows(batches), lambda row: row[0]):
        months = list(months)
        cycles, left = count_cycles(chain.from_iterable(values for *_, values, _ in months))
        for *_, counted in months:
            cycles.update(dict(counted))
        halves = Counter({size: 2 * n for size, n in cycles.items()})
        halves.update(abs(a - b) for a, b in zip(left, left[1:]))
        yield pa.record_batch([pa.array([inverter] * len(halves), pa.string()), pa.array(halves.keys(), pa.int64()),
                               pa.array(halves.values(), pa.int64())], ["inverter_sn", "size", "halves"])


def battery_cycles(readings: DataFrame) -> DataFrame:
    """Per inverter and ``depth_band`` (10 to 100 points of charge): ``cycles`` and ``full_cycles``.

    A step that never closes is half a cycle.  ``full_cycles`` weighs each cycle by its depth.
    Missing charges and those outside 0 to 100 are skipped; an inverter whose charge never
    changes has no row.
    """
    month = ("inverter_sn", "month_start")
    charges = (dedup_readings(readings.withColumn("month_start", F.trunc(local_day(), "month")), CHARGE_INPUT, cluster=month)
               .where("soc between 0 and 100").sortWithinPartitions(*month, "upload_time", "sn")
               .select(*month, (F.col("soc") * 100).cast("long").alias("charge")))
    months = charges.mapInArrow(_monthly, "inverter_sn string, month_start date, left array<long>, cycles map<long,long>")
    steps = (months.repartition("inverter_sn").sortWithinPartitions(*month)
             .mapInArrow(_joined, "inverter_sn string, size long, halves long"))
    return (steps.groupBy("inverter_sn", (F.ceil(F.col("size") / 1000) * 10).cast("int").alias("depth_band"))
            .agg((F.sum("halves") / 2).alias("cycles"), (F.sum(F.col("size") * F.col("halves")) / 20_000).alias("full_cycles")))
