"""Work on the rows of a stream's batches, such as merges into tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

ADAPTIVE = "spark.sql.adaptive.enabled"


def each_batch(stream: DataFrame, work: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``work`` as a function for ``foreachBatch``, under the session's own adaptive execution.

    Spark turns adaptive execution off for a stream, because its state has a fixed number of
    partitions.  Work on a finished batch has no state.  Without adaptive execution each of its
    shuffles would run, and write files, in as many tasks as the state has partitions, however
    few rows a batch brings.
    """
    adaptive = stream.sparkSession.conf.get(ADAPTIVE)

    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, adaptive)
        try:
            work(batch, batch_id)
        finally:
            conf.set(ADAPTIVE, before)
    return run
