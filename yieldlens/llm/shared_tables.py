"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from yieldlens.session import work_path

BROADCAST_ROWS = 1 << 21
BATCH_SETTING, USUAL_BATCH, TEXT_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", "8m"


def use_text_batches(spark: SparkSession) -> None:
    """Have texts handed to Python in batches of 8 MB, which keeps the memory of a task small.

    Changes the session's setting, unless the user has already changed it from Spark's own.
    """
    if spark.conf.get(BATCH_SETTING) == USUAL_BATCH:
        spark.conf.set(BATCH_SETTING, TEXT_BATCH)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table once under the session's checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and columns they do not
    need are not read.
    """
    path = work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def broadcast_if_few(frame: DataFrame) -> DataFrame:
    """Have a stored table of keys broadcast if it has at most ``BROADCAST_ROWS`` rows.

    Beyond that, joins with it shuffle both sides.
    """
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame
