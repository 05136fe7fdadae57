"""Landed poll files, read in batch or as a stream.

Landed files are JSON-lines text (one vendor envelope per line); a line's arrival
time is its file's modification time and its source is the file path.  Tables that
already hold ``(line, received_at, source_file)`` rows, such as a landing table kept in
Parquet, are read with the same explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.schemas import PAYLOAD_LINES_SCHEMA


def _from_text(df: DataFrame) -> DataFrame:
    return df.select(F.col("value").alias("line"),
                     F.col("_metadata.file_modification_time").alias("received_at"),
                     F.col("_metadata.file_path").alias("source_file"))


def read_landed_text(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of landed JSON-lines files."""
    return _from_text(spark.read.text(path))


def stream_landed_text(spark: SparkSession, path: str, files_per_batch: int = 100) -> DataFrame:
    """Streaming read of landed JSON-lines files, oldest files first."""
    return _from_text(spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path))


def stream_landed_table(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming read of landed Parquet files of payload lines, oldest files first."""
    return (spark.readStream.schema(PAYLOAD_LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(path)
            .select("line", "received_at", "source_file"))
