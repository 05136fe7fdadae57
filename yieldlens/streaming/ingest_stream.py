"""Continuous ingest of landed poll lines.

Every micro-batch is typed and judged against the readings table as it stands, which
is the deduplication state: a key stays stored forever, so it never needs to expire
from a state store.  Per batch the job first writes a log of its outcomes, its
quarantined lines and the readings it will append, and only then appends.  A replayed
batch (after a failure or restart) finds its log, reuses it and appends what the table
still lacks, so no line is counted twice and no reading is appended twice.  A stream with
a new checkpoint counts its batches from 0 again, so the log tells batches apart by the
stream's id as well.  No other job may append the same readings while a batch runs.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yieldlens.operators.ingest import (OUTCOMES, new_readings, quarantined, rank_accepted, stored_keys,
                                        stored_line_keys, typed_lines, typed_outcomes)
from yieldlens.plans.history import append_history
from yieldlens.schemas import READING_COLUMNS, READING_KEY
from yieldlens.sources.tables import exists
from yieldlens.streaming.batches import each_batch


def _batch_dir(root: str, batch: str) -> str:
    return f"{root}/batch_id={batch}"


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it made the checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def ingest_batch(batch: DataFrame, batch_id: str, readings_path: str, log_path: str) -> None:
    """Ingest one micro-batch (idempotent per ``batch_id``, which names the stream too)."""
    spark = batch.sparkSession
    log = _batch_dir(f"{log_path}/new_readings", batch_id)
    replayed = exists(spark, f"{log}/_SUCCESS")
    if not replayed:
        typed = typed_lines(batch).checkpoint(eager=True)
        existing = spark.read.parquet(readings_path).select(*READING_KEY, "day", "month_start")
        stored = stored_line_keys(typed, existing).checkpoint(eager=True)
        (typed_outcomes(typed, stored).groupBy("outcome").count()
         .write.mode("overwrite").parquet(_batch_dir(f"{log_path}/outcomes", batch_id)))
        (quarantined(typed).write.mode("overwrite")
         .parquet(_batch_dir(f"{log_path}/quarantine", batch_id)))
        new_readings(rank_accepted(typed), stored).write.mode("overwrite").parquet(log)
    pending = spark.read.parquet(log).select(*READING_COLUMNS)
    if replayed:  # the table may hold a part of the log
        existing = spark.read.parquet(readings_path).select(*READING_KEY, "day", "month_start")
        pending = pending.join(stored_keys(existing, pending), list(READING_KEY), "left_anti").checkpoint(eager=True)
    append_history(pending, readings_path)


def start_ingest_stream(lines: DataFrame, readings_path: str, log_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start ingesting a stream of payload lines into the readings history table."""
    writer = (lines.writeStream
              .foreachBatch(each_batch(lines, lambda df, batch_id: ingest_batch(
                  df, f"{stream_id(df.sparkSession, checkpoint)}-{batch_id}", readings_path, log_path)))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def appended_readings(spark: SparkSession, log_path: str) -> DataFrame:
    """Every reading the stream appended so far."""
    return spark.read.parquet(f"{log_path}/new_readings").select(*READING_COLUMNS)


def running_outcomes(spark: SparkSession, log_path: str) -> DataFrame:
    """Outcome counts over every processed batch, all five outcomes present."""
    counts = (spark.read.parquet(f"{log_path}/outcomes").groupBy("outcome")
              .agg(F.sum("count").alias("_n")))
    outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return outcomes.join(counts, "outcome", "left").select(
        "outcome", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("lines"))
