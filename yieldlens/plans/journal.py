"""Unfinished work beside a table, so that a run that stops halfway loses nothing.

A run saves what it is about to apply as an entry of the table's journal, applies it, and
removes the entry.  If it stops in between, the entry stays, and the next run applies it
first.  Entries of other runs are never deleted, only marked as applied.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yieldlens.sources.tables import exists, hadoop_path


def _folder(path: str, kind: str) -> str:
    return f"{path.rstrip('/')}_{kind}"


def save_entry(rows: DataFrame, path: str, kind: str) -> str:
    """Save rows in the journal of the table at ``path``; returns where."""
    entry = f"{_folder(path, kind)}/{uuid.uuid4().hex}"
    rows.write.parquet(entry)
    return entry


def drop_entry(spark: SparkSession, entry: str) -> None:
    """Remove an entry that this run saved."""
    fs, jpath = hadoop_path(spark, entry)
    fs.delete(jpath, True)


def open_entries(spark: SparkSession, path: str, kind: str) -> list[str]:
    """Complete entries that earlier runs saved but did not finish, oldest first."""
    fs, folder = hadoop_path(spark, _folder(path, kind))
    if not fs.exists(folder):
        return []
    entries = [s.getPath().toString() for s in sorted(fs.listStatus(folder), key=lambda s: s.getModificationTime())]
    return [e for e in entries if exists(spark, f"{e}/_SUCCESS") and not exists(spark, f"{e}/_REPLAYED")]


def mark_applied(spark: SparkSession, entry: str) -> None:
    fs, jpath = hadoop_path(spark, f"{entry}/_REPLAYED")
    fs.createNewFile(jpath)


def finish_replacing(spark: SparkSession, path: str, kind: str, write: Callable[[DataFrame, str], None]) -> None:
    """Write what earlier runs saved for the table at ``path`` but may not have written."""
    for entry in open_entries(spark, path, kind):
        write(spark.read.parquet(entry), path)
        mark_applied(spark, entry)


def replace_safely(rows: DataFrame, path: str, kind: str, write: Callable[[DataFrame, str], None]) -> None:
    """Have ``write`` overwrite partitions of a table, with the rows saved until that is done.

    Overwriting removes a partition before its new rows are in place.  If the run stops there,
    ``finish_replacing`` puts them in place; call it before the table is read again.
    """
    entry = save_entry(rows, path, kind)
    write(rows.sparkSession.read.parquet(entry), path)
    drop_entry(rows.sparkSession, entry)
