"""Read the stored tables of a folder.

Each table is Parquet, either a single file ``<name>.parquet`` or a folder of the same
name (possibly partitioned, as written by the history and daily-table jobs).  Readers
select only the columns a job needs so the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read a stored table, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_parquet(spark: SparkSession, path: str,
                 columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read a Parquet table by path, optionally projected to ``columns``."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that file system takes it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table exists at ``path`` (any Hadoop file system)."""
    fs, jpath = hadoop_path(spark, path)
    return bool(fs.exists(jpath))
