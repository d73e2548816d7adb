"""Readers for the project's tables, with declared schemas.

A table is addressed by a folder and a name and stored as ``<folder>/<name>.parquet``
(a single file or a folder of part files). Reading with a declared schema
avoids footer inference and keeps nested-field pruning effective.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from post_analytics.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Batch read of table ``name`` under ``folder``."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Raw statuses as delivered by the stream client."""
    return read_table(spark, folder, "statuses")


def read_status_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed status JSON lines with their file and line number."""
    return read_table(spark, folder, "status_lines")


def read_archive_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy window archive, one row per archived post and window."""
    return read_table(spark, folder, "archive_windows")


def read_media_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stored has-media predictions of sampled statuses."""
    return read_table(spark, folder, "media_scores")


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path) if fs.exists(hadoop_path) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) file system."""
    return _status(spark, path) is not None


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under folder ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def _is_file(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isFile()


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of table ``name``: new Parquet files are picked up as they land.

    A table stored as one file is streamed by watching its folder with a
    file-name filter; a table stored as a folder is watched directly.
    """
    schema = schema or TABLE_SCHEMAS[name]
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
