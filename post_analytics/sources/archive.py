"""Archive layouts and their readers and writers.

* **Legacy window archive**: one Parquet folder per five-minute window,
  ``<root>/<window end, epoch ms>.parquet/``, with camel-case columns
  ``user, id, text, location, hasMedia`` and no time column.
* **Consolidated table**: the same rows and columns without the window.
* **Window archive** (ours): post records partitioned by ``window_end_ms``,
  so a time slice reads only its partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from post_analytics.operators.posts import POST_COLUMNS
from post_analytics.schemas import LEGACY_POST

LEGACY_COLUMNS = ["user", "id", "text", "location", "hasMedia"]


def posts_to_consolidated(posts: DataFrame) -> DataFrame:
    """Post records in the columns of the consolidated table, which has no time."""
    return posts.select(F.col("user_id").alias("user"), "id", "text", "location", F.col("has_media").alias("hasMedia"))


def consolidated_to_posts(legacy: DataFrame) -> DataFrame:
    """Legacy rows in the current post layout; the legacy layout has no time."""
    return legacy.select(
        F.col("user").alias("user_id"),
        "id",
        "text",
        "location",
        F.col("hasMedia").alias("has_media"),
        F.lit(None).cast("timestamp").alias("created_at"),
    )


def legacy_windows_to_posts(legacy: DataFrame, window: str = "window_ms") -> DataFrame:
    """Legacy window rows in the current layout, keeping the window as ``window_end_ms``."""
    return legacy.select(
        F.col("user").alias("user_id"),
        "id",
        "text",
        "location",
        F.col("hasMedia").alias("has_media"),
        F.lit(None).cast("timestamp").alias("created_at"),
        F.col(window).alias("window_end_ms"),
    )


def read_legacy_window_folders(spark: SparkSession, root: str) -> DataFrame:
    """Scan every ``<root>/<ms>.parquet`` window folder as one table with ``window_ms``.

    The window comes from the folder name, through the file-path metadata
    column, so no listing happens on the driver beyond the glob.
    """
    scanned = spark.read.schema(LEGACY_POST).parquet(f"{root.rstrip('/')}/*.parquet")
    window = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d+)\.parquet/", 1).cast("long")
    return scanned.select(window.alias("window_ms"), *LEGACY_COLUMNS)


def compact(df: DataFrame, target: str, max_files: int = 100) -> int:
    """Write ``df`` to ``target`` as at most ``max_files`` Parquet files, replacing it.

    ``coalesce`` merges input partitions without a shuffle; it never adds
    partitions. Rows are unchanged (no deduplication). Returns the row count
    of the written table, read back from its footers.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    df.coalesce(max_files).write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target).count()


def join_archives(streamed: DataFrame, legacy: DataFrame, target: str, max_files: int = 100) -> int:
    """Write post records and legacy archive rows to one consolidated table; see :func:`compact`.

    A streamed archive has a small file for every window. Merged as they come, those would fill most
    files and leave all legacy rows to the few others, so rows are dealt out evenly first.
    """
    joined = posts_to_consolidated(streamed).unionByName(legacy.select(*LEGACY_COLUMNS))
    return compact(joined.hint("rebalance"), target, max_files)


def replace_table(spark: SparkSession, made: str, target: str) -> str | None:
    """Put the finished table ``made`` in the place of ``target`` by renaming, on one file system.

    The earlier table is kept; returns its new path, or None where there was none.
    If ``made`` cannot take the place, the earlier table returns to it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    earlier = f"{target}-before-{uuid.uuid4().hex[:12]}" if fs.exists(path(target)) else None
    if earlier and not fs.rename(path(target), path(earlier)):
        raise OSError(f"{target} cannot be moved aside")
    if not fs.exists(path(made)) or not fs.rename(path(made), path(target)):
        if earlier:
            fs.rename(path(earlier), path(target))
        raise OSError(f"{made} cannot take the place of {target}")
    return earlier


def write_window_archive(posts: DataFrame, target: str, window_col: str = "window_end_ms") -> None:
    """Write posts partitioned by window end, replacing only the windows written.

    The rebalancing shuffle brings a window's rows together, and adaptive execution
    splits windows that are too large for one task over several tasks and files.
    Posts without a window keep a partition of their own.
    """
    (
        posts.hint("rebalance", window_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(window_col)
        .parquet(target)
    )


def read_consolidated_table(spark: SparkSession, path: str) -> DataFrame:
    """A consolidated table (legacy columns) at ``path``, as post records."""
    return consolidated_to_posts(spark.read.schema(LEGACY_POST).parquet(path))


def read_window_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read a window archive; filters on ``window_end_ms`` prune partitions.

    An archive has a folder for every window, so each listing task takes many of them.
    """
    tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(tasks)
    spark.conf.set(tasks, str(spark.sparkContext.defaultParallelism))
    try:
        return spark.read.parquet(root).select(*POST_COLUMNS, F.col("window_end_ms").cast("long"))
    finally:
        spark.conf.set(tasks, before)
