"""Exactly-once sinks and their readers.

Windowed counts are kept batch by batch: :func:`counts_by_batch` aggregates a
micro-batch and writes its own counts to ``<path>/batch_id=<n>``, replacing that
folder, so a batch replayed after a failure overwrites its earlier attempt.
:func:`read_totals` adds them up. Nothing waits for a watermark: a row counts in
its window however late it arrives, and no state outlives a batch.
:func:`fold_batches` adds up old batches once, so that readers have fewer files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from post_analytics.sources.tables import child_names, path_exists

ONE_MINUTE = {"processingTime": "1 minute"}
BATCH_COLUMN = "batch_id"


Aggregate = Callable[[DataFrame], DataFrame]


def counts_by_batch(path: str, aggregate: Aggregate) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer of each micro-batch's own counts to ``<path>/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        aggregate(batch).write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows a file-sink job has committed; empty (with ``schema``) before its first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _added_up(counts: DataFrame, schema: StructType, keys: Sequence[str]) -> DataFrame:
    sums = [c for c in schema.fieldNames() if c not in keys]
    totals = counts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums))
    return totals.select(*schema.fieldNames())


def read_totals(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], folded: str | None = None
) -> DataFrame:
    """Counts per key over all batches (empty before the first); columns beside ``keys`` are added up.

    ``folded`` names the folder that :func:`fold_batches` wrote to: batches in it are not read again.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    counts = spark.read.schema(StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])).parquet(path)
    upto = _last_fold(spark, folded)
    if upto >= 0:
        earlier = spark.read.schema(schema).parquet(f"{folded}/upto={upto}")
        counts = counts.where(F.col(BATCH_COLUMN) > upto).drop(BATCH_COLUMN).unionByName(earlier)
    return _added_up(counts, schema, keys)


def _last_fold(spark: SparkSession, folded: str | None) -> int:
    names = child_names(spark, folded) if folded else []
    return max((int(n[5:]) for n in names if n.startswith("upto=") and path_exists(spark, f"{folded}/{n}/_SUCCESS")), default=-1)


def fold_batches(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], folded: str) -> int:
    """Add up all batches before the newest one into ``<folded>/upto=<n>``; returns ``n``, -1 if there are none.

    The newest batch may still be replayed, so it stays apart. Batch folders that are
    folded are no longer read and may be deleted.
    """
    batches = sorted(int(n.split("=")[1]) for n in child_names(spark, path) if n.startswith(f"{BATCH_COLUMN}="))
    if len(batches) < 2 or batches[-2] <= _last_fold(spark, folded):
        return _last_fold(spark, folded)
    upto = batches[-2]
    older = spark.read.schema(StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])).parquet(path)
    older = older.where(F.col(BATCH_COLUMN).between(_last_fold(spark, folded) + 1, upto)).drop(BATCH_COLUMN)
    if (last := _last_fold(spark, folded)) >= 0:
        older = older.unionByName(spark.read.schema(schema).parquet(f"{folded}/upto={last}"))
    _added_up(older, schema, keys).write.mode("overwrite").parquet(f"{folded}/upto={upto}")
    return upto


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """Apply ``trigger`` (default: every minute) to a stream writer."""
    return writer.trigger(**(trigger or ONE_MINUTE))


def start_counts(
    rows: DataFrame, aggregate: Aggregate, path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Keep the counts that ``aggregate`` makes of each micro-batch of ``rows`` under ``path``."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).foreachBatch(counts_by_batch(path, aggregate)).start()


def start_files(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: Sequence[str] = (),
    name: str | None = None,
) -> StreamingQuery:
    """Append rows to a Parquet table through the exactly-once file sink."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
