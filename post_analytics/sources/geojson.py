"""GeoJSON output for heat-map cells.

Features are built as JSON text on the executors. Collections are written
without collecting them anywhere: each shard (a geohash prefix) is numbered
in one task and written as one FeatureCollection document, line by line.
Each shard lands in one file under
``<path>/collections/collection=<shard>/``; prefix length 0 gives a single
collection named ``all``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COLLECTION_HEAD = '{"type":"FeatureCollection","features":['
COLLECTION_TAIL = "]}"
SINGLE_COLLECTION = "all"


def feature_json(features: DataFrame) -> F.Column:
    """GeoJSON ``Feature`` text of a row of :func:`post_analytics.operators.cells.features_of`."""
    return F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.col("id"),
            F.struct(F.lit("Polygon").alias("type"), F.array(F.col("ring")).alias("coordinates")).alias("geometry"),
            F.struct(
                F.col("title"),
                F.col("description"),
                F.col("stroke_opacity").alias("stroke-opacity"),
                F.col("fill"),
                F.col("fill_opacity").alias("fill-opacity"),
            ).alias("properties"),
        )
    )


def feature_rows(features: DataFrame, shard_length: int = 0) -> DataFrame:
    """Feature columns plus ``geohash``, ``shard`` (first ``shard_length`` characters) and ``feature`` JSON."""
    if shard_length < 0:
        raise ValueError("shard prefix length must be 0 or more")
    shard = F.substring(F.col("id"), 1, shard_length) if shard_length else F.lit("")
    return features.select(
        F.col("id").alias("geohash"),
        shard.alias("shard"),
        feature_json(features).alias("feature"),
        *features.columns,
    )


def write_feature_collections(rows: DataFrame, path: str) -> None:
    """Write one FeatureCollection file per shard, features by count descending.

    ``rows`` has ``shard``, ``feature``, ``c`` and ``geohash`` columns. A
    window partitioned by shard numbers the features and marks the last one,
    so each line is complete on its own: the first carries the collection
    head, the others a leading comma, the last the closing brackets. The
    window sorts each shard in one task (spilling if needed) and that task
    writes the shard's file in order.
    """
    collection = F.when(F.col("shard") == "", F.lit(SINGLE_COLLECTION)).otherwise(F.col("shard"))
    order = Window.partitionBy("collection").orderBy(F.desc("c"), F.asc("geohash"))
    numbered = (
        rows.select(collection.alias("collection"), "feature", "c", "geohash")
        .withColumn("seq", F.row_number().over(order))
        .withColumn("is_last", F.lead("geohash").over(order).isNull())
    )
    line = F.concat(
        F.when(F.col("seq") == 1, F.lit(COLLECTION_HEAD)).otherwise(F.lit(",")),
        F.col("feature"),
        F.when(F.col("is_last"), F.lit(COLLECTION_TAIL)).otherwise(F.lit("")),
    )
    (
        numbered.select("collection", "seq", line.alias("line"))
        .sortWithinPartitions("collection", "seq")
        .select("collection", "line")
        .write.mode("overwrite")
        .partitionBy("collection")
        .text(f"{path}/collections")
    )


def export_features(features: DataFrame, path: str, shard_length: int = 0) -> DataFrame:
    """Materialise feature rows as a table under ``path``, then write the collections from it.

    The heat map is computed once; the collections are written from the
    stored (small) feature table. Returns the stored rows.
    """
    rows = feature_rows(features, shard_length)
    rows.write.mode("overwrite").parquet(f"{path}/features")
    stored = rows.sparkSession.read.parquet(f"{path}/features")
    write_feature_collections(stored, path)
    return stored
