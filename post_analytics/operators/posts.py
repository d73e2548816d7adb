"""From raw statuses to post records, and simple projections of posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from post_analytics.functions.status import (
    created_at_from,
    has_media_flag,
    location_from_coordinates,
)

POST_COLUMNS = ["user_id", "id", "text", "location", "has_media", "created_at"]


def _post_fields() -> list[Column]:
    return [
        F.col("user.id").alias("user_id"),
        F.col("id"),
        F.col("text"),
        location_from_coordinates(F.col("coordinates.coordinates")).alias("location"),
        has_media_flag(F.col("entities.media")).alias("has_media"),
        created_at_from(F.col("timestamp_ms"), F.col("received_at")).alias("created_at"),
    ]


def normalize_statuses(statuses: DataFrame) -> DataFrame:
    """One post per status: author, id, text, optional location, media flag, creation time.

    ``location`` is null unless the coordinate array has two non-null leading
    values (longitude, latitude); ``has_media`` is true exactly when the media
    list is non-empty; ``created_at`` is ``timestamp_ms`` as epoch
    milliseconds, else the arrival time. Only the nested fields used are read.
    """
    return statuses.select(*_post_fields())


def geotagged(posts: DataFrame) -> DataFrame:
    """Posts that carry a point location (values are not range-checked)."""
    return posts.where(F.col("location").isNotNull())


def with_label(df: DataFrame, flag: str = "has_media", label: str = "label") -> DataFrame:
    """Append the training label: 1.0 when ``flag`` is true, else 0.0 (null counts as false)."""
    return df.withColumn(label, F.coalesce(F.col(flag), F.lit(False)).cast("double"))


def media_label(posts: DataFrame) -> DataFrame:
    """``id, has_media, label`` for every post."""
    return with_label(posts).select("id", "has_media", "label")


def labelled_text(posts: DataFrame) -> DataFrame:
    """The ``(id, text, label)`` training table, built in place on the executors."""
    return with_label(posts).select("id", "text", "label")


def text_projection(df: DataFrame) -> DataFrame:
    """Only the ``text`` column, nulls included."""
    return df.select("text")


def preview(posts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` posts with the smallest id: a distributed top-n, not a full sort."""
    return posts.orderBy("id").limit(n)


def latest_posts(statuses: DataFrame) -> DataFrame:
    """One post for each status id, from its latest arrival, with ``received_at``.

    Whole arrivals are compared, so repeated or reordered input gives the same table.
    """
    last = statuses.groupBy("id").agg(
        F.max_by(F.struct("user", "text", "coordinates", "entities", "timestamp_ms"), "received_at").alias("last"),
        F.max("received_at").alias("received_at"),
    )
    whole = last.select("id", "last.*", "received_at")
    return whole.select(*_post_fields(), "received_at")
