"""Validation of the window archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_profile(archive: DataFrame, window: str = "window_ms") -> DataFrame:
    """Per window: rows, distinct posts, media posts and rows with null text."""
    return archive.groupBy(window).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count_if(F.col("hasMedia")).alias("n_media"),
        F.count_if(F.col("text").isNull()).alias("n_null_text"),
    )


def cross_window_duplicates(archive: DataFrame, window: str = "window_ms") -> DataFrame:
    """Posts archived in two or more distinct windows."""
    per_id = archive.groupBy("id").agg(
        F.count_distinct(window).alias("n_windows"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min(window).alias("first_window_ms"),
        F.max(window).alias("last_window_ms"),
    )
    return per_id.where(F.col("n_windows") >= 2)
