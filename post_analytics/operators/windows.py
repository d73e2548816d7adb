"""Five-minute event-time windows over posts.

Windows are epoch-aligned and half-open: 00:04:59.999 falls in [00:00, 00:05)
and 00:05:00.000 in [00:05, 00:10). They are Spark's tumbling ``window``
column, so the same expression groups batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from post_analytics.functions.status import epoch_ms_text_to_timestamp

WINDOW = "5 minutes"


def window_of(ts: str | Column = "created_at", length: str = WINDOW, slide: str | None = None) -> Column:
    """Window struct (``start``, ``end``) holding ``ts``: tumbling unless ``slide`` is given."""
    return F.window(ts, length, slide) if slide else F.window(ts, length)


def assign_window(posts: DataFrame, length: str = WINDOW) -> DataFrame:
    """``id, created_at, window_start, window_end`` for each post."""
    w = window_of("created_at", length)
    return posts.select("id", "created_at", w.start.alias("window_start"), w.end.alias("window_end"))


def window_end_ms(ts: str | Column = "created_at", length_ms: int = 300_000) -> Column:
    """End of the window holding ``ts``, in epoch milliseconds (the archive partition key); null without a time."""
    ms = F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)
    return ms - F.pmod(ms, F.lit(length_ms)) + F.lit(length_ms)


def window_post_counts(posts: DataFrame, length: str = WINDOW) -> DataFrame:
    """Per window with rows: posts, geotagged posts and media posts."""
    w = window_of("created_at", length)
    counts = posts.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("location").isNotNull()).alias("n_geotagged"),
        F.count_if(F.col("has_media")).alias("n_media"),
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "n_geotagged", "n_media"
    )


def late_posts_per_window(statuses: DataFrame, lateness_s: float = 600.0, length: str = WINDOW) -> DataFrame:
    """Per window: rows, rows that arrived more than ``lateness_s`` after creation, and the largest delay.

    Only statuses with a creation time are counted.
    """
    timed = statuses.select(
        epoch_ms_text_to_timestamp("timestamp_ms").alias("created_at"), "received_at"
    ).where(F.col("created_at").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("created_at")) / 1e6
    w = window_of("created_at", length)
    counts = timed.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(delay > lateness_s).alias("n_late"),
        F.max(delay).alias("max_delay_s"),
    )
    return counts.select(F.col("w.start").alias("window_start"), "n", "n_late", "max_delay_s")
