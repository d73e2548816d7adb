"""Sessions: an author's posts without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_US = 30 * 60 * 1_000_000


def session_parts(posts: DataFrame, pause_us: int = PAUSE_US) -> DataFrame:
    """What each post adds to its author's sessions: ``user_id``, ``slot``, ``id``, ``first_at`` and ``last_at``.

    A slot is as long as the pause that ends a session, so an author's posts in one slot always share a session.
    Parts of the same posts can be made in any pieces and any order, also more than once, and put together by :func:`sessions`.
    """
    at = F.unix_micros("created_at")
    timed = posts.where("user_id IS NOT NULL").select("user_id", F.floor(at / pause_us).alias("slot"), "id", "created_at")
    return timed.groupBy("user_id", "slot", "id").agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))


def sessions(parts: DataFrame, pause_us: int = PAUSE_US) -> DataFrame:
    """The sessions that ``parts`` make up: ``user_id``, ``session_start``, ``session_end`` and ``posts`` (different ids).

    Slots are put in order, not posts: an author has at most 48 half-hour slots a day, however much they post.
    """
    slots = parts.groupBy("user_id", "slot").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(order))
    opening = slots.withColumn("opened", F.when(F.coalesce(pause >= pause_us, F.lit(True)), F.col("first_at")))
    placed = opening.withColumn("session_start", F.last("opened", ignorenulls=True).over(order))
    ids = parts.select("user_id", "slot", "id")
    posts = placed.select("user_id", "slot", "session_start").join(ids, ["user_id", "slot"])
    counted = posts.groupBy("user_id", "session_start").agg(F.countDistinct("id").alias("posts"))
    ends = placed.groupBy("user_id", "session_start").agg(F.max("last_at").alias("session_end"))
    return ends.join(counted, ["user_id", "session_start"]).select("user_id", "session_start", "session_end", "posts")
