"""How authors move between their located posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere between two points given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def impossible_journeys(posts: DataFrame, least_km: float = 100.0, most_km_per_hour: float = 1000.0) -> DataFrame:
    """Neighbouring posts of an author that are farther apart than anyone can travel in the time between.

    Takes one post for each id and puts an author's located ones in order of ``created_at``, then
    ``id``. Returns ``user_id``, ``previous_id``, ``id``, ``km`` and ``hours`` for each that is over ``least_km``
    away from the one before and was reached faster than ``most_km_per_hour``.

    An author's posts are compared hour by hour, and the ends of the hours with each
    other, so a busy account's posts need not fit into one task.
    """
    lat, lon = F.col("location.latitude"), F.col("location.longitude")
    at = F.struct(F.unix_micros("created_at").alias("at"), "id", lat.alias("lat"), lon.alias("lon")).alias("post")
    located = posts.where(F.col("user_id").isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
    hour = F.floor(F.unix_micros("created_at") / 3_600_000_000)
    placed = located.select("user_id", hour.alias("hour"), at)
    within = placed.withColumn("previous", F.lag("post").over(Window.partitionBy("user_id", "hour").orderBy("post.at", "post.id")))
    ends = placed.groupBy("user_id", "hour").agg(F.min("post").alias("post"), F.max("post").alias("last"))
    between = ends.withColumn("previous", F.lag("last").over(Window.partitionBy("user_id").orderBy("hour")))
    columns = ["user_id", "previous", "post"]
    steps = within.select(columns).union(between.select(columns)).where("previous IS NOT NULL")
    km = great_circle_km(F.col("previous.lat"), F.col("previous.lon"), F.col("post.lat"), F.col("post.lon"))
    hours = (F.col("post.at") - F.col("previous.at")) / 3_600_000_000
    measured = steps.select("user_id", F.col("previous.id").alias("previous_id"), "post.id", km.alias("km"), hours.alias("hours"))
    return measured.where((F.col("km") > least_km) & (F.col("km") > most_km_per_hour * F.col("hours")))
