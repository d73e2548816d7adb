"""How many different people post in an area, from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from post_analytics.functions.geohash import code_to_geohash
from post_analytics.operators.cells import with_cells

CELL_LENGTH = 3
SUMMARY = "cell bigint, authors binary, day date"
DAY_US = 86_400_000_000


def daily_summaries(posts: DataFrame) -> DataFrame:
    """A sketch of the authors in each length-3 ``cell`` on each UTC ``day``.

    A sketch takes up to 4 kB however many authors it stands for. Posts without an author or a valid point are left out.
    """
    placed = with_cells(posts.where("user_id IS NOT NULL").select("user_id", "location", "created_at"), CELL_LENGTH)
    day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / DAY_US).cast("int"))
    summaries = placed.where("cell IS NOT NULL").groupBy("cell", day.alias("day")).agg(F.hll_sketch_agg("user_id").alias("authors"))
    return summaries.select("cell", "authors", "day")


def add_posts(posts: DataFrame, path: str) -> None:
    """Add the summaries of ``posts`` to those stored under ``path``, without reading these.

    Posts that come late add a second summary for their day and cell; readers unite the two. An author counts once
    however often they are added, so a failed run can simply be repeated.
    """
    daily_summaries(posts).repartition("day").write.mode("append").partitionBy("day").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The daily summaries stored under ``path``."""
    return spark.read.schema(SUMMARY).parquet(path)


def area_authors(summaries: DataFrame) -> DataFrame:
    """Different authors in each area and period: geohashes of length 1 to 3, days and weeks from Monday.

    Numbers are estimates with a standard error of 1.6%; small ones are exact but for rare collisions. An author
    counts once in a week or a larger area, however many of its days or cells they post in.
    """
    areas = F.array(
        *(
            F.struct(F.lit(n).alias("length"), F.shiftright("cell", 5 * (CELL_LENGTH - n)).alias("code"))
            for n in range(1, CELL_LENGTH + 1)
        )
    )
    week = F.trunc("day", "week")
    periods = F.array(*(F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in (("day", F.col("day")), ("week", week))))
    parts = summaries.select("authors", F.explode(areas).alias("area"), periods.alias("periods"))
    parts = parts.select("authors", "area.*", F.inline("periods"))
    united = parts.groupBy("length", "code", "period", "period_start").agg(F.hll_union_agg("authors").alias("authors"))
    return united.select(
        code_to_geohash("code", F.col("length")).alias("geohash"), "period", "period_start", F.hll_sketch_estimate("authors").alias("authors")
    )
