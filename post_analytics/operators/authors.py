"""What each author posts, and from where."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from post_analytics.functions.geohash import code_to_geohash
from post_analytics.functions.text import split_at_white_space
from post_analytics.operators.cells import with_cells


def activity_by_author(posts: DataFrame, n: int = 3) -> DataFrame:
    """Per author: posts, shares of them with a location and with media, and their main cell.

    ``top_cell`` is the length-``n`` geohash cell with most of the author's posts, the
    alphabetically first of several, and ``top_cell_share`` their part of all posts in it:
    near 1 where one account fills a cell. Posts are grouped by author and cell first, so a busy account is a few rows.
    """
    grouped = with_cells(posts, n).groupBy("user_id", "cell").agg(
        F.count("*").alias("posts"),
        F.count_if(F.col("location").isNotNull()).alias("located"),
        F.count_if("has_media").alias("media"),
    )
    in_cell = grouped.where("cell IS NOT NULL").groupBy("cell").agg(F.sum("posts").alias("in_cell"))
    main = F.max(F.when(F.col("cell").isNotNull(), F.struct("posts", (-F.col("cell")).alias("order"))))
    authors = grouped.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.sum("posts").alias("posts"),
        (F.sum("located") / F.sum("posts")).alias("geotagged_share"),
        (F.sum("media") / F.sum("posts")).alias("media_share"),
        main.alias("main"),
    )
    placed = authors.withColumn("cell", -F.col("main.order")).join(in_cell, "cell", "left")
    return placed.select(
        "user_id",
        "posts",
        "geotagged_share",
        "media_share",
        code_to_geohash("cell", n).alias("top_cell"),
        (F.col("main.posts") / F.col("in_cell")).alias("top_cell_share"),
    )


def author_cells(posts: DataFrame, n: int = 3) -> DataFrame:
    """Posts of each author in each length-``n`` cell: ``user_id``, ``cell`` (null: nowhere) and ``posts``."""
    return with_cells(posts.select("user_id", "location"), n).groupBy("user_id", "cell").agg(F.count("*").alias("posts"))


def home_cells(counted: DataFrame) -> DataFrame:
    """Each author's posts without a cell and their home, from :func:`author_cells`.

    Home is the cell with most of the author's posts, the alphabetically first of
    several. It is null without a located post, and for posts without an author.
    """
    most = F.max(F.when(F.col("cell").isNotNull(), F.struct("posts", (-F.col("cell")).alias("order"))))
    return counted.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(F.col("cell").isNull(), F.col("posts"))), F.lit(0)).alias("nowhere"),
        F.when(F.col("user_id").isNotNull(), -most["order"]).alias("home"),
    )


def map_with_homes(counted: DataFrame, n: int = 3) -> DataFrame:
    """Cells with the posts located there (``c_located``), those placed there as their author's home, and both."""
    zero = F.lit(0).cast("bigint")
    located = counted.where("cell IS NOT NULL").select("cell", F.col("posts").alias("c_located"), zero.alias("c_placed"))
    placed = home_cells(counted).where("home IS NOT NULL").select("home", zero, "nowhere")
    cells = located.union(placed).groupBy("cell").agg(
        F.sum("c_located").alias("c_located"), F.sum("c_placed").alias("c_placed")
    )
    return cells.select(
        code_to_geohash("cell", n).alias("geohash"), "c_located", "c_placed", (F.col("c_located") + F.col("c_placed")).alias("c")
    )


def regional_words(posts: DataFrame, n: int = 3, k: int = 10) -> DataFrame:
    """The ``k`` words of each length-``n`` cell that most exceed their expected number of authors.

    ``expected`` is what the cell would have if its authors used the word as often as
    all located authors; ``score`` is authors * ln(authors / expected). Every author counts
    once for a word and a cell, so neither a busy account nor repeated rows weigh more.
    """
    placed = with_cells(posts.select("user_id", "text", "location"), n).where("user_id IS NOT NULL AND cell IS NOT NULL")
    # Every author also has the empty word in each cell that they post from.
    words = F.concat(F.array(F.lit("")), split_at_white_space(F.lower(F.coalesce("text", F.lit("")))))
    said = placed.select("user_id", "cell", F.explode(F.array_distinct(words)).alias("word")).distinct().checkpoint()
    residents, used = said.where("word = ''"), said.where("word <> ''")
    in_cell = residents.groupBy("cell").agg(F.count("*").alias("in_cell"))
    everyone = residents.select("user_id").distinct().select(F.count("*")).scalar()
    anywhere = used.select("word", "user_id").distinct().groupBy("word").agg(F.count("*").alias("anywhere"))
    words = used.groupBy("cell", "word").agg(F.count("*").alias("authors"))
    scored = (
        words.join(anywhere, "word")
        .join(in_cell, "cell")
        .withColumn("expected", F.col("in_cell").cast("double") * F.col("anywhere") / everyone)
        .withColumn("score", F.col("authors") * F.ln(F.col("authors") / F.col("expected")))
    )
    best = F.row_number().over(Window.partitionBy("cell").orderBy(F.desc("score"), "word"))
    ranked = scored.withColumn("place", best).where(F.col("place") <= k)
    return ranked.select(code_to_geohash("cell", n).alias("geohash"), "word", "authors", "expected", "score")
