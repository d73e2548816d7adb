"""Word exploration: one row per word occurrence and counts over them.

Words come from splitting text at every single space (see
:func:`post_analytics.functions.text.split_words`). Counting runs with
partial aggregation before the shuffle, so a hot word or a hot account only
adds one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from post_analytics.functions.geohash import check_length, code_to_geohash
from post_analytics.functions.text import split_words
from post_analytics.operators.cells import rank_top, with_cells


def words(posts: DataFrame, text: str = "text") -> DataFrame:
    """One row per word occurrence; null text gives none, empty text one empty word."""
    return posts.select(F.explode(split_words(text)).alias("word"))


def word_counts(posts: DataFrame, text: str = "text") -> DataFrame:
    """``word, c``: occurrences of each distinct exact word."""
    return words(posts, text).groupBy("word").agg(F.count(F.lit(1)).alias("c"))


def top_words(posts: DataFrame, k: int = 20, text: str = "text") -> DataFrame:
    """The ``k`` most frequent words with ``rank`` = 1 + words with a larger count."""
    return rank_top(word_counts(posts, text), k, "c", "word")


def vocabulary_size(posts: DataFrame, text: str = "text") -> DataFrame:
    """Distinct words and total word occurrences."""
    counts = word_counts(posts, text)
    return counts.agg(
        F.count(F.lit(1)).alias("n_words"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_occurrences"),
    )


def word_counts_by_media(posts: DataFrame, text: str = "text") -> DataFrame:
    """Word counts split by the post's media flag."""
    exploded = posts.select("has_media", F.explode(split_words(text)).alias("word"))
    return exploded.groupBy("has_media", "word").agg(F.count(F.lit(1)).alias("c"))


def top_per_group(df: DataFrame, group: str, k: int, value: str, tie: str) -> DataFrame:
    """Per ``group``, the ``k`` rows with the largest ``value``, with rank within the group.

    Filtering on ``row_number`` lets Spark insert a per-partition group limit
    before the shuffle, so a group with millions of candidates sends at most
    ``k`` of them from each map task. The chosen rows are the group's top k,
    so ranking them among themselves gives their rank in the whole group.
    """
    order = Window.partitionBy(group).orderBy(F.desc(value), F.asc(tie))
    chosen = df.withColumn("_row", F.row_number().over(order)).where(F.col("_row") <= k).drop("_row")
    by_value = Window.partitionBy(group).orderBy(F.desc(value))
    return chosen.withColumn("rank", F.rank().over(by_value).cast("int"))


def top_words_per_cell(posts: DataFrame, n: int = 3, k: int = 5, text: str = "text") -> DataFrame:
    """The ``k`` most frequent words of each geohash cell."""
    check_length(n)
    located = with_cells(posts.select("location", text), n).where(F.col("cell").isNotNull())
    counts = (
        located.select("cell", F.explode(split_words(text)).alias("word"))
        .groupBy("cell", "word")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    top = top_per_group(counts, "cell", k, "c", "word")
    return top.select(code_to_geohash("cell", n).alias("geohash"), "word", "c", "rank")
