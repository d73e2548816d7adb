"""Neighbouring words that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from post_analytics.functions.text import split_at_white_space


def neighbouring_words(posts: DataFrame) -> DataFrame:
    """Each pair of neighbouring words of each post as ``word1`` and ``word2``, with ``user_id``.

    Words are lower-cased and separated by ASCII white space; 'x x x' holds two pairs.
    """
    words = F.filter(split_at_white_space(F.lower("text")), lambda w: w != "")
    said = posts.select("user_id", words.alias("words"))
    following = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    pairs = said.select("user_id", F.inline(F.arrays_zip(F.col("words").alias("word1"), following.alias("word2"))))
    return pairs.where("word2 IS NOT NULL")


def _surplus(seen: Column, expected: Column, difference: Column) -> Column:
    # seen * ln(seen / expected), exact also where both are huge and nearly equal.
    return F.when(seen > 0, seen * F.log1p(difference / expected)).otherwise(0.0)


def phrases(posts: DataFrame, least_authors: int = 5, least_score: float = 10.83) -> DataFrame:
    """Word pairs that stand together more often than chance would put them, in posts of several authors.

    ``c`` counts a pair's occurrences, ``expected`` those it would have if its words were independent, and ``score`` is
    the log-likelihood ratio of the two (10.83 is exceeded by chance once in a thousand pairs). ``authors``
    keeps out what one account repeats. Takes one post for each id.

    Pairs are summed up by author first; only those with enough authors are joined with the counts of their words.
    """
    by_author = neighbouring_words(posts).groupBy("word1", "word2", "user_id").agg(F.count("*").alias("c"))
    pairs = by_author.groupBy("word1", "word2").agg(F.sum("c").alias("c"), F.count("user_id").alias("authors")).checkpoint()
    first = pairs.groupBy("word1").agg(F.sum("c").cast("double").alias("f"))
    second = pairs.groupBy("word2").agg(F.sum("c").cast("double").alias("g"))
    shared = pairs.where(F.col("authors") >= least_authors).join(first, "word1").join(second, "word2")
    counted = shared.withColumn("n", pairs.select(F.sum("c").cast("double")).scalar())
    c, f, g, n = (F.col(name) for name in "cfgn")
    counted = counted.withColumn("expected", f * g / n).withColumn("more", c - F.col("expected"))
    more = F.col("more")
    score = 2 * (
        _surplus(c, F.col("expected"), more)
        + _surplus(f - c, f * (n - g) / n, -more)
        + _surplus(g - c, g * (n - f) / n, -more)
        + _surplus(n - f - g + c, (n - f) * (n - g) / n, more)
    )
    scored = counted.where(more > 0).select("word1", "word2", "c", "authors", "expected", score.alias("score"))
    return scored.where(F.col("score") >= least_score)
