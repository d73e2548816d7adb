"""Word-exploration jobs over status text, and the exploration job over the
consolidated archive."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from post_analytics.operators import bursts, profile
from post_analytics.operators import phrases as phrase_ops
from post_analytics.operators import words as word_ops
from post_analytics.operators.posts import latest_posts, normalize_statuses
from post_analytics.plans.sql_fragments import CELLS3, STATUS_POSTS
from post_analytics.sources.archive import consolidated_to_posts
from post_analytics.sources.tables import read_archive_windows, read_statuses

log = logging.getLogger("post_analytics")

_WORDS = "words AS (SELECT unnest(string_split(text, ' ')) AS word FROM statuses WHERE text IS NOT NULL)"


def words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence in all status text."""
    return word_ops.words(read_statuses(spark, data_dir))


WORDS_SQL = f"WITH {_WORDS} SELECT word FROM words"


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct word."""
    return word_ops.word_counts(read_statuses(spark, data_dir))


WORD_COUNTS_SQL = f"WITH {_WORDS} SELECT word, count(*) AS c FROM words GROUP BY word"


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words."""
    return word_ops.top_words(read_statuses(spark, data_dir), k)


TOP_WORDS_SQL = f"""
WITH {_WORDS}, c AS (SELECT word, count(*) AS c FROM words GROUP BY word),
r AS (SELECT word, c, (rank() OVER (ORDER BY c DESC))::INTEGER AS rank,
             row_number() OVER (ORDER BY c DESC, word) AS rn FROM c)
SELECT word, c, rank FROM r WHERE rn <= 20
"""


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words and total occurrences."""
    return word_ops.vocabulary_size(read_statuses(spark, data_dir))


VOCABULARY_SIZE_SQL = f"WITH {_WORDS} SELECT count(DISTINCT word) AS n_words, count(*) AS n_occurrences FROM words"


def word_counts_by_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts split by the post's media flag."""
    return word_ops.word_counts_by_media(normalize_statuses(read_statuses(spark, data_dir)))


WORD_COUNTS_BY_MEDIA_SQL = f"""
WITH {STATUS_POSTS},
w AS (SELECT has_media, unnest(string_split(text, ' ')) AS word FROM posts WHERE text IS NOT NULL)
SELECT has_media, word, count(*) AS c FROM w GROUP BY has_media, word
"""


def top_words_per_cell(spark: SparkSession, data_dir: str, n: int = 3, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words of each length-``n`` geohash cell."""
    return word_ops.top_words_per_cell(normalize_statuses(read_statuses(spark, data_dir)), n, k)


TOP_WORDS_PER_CELL_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3},
w AS (SELECT geohash, unnest(string_split(text, ' ')) AS word FROM located WHERE text IS NOT NULL),
c AS (SELECT geohash, word, count(*) AS c FROM w GROUP BY geohash, word),
r AS (SELECT *, (rank() OVER (PARTITION BY geohash ORDER BY c DESC))::INTEGER AS rank,
             row_number() OVER (PARTITION BY geohash ORDER BY c DESC, word) AS rn FROM c)
SELECT geohash, word, c, rank FROM r WHERE rn <= 5
"""


@dataclass
class Exploration:
    """What the word exploration reports besides its top words."""

    top_words: DataFrame
    text_rows: int
    numeric_profile: DataFrame
    class_balance: DataFrame


def explore(posts: DataFrame, k: int = 20, view: str = "words") -> Exploration:
    """Profile posts, register their words as a view ``(word, cnt = 1)`` and rank words by count."""
    text = posts.select("text")
    word_ops.words(text).withColumn("cnt", F.lit(1)).createOrReplaceTempView(view)
    text_rows = text.count()
    log.info("exploring words of %d posts; words registered as view %s", text_rows, view)
    return Exploration(
        top_words=word_ops.top_words(text, k),
        text_rows=text_rows,
        numeric_profile=profile.numeric_profile(posts, ["user_id", "id"]),
        class_balance=profile.class_balance(posts),
    )


def explore_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Word exploration over the consolidated archive: its top words."""
    found = explore(consolidated_to_posts(read_archive_windows(spark, data_dir)), k)
    for row in found.numeric_profile.collect() + found.class_balance.collect():  # a row for each column and class
        log.info("posts explored: %s", row.asDict())
    return found.top_words


EXPLORE_WORDS_SQL = """
WITH words AS (SELECT unnest(string_split(text, ' ')) AS word FROM archive_windows WHERE text IS NOT NULL),
c AS (SELECT word, count(*) AS c FROM words GROUP BY word),
r AS (SELECT word, c, (rank() OVER (ORDER BY c DESC))::INTEGER AS rank,
             row_number() OVER (ORDER BY c DESC, word) AS rn FROM c)
SELECT word, c, rank FROM r WHERE rn <= 20
"""


def phrases(spark: SparkSession, data_dir: str, least_authors: int = 5, least_score: float = 10.83) -> DataFrame:
    """Neighbouring words that several authors put together more often than chance would."""
    return phrase_ops.phrases(latest_posts(read_statuses(spark, data_dir)), least_authors, least_score)


PHRASE_SCORES_SQL = """
WITH latest AS (
  SELECT "user".id AS user_id, list_filter(string_split_regex(lower(text), '[ \\t\\n\\x0B\\f\\r]+'), lambda w: w <> '') AS words
  FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
),
said AS (SELECT user_id, words, unnest(range(1, len(words))) AS i FROM latest),
pairs AS (SELECT user_id, words[i] AS word1, words[i + 1] AS word2 FROM said),
counted AS (SELECT word1, word2, count(*) AS c, count(DISTINCT user_id) AS authors FROM pairs GROUP BY ALL),
sums AS (
  SELECT *, sum(c) OVER (PARTITION BY word1)::DOUBLE AS f, sum(c) OVER (PARTITION BY word2)::DOUBLE AS g, sum(c) OVER ()::DOUBLE AS n
  FROM counted
),
cells AS (
  SELECT *, f * g / n AS expected, [c, f - c, g - c, n - f - g + c] AS seen,
         [f * g / n, f * (n - g) / n, (n - f) * g / n, (n - f) * (n - g) / n] AS chance
  FROM sums
),
scored AS (
  SELECT word1, word2, c, authors, expected,
         2 * list_sum(list_transform([1, 2, 3, 4], lambda k: CASE WHEN seen[k] > 0 THEN seen[k] * ln(seen[k] / chance[k]) ELSE 0 END)) AS score
  FROM cells
)
SELECT * FROM scored WHERE c > expected AND authors >= 5 AND score >= 10.83
"""


def hashtag_bursts(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """The stretches of hours in which each hashtag was used far more than usual."""
    return bursts.hashtag_bursts(latest_posts(read_statuses(spark, data_dir)), factor)
