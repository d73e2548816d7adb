"""Named views over posts, words and predictions, for analysts who write SQL,
and the standing questions answered over them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from post_analytics.functions.geohash import code_to_geohash
from post_analytics.operators.cells import with_cells
from post_analytics.operators.posts import normalize_statuses
from post_analytics.operators.words import words as word_rows
from post_analytics.sources.tables import read_media_scores, read_statuses

# Each answers with ``item`` (what is counted), ``n`` and ``share``, its percentage of all that is counted.
QUESTIONS = {
    "posts per cell": """
        WITH per_cell AS (SELECT geohash AS item, count(*) AS n FROM located_posts GROUP BY geohash)
        SELECT item, n, 100 * n / (SELECT sum(n) FROM per_cell) AS share FROM per_cell""",
    "uses per word": """
        WITH per_word AS (SELECT word AS item, count(*) AS n FROM post_words GROUP BY word)
        SELECT item, n, 100 * n / (SELECT sum(n) FROM per_word) AS share FROM per_word""",
    "predictions by outcome": """
        WITH outcomes AS (
            SELECT if(label = prediction, 'right', 'wrong') AS item, count(*) AS n FROM media_predictions GROUP BY 1)
        SELECT item, n, 100 * n / (SELECT sum(n) FROM outcomes) AS share FROM outcomes""",
}


def register_views(spark: SparkSession, posts: DataFrame, predictions: DataFrame, n: int = 3) -> None:
    """Register ``located_posts`` (with ``geohash``), ``post_words`` and ``media_predictions`` as temporary views."""
    tagged = with_cells(posts, n).where("cell IS NOT NULL")
    tagged.withColumn("geohash", code_to_geohash("cell", n)).drop("cell").createOrReplaceTempView("located_posts")
    word_rows(posts).createOrReplaceTempView("post_words")
    predictions.createOrReplaceTempView("media_predictions")


def answer(spark: SparkSession, questions: dict[str, str] = QUESTIONS) -> DataFrame:
    """All answers in one table, with the ``question`` that each row belongs to."""
    answers = [spark.sql(sql).select(F.lit(name).alias("question"), "item", "n", "share") for name, sql in questions.items()]
    return reduce(DataFrame.unionByName, answers)


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views over statuses and stored scores and answer the standing questions."""
    register_views(spark, normalize_statuses(read_statuses(spark, data_dir)), read_media_scores(spark, data_dir))
    return answer(spark)
