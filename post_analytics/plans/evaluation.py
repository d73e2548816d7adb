"""Jobs over stored has-media predictions (``media_scores``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from post_analytics.functions.status import is_located
from post_analytics.operators import evaluation as ev
from post_analytics.operators.calibration import calibrate
from post_analytics.session import scratch_path
from post_analytics.sources.tables import read_media_scores, read_statuses

log = logging.getLogger("post_analytics")

_SCORES = """SELECT post_id, model_id, timezone('UTC', created_at) AS created_at,
       timezone('UTC', scored_at) AS scored_at, label, prediction, probability FROM media_scores"""


def correct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows the model got right."""
    return ev.correct_rows(read_media_scores(spark, data_dir))


CORRECT_PREDICTIONS_SQL = f"{_SCORES} WHERE prediction = label"


def incorrect_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows the model got wrong."""
    return ev.incorrect_rows(read_media_scores(spark, data_dir))


INCORRECT_PREDICTIONS_SQL = f"{_SCORES} WHERE prediction <> label"


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, correct and incorrect predictions."""
    return ev.outcome_counts(read_media_scores(spark, data_dir))


OUTCOME_COUNTS_SQL = """
SELECT count(*) AS n, count(*) FILTER (WHERE prediction = label) AS n_correct,
       count(*) FILTER (WHERE prediction <> label) AS n_incorrect
FROM media_scores
"""


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and error over all scored rows."""
    return ev.accuracy(read_media_scores(spark, data_dir))


PREDICTION_ACCURACY_SQL = """
SELECT count(*) AS n, avg((prediction = label)::INTEGER::DOUBLE) AS accuracy,
       1 - avg((prediction = label)::INTEGER::DOUBLE) AS error
FROM media_scores
"""


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and accuracy per model id."""
    return ev.accuracy(read_media_scores(spark, data_dir), by=["model_id"], with_correct=True)


ACCURACY_BY_MODEL_SQL = """
SELECT model_id, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS n_correct,
       avg((prediction = label)::INTEGER::DOUBLE) AS accuracy,
       1 - avg((prediction = label)::INTEGER::DOUBLE) AS error
FROM media_scores GROUP BY model_id
"""


def evaluate_media_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's errors and ranking on geotagged and on other posts.

    Models learn from geotagged posts only but score all. ``geotagged`` is null for posts that ``statuses`` lacks.
    """
    located = F.max_by(is_located("coordinates.coordinates"), "received_at")
    posts = read_statuses(spark, data_dir).groupBy(F.col("id").alias("post_id")).agg(located.alias("geotagged"))
    scored = ev.latest_scores(read_media_scores(spark, data_dir)).join(posts, "post_id", "left")
    return ev.confusion_and_auc(scored, ["model_id", "geotagged"])


EVALUATE_MEDIA_MODELS_SQL = """
WITH scores AS (
  SELECT * FROM media_scores QUALIFY row_number() OVER (PARTITION BY post_id, model_id ORDER BY scored_at DESC) = 1
), posts AS (
  SELECT id, coordinates.coordinates[1] IS NOT NULL AND coordinates.coordinates[2] IS NOT NULL AS geotagged
  FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1
), ranked AS (
  SELECT model_id, geotagged, label, prediction,
         rank() OVER (PARTITION BY model_id, geotagged ORDER BY probability)
         + (count(*) OVER (PARTITION BY model_id, geotagged, probability) - 1) / 2 AS place
  FROM scores LEFT JOIN posts ON id = post_id
), totals AS (
  SELECT model_id, geotagged, count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         sum(place) FILTER (WHERE label = 1) AS places
  FROM ranked GROUP BY ALL
)
SELECT model_id, geotagged, n, tp, fp, fn, tn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       (places - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc
FROM totals
"""


def calibrate_media_scores(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Correct the latest week's probabilities by how often earlier scored posts really had media.

    Stores each model's function under ``<target>/functions/<number>``, with the errors before and after and
    the functions' paths in ``<target>/errors``.
    """
    target = target or scratch_path(spark, "calibration")
    found = calibrate(read_media_scores(spark, data_dir))
    paths = {name: f"{target}/functions/{i}" for i, name in enumerate(found.functions)}
    for name, function in found.functions.items():
        function.write().overwrite().save(paths[name])
    named = spark.createDataFrame(list(paths.items()), "model_id string, function string")
    found.errors.join(F.broadcast(named), "model_id", "left").write.mode("overwrite").parquet(f"{target}/errors")
    for row in spark.read.parquet(f"{target}/errors").collect():  # one for each model
        log.info("%s: mean squared error %s before, %s after calibration", row.model_id, row.before, row.after)
    return found.scores
