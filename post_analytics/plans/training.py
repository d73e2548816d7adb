"""Has-media classifier jobs: features, fitting, the two training jobs and the
notebook variant, scoring with a saved model, and explaining a tree.

Training tables are the consolidated archive; scoring runs on statuses.
Samples and splits are hash-based and repeatable (see
:mod:`post_analytics.operators.sampling`), so a recomputed partition picks the
same rows and sampling never leaks into the split.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from post_analytics.operators import evaluation as ev
from post_analytics.operators import features as fx
from post_analytics.operators import models
from post_analytics.operators import profile, sampling
from post_analytics.operators.posts import normalize_statuses, with_label
from post_analytics.operators.word_vectors import WordVectors
from post_analytics.plans.sql_fragments import STATUS_POSTS
from post_analytics.session import scratch_path
from post_analytics.sources.archive import consolidated_to_posts
from post_analytics.sources.tables import read_archive_windows, read_statuses

log = logging.getLogger("post_analytics")


def _statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_statuses(read_statuses(spark, data_dir))


def consolidated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consolidated archive as labelled posts, the training table of both classifiers."""
    return with_label(consolidated_to_posts(read_archive_windows(spark, data_dir)))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token list of every status."""
    return fx.tokenize(read_statuses(spark, data_dir).select("id", "text")).select("id", "tokens")


# Lower-case, then split at single white-space characters with trailing empty
# tokens dropped: empty text gives one empty token, all-white-space text none.
TOKENIZE_SQL = r"""
SELECT id,
       CASE WHEN coalesce(text, '') = '' THEN ['']
            WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
            ELSE string_split_regex(regexp_replace(lower(text), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
       END AS tokens
FROM statuses
"""


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term-count vector size and spread of every status."""
    tokens = fx.tokenizer_stage().transform(fx.fill_text_stage().transform(read_statuses(spark, data_dir).select("id", "text")))
    vectors = fx.hashing_tf_stage().transform(tokens)
    return fx.term_vector_stats(vectors).select("id", "n_terms", "n_buckets")


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-3 vectors of every token of all statuses."""
    return fx.word_vector_table(fx.fit_word_vectors(read_statuses(spark, data_dir)))


def post_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status embedded as the mean of its token vectors."""
    statuses = read_statuses(spark, data_dir).select("id", "text")
    model = fx.fit_word_vectors(statuses)
    return fx.embed(model, statuses).select("id", vector_to_array("wordvecs").alias("vector"))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label values with their counts and frequency index."""
    labelled = with_label(_statuses(spark, data_dir)).select("label")
    indexer = fx.label_indexer().fit(labelled)
    mapping = spark.createDataFrame(
        [(float(v), float(i)) for i, v in enumerate(indexer.labels)], "label double, indexed_label double"
    )
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(F.broadcast(mapping), "label").select("label", "n", "indexed_label")


LABEL_INDEX_SQL = f"""
WITH {STATUS_POSTS},
c AS (SELECT has_media::INTEGER::DOUBLE AS label, count(*) AS n FROM posts GROUP BY 1)
SELECT label, n, (row_number() OVER (ORDER BY n DESC, label::VARCHAR) - 1)::DOUBLE AS indexed_label FROM c
"""


def fit_tree(train: DataFrame, seed: int = 1, word2vec: dict | None = None) -> PipelineModel:
    """Fit tokens, label index, word vectors and tree to all labelled posts; ``word2vec`` has settings of the vectors."""
    vectors = WordVectors(**{"seed": seed, **(word2vec or {})})
    return models.require_two_classes(models.tree_pipeline(word_vectors=vectors, seed=seed).fit(train))


def fit_decision_tree(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Fit the embedding tree to the consolidated posts; return its per-leaf table over them."""
    posts = consolidated_posts(spark, data_dir)
    return models.tree_leaves(fit_tree(posts, seed), posts)


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the term-count logistic regression on the consolidated posts; return its predictions."""
    posts = consolidated_posts(spark, data_dir)
    model = models.linear_pipeline().fit(posts)
    scored = models.score(model, posts)
    return scored.select("id", "label", "prediction", vector_to_array("probability")[1].alias("probability"))


@dataclass
class TreeTraining:
    """Everything the tree training job reports."""

    model: PipelineModel
    model_path: str
    sample_balance: DataFrame
    predictions: DataFrame
    metrics: DataFrame
    correct: DataFrame
    incorrect: DataFrame
    summary: models.TreeSummary
    leaves: DataFrame


def outcome_metrics(predictions: DataFrame) -> DataFrame:
    """Test rows, right and wrong ones, accuracy and error of labelled predictions, in one row."""
    counts = ev.outcome_counts(predictions)
    return counts.select(
        F.col("n").alias("n_test"),
        "n_correct",
        "n_incorrect",
        F.try_divide("n_correct", "n").alias("accuracy"),
        (F.lit(1.0) - F.try_divide("n_correct", "n")).alias("test_error"),
    )


def log_metrics(job: str, metrics: DataFrame) -> None:
    row = metrics.first()
    log.info("%s: %d of %d right, accuracy %s, error %s", job, row.n_correct, row.n_test, row.accuracy, row.test_error)


def store_report(training: TreeTraining) -> str:
    """Store what a tree training reports in tables beside its model; returns their folder."""
    folder = f"{training.model_path}-report"
    tables = {
        "class_balance": training.sample_balance,
        "metrics": training.metrics,
        "correct": training.correct,
        "incorrect": training.incorrect,
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
    return folder


def train_tree(
    posts: DataFrame,
    fraction: float,
    model_path: str,
    seed: int = 1,
    word2vec: dict | None = None,
) -> TreeTraining:
    """Sample, label, split 70/30, fit tokens, word vectors, label index and tree on the
    training side, evaluate on the test side and save the model.

    Returned tables are computed from the source when used, and give the same rows.
    ``word2vec`` overrides word-vector settings, for example ``min_count``.
    """
    sample = sampling.sample_seeded(posts, fraction, seed)
    train, test = sampling.split(with_label(sample), (0.7, 0.3), seed)
    model = fit_tree(train, seed, word2vec)
    models.save_model(model, model_path)
    summary = models.tree_summary(model)
    log.info("tree of depth %d with %d nodes saved to %s", summary.depth, summary.num_nodes, model_path)
    log.info("rules of the tree:\n%s", summary.rules)
    predictions = models.score(model, test).select("id", "text", "label", "prediction")
    return TreeTraining(
        model=model,
        model_path=model_path,
        sample_balance=profile.class_balance(sample),
        predictions=predictions,
        metrics=outcome_metrics(predictions),
        correct=ev.correct_rows(predictions),
        incorrect=ev.incorrect_rows(predictions),
        summary=summary,
        leaves=models.tree_leaves(model, train),
    )


def train_media_tree(
    spark: SparkSession, data_dir: str, fraction: float = 1.0, model_path: str | None = None, seed: int = 1
) -> DataFrame:
    """The tree training job on the consolidated archive; returns the test metrics.

    Class balance, metrics and right and wrong test rows are stored beside the model, in ``<model path>-report``.
    """
    path = model_path or scratch_path(spark, "tree-model")
    training = train_tree(consolidated_posts(spark, data_dir), fraction, path, seed)
    folder = store_report(training)
    log.info("report of the tree stored in %s", folder)
    return spark.read.parquet(f"{folder}/metrics")


@dataclass
class LinearTraining:
    model: PipelineModel
    predictions: DataFrame


def train_linear(
    posts: DataFrame, model_path: str, weights: tuple[float, float] = (0.9, 0.1), seed: int = 1
) -> LinearTraining:
    """Label, split 90/10, fit tokens, hashed term counts and logistic regression on the
    training side, save the model and predict the test side."""
    train, test = sampling.split(with_label(posts), weights, seed)
    model = models.linear_pipeline().fit(train)
    models.save_model(model, model_path)
    log.info("linear model saved to %s", model_path)
    predictions = models.score(model, test).select("id", "text", "label", "prediction")
    return LinearTraining(model, predictions)


def train_media_linear(spark: SparkSession, data_dir: str, model_path: str | None = None, seed: int = 1) -> DataFrame:
    """The linear training job on the consolidated archive; keeps the model and returns the test predictions."""
    path = model_path or scratch_path(spark, "linear-model")
    return train_linear(consolidated_posts(spark, data_dir), path, seed=seed).predictions


@dataclass
class PrefitTraining:
    model: PipelineModel
    predictions: DataFrame
    metrics: DataFrame


def train_tree_prefit(posts: DataFrame, seed: int = 1) -> PrefitTraining:
    """Word vectors and label index fitted on all rows, then a 70/30 split and the tree
    fitted on the training side."""
    labelled = with_label(posts)
    vectors = fx.fit_word_vectors(labelled, seed=seed)
    indexer = fx.label_indexer().fit(labelled)
    train, test = sampling.split(labelled, (0.7, 0.3), seed)
    pipeline = models.tree_pipeline(word_vectors=vectors, indexer=indexer, seed=seed)
    model = models.require_two_classes(pipeline.fit(train))
    predictions = models.score(model, test).select("id", "label", "prediction")
    return PrefitTraining(model, predictions, outcome_metrics(predictions))


def train_media_tree_prefit(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """The notebook variant of tree training; returns the test predictions."""
    training = train_tree_prefit(consolidated_posts(spark, data_dir), seed)
    log_metrics("tree on vectors of all rows", training.metrics)
    return training.predictions


def score_posts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every status with a saved model (by default, a linear model trained on the archive)."""
    if model_path is None:
        model_path = scratch_path(spark, "linear-model")
        train_linear(consolidated_posts(spark, data_dir), model_path)
    model = models.load_model(model_path)
    scored = models.score(model, with_label(_statuses(spark, data_dir)).select("id", "text", "label"))
    return scored.select("id", "label", "prediction")


def tree_report(spark: SparkSession, data_dir: str, fraction: float = 1.0, seed: int = 1) -> DataFrame:
    """Per-leaf table of a tree trained as in the tree training job, over its training rows."""
    return train_tree(consolidated_posts(spark, data_dir), fraction, scratch_path(spark, "tree-model"), seed).leaves


def model_save_load(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Train a tree, save it, load it back as a tree model and compare predictions on its test rows."""
    trained = train_tree(consolidated_posts(spark, data_dir), 1.0, scratch_path(spark, "tree-model"), seed)
    loaded = models.load_model(trained.model_path, require_tree=True)
    test = trained.predictions.select("id", "text", "label", F.col("prediction").alias("prediction_before"))
    after = models.score(loaded, test).select(
        "id", "label", "prediction_before", F.col("prediction").alias("prediction_after")
    )
    return after.withColumn("same", F.col("prediction_before") == F.col("prediction_after"))


def backtest_by_week(windows: DataFrame) -> DataFrame:
    """Predict each week's posts with a linear model of all earlier weeks.

    Takes archive windows; a post in several windows counts in the first. Weeks begin
    on Monday, UTC. Returns one row for each week after the first: ``week_start``,
    ``n_train``, ``n_test``, ``accuracy`` and ``base_accuracy``, that of always
    predicting the earlier posts' commoner label (0.0 on a tie). Where earlier posts
    have one label only, it is predicted.
    """
    first = windows.groupBy("id").agg(F.min(F.struct("window_ms", "hasMedia", "text")).alias("post"))
    day = F.floor(F.col("post.window_ms") / 86_400_000)
    monday = F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))  # day 0 was a Thursday
    label = F.coalesce(F.col("post.hasMedia"), F.lit(False)).cast("double")
    posts = first.select("id", "post.text", label.alias("label"), monday.alias("week_start")).checkpoint()
    weeks = posts.groupBy("week_start").agg(F.count("*").alias("n"), F.sum("label").cast("bigint").alias("media"))
    rows, n_train, media = [], 0, 0
    for week in weeks.orderBy("week_start").collect():  # one row for each week of the archive
        if n_train:
            commoner = float(2 * media > n_train)
            base = (week["media"] if commoner else week["n"] - week["media"]) / week["n"]
            accuracy = base
            if 0 < media < n_train:
                model = models.linear_pipeline().fit(posts.where(F.col("week_start") < week["week_start"]))
                scored = models.score(model, posts.where(F.col("week_start") == week["week_start"]))
                accuracy = ev.accuracy(scored).first()["accuracy"]
            rows.append((week["week_start"], n_train, week["n"], accuracy, base))
        n_train, media = n_train + week["n"], media + week["media"]
    columns = "week_start date, n_train bigint, n_test bigint, accuracy double, base_accuracy double"
    return windows.sparkSession.createDataFrame(rows, columns)


def backtest_media_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the live monitor would have met: accuracy of each week's posts under a model of the weeks before."""
    return backtest_by_week(read_archive_windows(spark, data_dir))
