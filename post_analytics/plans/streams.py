"""Streaming jobs over the tables of a folder.

By default a job takes what has landed and stops, in a new folder under the
shared checkpoint root, and returns the table it wrote. Given a ``table`` and a
``checkpoint`` folder, a later run goes on where the last one stopped. With
``continuous=True`` it looks for new files every minute until it is stopped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from post_analytics.operators import models, sampling
from post_analytics.operators.posts import with_label
from post_analytics.operators.sessions import sessions
from post_analytics.plans.sql_fragments import CELLS3, STATUS_POSTS
from post_analytics.plans.training import consolidated_posts, fit_tree, log_metrics, outcome_metrics, train_linear, train_tree
from post_analytics.session import scratch_path
from post_analytics.sources.archive import (
    join_archives,
    read_consolidated_table,
    read_legacy_window_folders,
)
from post_analytics.sources.landing import stream_landed_text
from post_analytics.sources.tables import read_archive_windows, stream_table
from post_analytics.streaming import jobs
from post_analytics.streaming.sinks import ONE_MINUTE, Aggregate, read_output, read_totals, run_to_end, start_counts

UNTIL_DONE = {"availableNow": True}


@dataclass(frozen=True)
class Run:
    """Where a stream keeps its table and progress, and whether it goes on."""

    table: str
    checkpoint: str
    trigger: dict


def _run(spark: SparkSession, name: str, table: str | None, checkpoint: str | None, continuous: bool) -> Run:
    root = None if table and checkpoint else scratch_path(spark, name)
    trigger = ONE_MINUTE if continuous else UNTIL_DONE
    return Run(table or f"{root}/table", checkpoint or f"{root}/checkpoint", trigger)


def status_stream_read(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None, continuous: bool = False
) -> DataFrame:
    """Typed status rows of every landed status line, read as a stream."""
    run = _run(spark, "status-stream", table, checkpoint, continuous)
    lines = stream_table(spark, data_dir, "status_lines")
    run_to_end(jobs.start_status_read(lines, run.table, run.checkpoint, run.trigger))
    return read_output(spark, run.table, jobs.status_rows(lines).schema)


def _archive(lines: DataFrame, run: Run) -> None:
    """Archive landed lines. A run over what has landed meets many windows, and writes one file for each of them."""
    files = 1 if run.trigger == UNTIL_DONE else 8
    run_to_end(jobs.start_archive(lines, run.table, run.checkpoint, run.trigger, files_per_window=files))


def archive_stream(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None, continuous: bool = False
) -> DataFrame:
    """The post archive written by the streaming archiver from landed lines."""
    run = _run(spark, "archive-stream", table, checkpoint, continuous)
    lines = stream_table(spark, data_dir, "status_lines")
    _archive(lines, run)
    schema = jobs.archive_rows(lines).schema
    return read_output(spark, run.table, schema).select(*schema.fieldNames())


@dataclass
class ArchiveTraining:
    """What training on the joined archives leaves behind."""

    posts: DataFrame
    metrics: DataFrame
    consolidated: str
    model_path: str


def train_on_archives(
    streamed: DataFrame, legacy: DataFrame, consolidated: str, model_path: str, seed: int = 1, max_files: int = 100
) -> ArchiveTraining:
    """Consolidate a streamed archive with legacy windows, train the media tree on 70% of the result and test it on the rest.

    ``streamed`` holds post records, ``legacy`` archive rows in legacy columns. Both go to one table of at most
    ``max_files`` files at ``consolidated``, repeated rows kept, and training reads that table. ``posts`` has all
    its rows with their ``split`` and, on the test side, the ``prediction``.
    """
    spark = streamed.sparkSession
    join_archives(streamed, legacy, consolidated, max_files)
    sided = sampling.with_side(with_label(read_consolidated_table(spark, consolidated)), (0.7, 0.3), seed=seed, out="split")
    model = fit_tree(sided.where("split = 'train'"), seed)
    models.save_model(model, model_path)
    tested = models.score(model, sided)
    prediction = F.when(F.col("split") == "test", F.col("prediction"))
    posts = tested.select("user_id", "id", "text", "location", "has_media", "split", prediction.alias("prediction"))
    metrics = outcome_metrics(tested.where("split = 'test'"))
    return ArchiveTraining(posts, metrics, consolidated, model_path)


def archive_to_model(
    spark: SparkSession,
    data_dir: str,
    landed: str | None = None,
    windows: str | None = None,
    table: str | None = None,
    checkpoint: str | None = None,
    consolidated: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Archive what has landed, consolidate it with the legacy archive, train the media tree on that and test it.

    Landed lines come from the table ``status_lines``, or from text files in the folder ``landed``; the legacy
    archive from the table ``archive_windows``, or from window folders under ``windows``. With ``table`` and
    ``checkpoint`` of an earlier run, the archive stream goes on where it stopped. The model can be
    given to the live monitor; accuracy and test error are stored in ``<model path>-report/metrics``.
    """
    run = _run(spark, "archive-stream", table, checkpoint, False)
    lines = stream_landed_text(spark, landed) if landed else stream_table(spark, data_dir, "status_lines")
    _archive(lines, run)
    streamed = read_output(spark, run.table, jobs.archive_rows(lines).schema)
    legacy = read_legacy_window_folders(spark, windows) if windows else read_archive_windows(spark, data_dir)
    consolidated = consolidated or scratch_path(spark, "consolidated")
    training = train_on_archives(streamed, legacy, consolidated, model_path or scratch_path(spark, "tree-model"))
    training.metrics.write.mode("overwrite").parquet(f"{training.model_path}-report/metrics")
    log_metrics("tree on the joined archives", spark.read.parquet(f"{training.model_path}-report/metrics"))
    return training.posts


def stream_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30% per-window sample of streamed statuses."""
    run = _run(spark, "stream-sample", None, None, False)
    statuses = stream_table(spark, data_dir, "statuses")
    run_to_end(jobs.start_sample(statuses, run.table, run.checkpoint, run.trigger))
    return read_output(spark, run.table, jobs.sample_rows(statuses).schema)


def stream_score(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Streamed statuses scored with a saved model (by default, a linear model trained on the archive)."""
    if model_path is None:
        model_path = scratch_path(spark, "linear-model")
        train_linear(consolidated_posts(spark, data_dir), model_path)
    model = models.load_model(model_path)
    run = _run(spark, "stream-score", None, None, False)
    statuses = stream_table(spark, data_dir, "statuses")
    run_to_end(jobs.start_scoring(statuses, model, run.table, run.checkpoint, run.trigger))
    return read_output(spark, run.table, jobs.scored_rows(statuses, model).schema).select("id", "label", "prediction")


def stream_window_accuracy(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None, continuous: bool = False
) -> DataFrame:
    """Final per-model, per-window accuracy of the stored scores, read as a stream."""
    run = _run(spark, "window-accuracy", table, checkpoint, continuous)
    scores = stream_table(spark, data_dir, "media_scores")
    run_to_end(jobs.start_window_accuracy(scores, run.table, run.checkpoint, run.trigger))
    schema = jobs.window_outcomes(scores, ("model_id",)).schema
    return jobs.with_accuracy(read_totals(spark, run.table, schema, ["model_id", "window_start", "window_end"]))


STREAM_WINDOW_ACCURACY_SQL = """
WITH s AS (SELECT model_id, (epoch_us(created_at) // 300000000) * 300000000 AS ws, prediction = label AS hit
           FROM media_scores WHERE created_at IS NOT NULL)
SELECT model_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       count(*) AS n, count(*) FILTER (WHERE hit) AS n_correct,
       (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS accuracy,
       1 - (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS error
FROM s GROUP BY model_id, ws
"""


def live_media_monitor(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    table: str | None = None,
    checkpoint: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Per-window accuracy of a saved tree model on a 30% sample of all streamed statuses."""
    if model_path is None:
        model_path = train_tree(consolidated_posts(spark, data_dir), 1.0, scratch_path(spark, "tree-model")).model_path
    model = models.load_model(model_path, require_tree=True)
    run = _run(spark, "live-monitor", table, checkpoint, continuous)
    statuses = stream_table(spark, data_dir, "statuses")
    run_to_end(jobs.start_monitor(statuses, model, run.table, run.checkpoint, run.trigger))
    schema = jobs.monitor_outcomes(statuses, model).schema
    outcomes = jobs.with_accuracy(read_totals(spark, run.table, schema, ["window_start", "window_end"]))
    return outcomes.select("window_start", "window_end", "n", "accuracy", "error")


def _counted(spark: SparkSession, data_dir: str, name: str, aggregate: Aggregate, key: str, run: Run) -> DataFrame:
    statuses = stream_table(spark, data_dir, "statuses")
    run_to_end(start_counts(statuses, aggregate, run.table, run.checkpoint, run.trigger, name))
    return read_totals(spark, run.table, aggregate(statuses).schema, ["window_start", key])


def stream_word_counts(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None, continuous: bool = False
) -> DataFrame:
    """Final word counts per five-minute window of streamed statuses."""
    run = _run(spark, "stream-words", table, checkpoint, continuous)
    return _counted(spark, data_dir, "words", jobs.word_count_rows, "word", run)


def stream_hashtag_counts(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None, continuous: bool = False
) -> DataFrame:
    """Final counts of each hashtag per five-minute window of streamed statuses."""
    run = _run(spark, "stream-hashtags", table, checkpoint, continuous)
    return _counted(spark, data_dir, "hashtags", jobs.hashtag_count_rows, "hashtag", run)


STREAM_WORD_COUNTS_SQL = """
WITH p AS (SELECT coalesce(make_timestamp(TRY_CAST(timestamp_ms AS BIGINT) * 1000), timezone('UTC', received_at)) AS t, text
           FROM statuses WHERE text IS NOT NULL),
w AS (SELECT make_timestamp((epoch_us(t) // 300000000) * 300000000) AS window_start,
             unnest(string_split(text, ' ')) AS word FROM p)
SELECT window_start, word, count(*) AS c FROM w GROUP BY window_start, word
"""


def stream_cell_counts(
    spark: SparkSession,
    data_dir: str,
    n: int = 3,
    table: str | None = None,
    checkpoint: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Final posts per geohash cell per five-minute window of streamed statuses."""
    run = _run(spark, "stream-cells", table, checkpoint, continuous)
    return _counted(spark, data_dir, "cells", partial(jobs.cell_count_rows, n=n), "geohash", run)


STREAM_CELL_COUNTS_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3}
SELECT make_timestamp((epoch_us(created_at) // 300000000) * 300000000) AS window_start, geohash, count(*) AS c
FROM located GROUP BY 1, 2
"""



ARCHIVE_STREAM_SQL = """
WITH v AS (SELECT value FROM status_lines WHERE json_valid(value)),
j AS (SELECT value::JSON AS j FROM v WHERE json_type(value::JSON) = 'OBJECT'),
s AS (
  SELECT (j->>'$.user.id')::BIGINT AS user_id, (j->>'$.id')::BIGINT AS id, j->>'$.text' AS text,
         CASE WHEN json_type(j, '$.coordinates.coordinates') = 'ARRAY'
              THEN (j->'$.coordinates.coordinates')::DOUBLE[] END AS xy,
         coalesce(json_array_length(j, '$.entities.media'), 0) > 0 AS has_media,
         coalesce(make_timestamp(TRY_CAST(j->>'$.timestamp_ms' AS BIGINT) * 1000),
                  timezone('UTC', try_strptime(j->>'$.created_at', '%a %b %d %H:%M:%S %z %Y'))) AS created_at
  FROM j
  WHERE json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.user.id') IN ('UBIGINT', 'BIGINT')
)
SELECT user_id, id, text, {'latitude': xy[2], 'longitude': xy[1]} AS location, has_media, created_at,
       (epoch_ms(created_at) // 300000) * 300000 + 300000 AS window_end_ms
FROM s WHERE xy[1] IS NOT NULL AND xy[2] IS NOT NULL
"""


def author_sessions(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None, continuous: bool = False
) -> DataFrame:
    """Each author's sessions of streamed posts, which end after 30 minutes without one.

    While the stream runs, every batch stores its parts of sessions under ``table``; they can be put together at any
    time. A late post extends a session or joins two, however late it comes.
    """
    run = _run(spark, "author-sessions", table, checkpoint, continuous)
    statuses = stream_table(spark, data_dir, "statuses")
    run_to_end(start_counts(statuses, jobs.session_part_rows, run.table, run.checkpoint, run.trigger, "sessions"))
    return sessions(read_output(spark, run.table, jobs.session_part_rows(statuses).schema))


AUTHOR_SESSIONS_SQL = f"""
WITH {STATUS_POSTS},
gaps AS (
  SELECT user_id, id, created_at, created_at - lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS pause
  FROM posts WHERE user_id IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE pause >= INTERVAL 30 MINUTES) OVER (PARTITION BY user_id ORDER BY created_at) AS k FROM gaps
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(DISTINCT id) AS posts
FROM numbered GROUP BY user_id, k
"""
