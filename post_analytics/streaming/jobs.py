"""Streaming jobs: reading landed lines, the archive, sampling, scoring,
per-window accuracy, the live model monitor and live windowed counts.

Each job has a builder of its rows and a ``start_*`` function that starts it
into a sink. Windows are epoch-aligned five-minute event-time windows on
``created_at``. Windowed counts are made of each micro-batch and added up on
reading, so late rows count in their own window, however late.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from post_analytics.functions.geohash import check_length, code_to_geohash
from post_analytics.functions.sampling import unit_hash
from post_analytics.functions.text import hashtags, split_words
from post_analytics.operators.cells import with_cells
from post_analytics.operators.models import find_stage, score
from post_analytics.operators.posts import geotagged, normalize_statuses, with_label
from post_analytics.operators.sessions import session_parts
from post_analytics.operators.windows import WINDOW, window_end_ms, window_of
from post_analytics.operators.word_vectors import WordVectorModel
from post_analytics.sources.landing import lines_to_posts, parse_status_lines
from post_analytics.streaming.sinks import start_counts, start_files

SAMPLE_FRACTION = 0.3
SAMPLE_PURPOSE = "window-sample"


def status_rows(lines: DataFrame) -> DataFrame:
    """Typed status rows of streamed landed lines."""
    return parse_status_lines(lines)


def start_status_read(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse streamed landed lines into typed status rows, appended to ``path``."""
    return start_files(status_rows(lines), path, checkpoint, trigger)


def archive_rows(lines: DataFrame) -> DataFrame:
    """Geotagged posts of streamed landed lines with their window end."""
    return geotagged(lines_to_posts(lines)).withColumn("window_end_ms", window_end_ms("created_at"))


def start_archive(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_window: int | None = 8,
) -> StreamingQuery:
    """Archive the geotagged posts of streamed landed lines, partitioned by window end.

    Stateless: late rows are kept and land in their own window's partition.
    Rows are hash-partitioned on (window, a hash of
    the id modulo ``files_per_window``): each micro-batch then writes at most
    that many files per window, and the current window, which holds most of
    a batch, is still written by that many tasks. A backlog is spread over many windows, so
    one file for each keeps the archive small. Posts without a time have no window and are dealt
    out over all tasks. With None, each input task writes its own file for every window it meets.
    """
    rows = archive_rows(lines)
    if files_per_window:
        n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salt = F.pmod(F.xxhash64("id"), F.when(F.col("window_end_ms").isNull(), n).otherwise(files_per_window))
        rows = rows.repartition(n, F.col("window_end_ms"), salt)
    return start_files(rows, path, checkpoint, trigger, partition_by=("window_end_ms",))


def window_sample(posts: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 1) -> DataFrame:
    """Keep each post with probability ``fraction``, repeatably, tagged with its window."""
    w = window_of("created_at", WINDOW)
    kept = posts.where(unit_hash(seed, SAMPLE_PURPOSE, "id") < F.lit(fraction))
    return kept.withColumns({"window_start": w.start, "window_end": w.end})


def sample_rows(statuses: DataFrame) -> DataFrame:
    """The 30% per-window sample of streamed posts."""
    return window_sample(normalize_statuses(statuses)).select("id", "text", "window_start", "window_end")


def start_sample(statuses: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream the 30% per-window sample of posts the live scorer works on."""
    return start_files(sample_rows(statuses), path, checkpoint, trigger)


def scored_rows(statuses: DataFrame, model: PipelineModel) -> DataFrame:
    """Streamed posts with label and prediction (in label terms)."""
    labelled = with_label(normalize_statuses(statuses)).select("id", "text", "label")
    return score(model, labelled).select("id", "label", "prediction")


def start_scoring(
    statuses: DataFrame, model: PipelineModel, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Label and score streamed posts with ``model``; predictions are in label terms."""
    if find_stage(model, WordVectorModel):  # joins its table of words, which takes whole batches
        return start_counts(statuses, partial(scored_rows, model=model), path, checkpoint, trigger)
    return start_files(scored_rows(statuses, model), path, checkpoint, trigger)


def window_outcomes(scored: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per window (and ``by`` keys): rows and correct rows."""
    w = window_of("created_at", WINDOW)
    counts = (
        scored.where(F.col("created_at").isNotNull())
        .groupBy(*by, w.alias("window"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("n_correct"))
    )
    return counts.select(
        *by, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n", "n_correct"
    )


def with_accuracy(outcomes: DataFrame) -> DataFrame:
    """Add ``accuracy`` and ``error`` to added-up outcomes, each window on its own."""
    accuracy = F.col("n_correct") / F.col("n")
    return outcomes.withColumns({"accuracy": accuracy, "error": F.lit(1.0) - accuracy})


def start_window_accuracy(scores: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-model, per-window outcomes of streamed stored scores."""
    return start_counts(scores, partial(window_outcomes, by=("model_id",)), path, checkpoint, trigger)


def monitor_outcomes(
    statuses: DataFrame, model: PipelineModel, fraction: float = SAMPLE_FRACTION, seed: int = 1
) -> DataFrame:
    """Per-window outcomes of ``model`` on a repeatable sample of each window's posts."""
    sampled = window_sample(with_label(normalize_statuses(statuses)), fraction, seed)
    return window_outcomes(score(model, sampled.select("id", "text", "label", "created_at")))


def start_monitor(
    statuses: DataFrame,
    model: PipelineModel,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 1,
) -> StreamingQuery:
    """The live model monitor: sample 30% of each window, score, and keep per-window outcomes."""
    outcomes = partial(monitor_outcomes, model=model, fraction=fraction, seed=seed)
    return start_counts(statuses, outcomes, path, checkpoint, trigger)


def word_count_rows(statuses: DataFrame) -> DataFrame:
    """Word counts per window of posts (words split at single spaces)."""
    w = window_of("created_at", WINDOW)
    words = normalize_statuses(statuses).select(w.alias("window"), F.explode(split_words("text")).alias("word"))
    counts = words.groupBy("window", "word").agg(F.count(F.lit(1)).alias("c"))
    return counts.select(F.col("window.start").alias("window_start"), "word", "c")


def start_word_counts(statuses: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Live word counts per window."""
    return start_counts(statuses, word_count_rows, path, checkpoint, trigger)


def cell_count_rows(statuses: DataFrame, n: int = 3) -> DataFrame:
    """Posts per geohash cell per window."""
    check_length(n)
    posts = with_cells(normalize_statuses(statuses), n)
    w = window_of("created_at", WINDOW)
    counts = (
        posts.where(F.col("cell").isNotNull())
        .groupBy(w.alias("window"), "cell")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return counts.select(F.col("window.start").alias("window_start"), code_to_geohash("cell", n).alias("geohash"), "c")


def start_cell_counts(
    statuses: DataFrame, path: str, checkpoint: str, n: int = 3, trigger: dict | None = None
) -> StreamingQuery:
    """Live heat map: posts per geohash cell per window."""
    return start_counts(statuses, partial(cell_count_rows, n=n), path, checkpoint, trigger)


def hashtag_count_rows(statuses: DataFrame) -> DataFrame:
    """Uses of each hashtag per window of posts; see :func:`post_analytics.functions.text.hashtags`."""
    w = window_of("created_at", WINDOW)
    tags = normalize_statuses(statuses).select(w.alias("window"), F.explode(hashtags("text")).alias("hashtag"))
    counts = tags.groupBy("window", "hashtag").agg(F.count(F.lit(1)).alias("c"))
    return counts.select(F.col("window.start").alias("window_start"), "hashtag", "c")


def session_part_rows(statuses: DataFrame) -> DataFrame:
    """The parts of authors' sessions in streamed posts; :func:`post_analytics.operators.sessions.sessions` puts them together."""
    return session_parts(normalize_statuses(statuses))
