"""Jobs whose output is not fixed exactly, checked against brute-force
versions computed in Python or against the laws their output must obey."""

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from post_analytics.operators import models
from post_analytics.plans import archive, landing, posts, streams, training
from post_analytics.sources.tables import read_archive_windows, read_status_lines, read_statuses

FOLDERS = ["sf0.001", "odd"]
SEPARATORS = re.compile("[ \t\n\x0b\f\r]")


def _folder(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.exists(os.path.join(path, "statuses.parquet")):
        pytest.skip(f"no {name} table set")
    return path


def python_tokens(text):
    """Lower-case, split at single white-space characters, drop trailing empty tokens."""
    parts = SEPARATORS.split((text or "").lower())
    if text:
        while parts and parts[-1] == "":
            parts.pop()
    return parts


def within(count, n, p):
    return abs(count - n * p) <= max(4.0, 4 * math.sqrt(n * p * (1 - p)))


@pytest.mark.parametrize("name", FOLDERS)
def test_tokens_match_python(spark, data_root, name):
    path = _folder(data_root, name)
    texts = {r.id: r.text for r in read_statuses(spark, path).select("id", "text").collect()}
    got = training.tokenize(spark, path).collect()
    assert len(got) == read_statuses(spark, path).count()
    assert all(r.tokens == python_tokens(texts[r.id]) for r in got)


def test_word_vectors_and_post_vectors(spark, data_root):
    path = _folder(data_root, "sf0.001")
    texts = [r.text for r in read_statuses(spark, path).select("text").collect()]
    vocab = {t for text in texts for t in python_tokens(text)}
    vectors = {r.word: r.vector for r in training.word_vectors(spark, path).collect()}
    assert set(vectors) == vocab
    assert all(len(v) == 3 and all(math.isfinite(x) for x in v) for v in vectors.values())
    by_id = {r.id: r.text for r in read_statuses(spark, path).select("id", "text").collect()}
    for r in training.post_vectors(spark, path).collect():
        tokens = python_tokens(by_id[r.id])
        want = [0.0, 0.0, 0.0]
        for t in tokens:
            want = [a + b for a, b in zip(want, vectors.get(t, [0.0, 0.0, 0.0]))]
        want = [x / len(tokens) for x in want] if tokens else want
        assert r.vector == pytest.approx(want, abs=1e-6)


@pytest.mark.parametrize("name", FOLDERS)
def test_term_vectors(spark, data_root, name):
    path = _folder(data_root, name)
    texts = {r.id: r.text for r in read_statuses(spark, path).select("id", "text").collect()}
    for r in training.hashing_tf(spark, path).collect():
        tokens = python_tokens(texts[r.id])
        assert r.n_terms == len(tokens)
        assert (r.n_buckets >= 1) == (len(tokens) > 0) and r.n_buckets <= len(set(tokens))


@pytest.mark.parametrize("name", FOLDERS)
def test_samples_and_split(spark, data_root, name):
    path = _folder(data_root, name)
    n = read_statuses(spark, path).count()
    assert within(posts.sample_random(spark, path).count(), n, 0.1)
    seeded = posts.sample_seeded(spark, path, 0.3)
    assert within(seeded.count(), n, 0.3)
    assert sorted(r.id for r in seeded.collect()) == sorted(r.id for r in posts.sample_seeded(spark, path, 0.3).collect())
    classes = {r.has_media: r["count"] for r in posts.media_label(spark, path).groupBy("has_media").count().collect()}
    for flag, k in seeded.groupBy("has_media").count().collect():
        assert within(k, classes[flag], 0.3)
    sides = posts.train_test_split(spark, path)
    assert sides.count() == n
    assert within(sides.where("side = 'train'").count(), n, 0.7)
    legacy = read_archive_windows(spark, path).count()
    assert within(archive.summarise_archive(spark, path).count(), legacy, 0.1)
    balance = {r.has_media: r.n for r in archive.sampled_class_balance(spark, path).collect()}
    totals = {r.hasMedia: r["count"] for r in read_archive_windows(spark, path).groupBy("hasMedia").count().collect()}
    assert all(within(balance.get(k, 0), v, 0.1) for k, v in totals.items())


@pytest.mark.parametrize("name", FOLDERS)
def test_parsed_and_rejected_lines_are_the_input(spark, data_root, name):
    path = _folder(data_root, name)
    ok = {(r.path, r.line_no) for r in landing.parse_status_lines(spark, path).collect()}
    bad = {(r.path, r.line_no) for r in landing.reject_status_lines(spark, path).collect()}
    lines = {(r.path, r.line_no) for r in read_status_lines(spark, path).collect()}
    assert not ok & bad and ok | bad == lines


def test_training_jobs_obey_their_laws(spark, data_root, scratch):
    path = _folder(data_root, "sf0.001")
    n = read_archive_windows(spark, path).count()
    trained = training.train_tree(training.consolidated_posts(spark, path), 1.0, f"{scratch}/tree")
    m = trained.metrics.first()
    assert m.n_correct + m.n_incorrect == m.n_test
    assert within(m.n_test, n, 0.3) and m.accuracy >= 0.5
    leaves = trained.leaves.collect()
    train_rows = n - m.n_test
    assert sum(r.n_rows for r in leaves) == train_rows and len(leaves) <= 32
    assert trained.correct.count() == m.n_correct and trained.incorrect.count() == m.n_incorrect
    assert "If" in trained.summary.rules or trained.summary.num_nodes == 1
    linear = training.train_media_linear(spark, path)
    assert within(linear.count(), n, 0.1)
    prefit = training.train_media_tree_prefit(spark, path)
    assert within(prefit.count(), n, 0.3)
    assert prefit.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0] >= 0.5


def test_stream_and_batch_scoring_agree(spark, data_root, scratch):
    path = _folder(data_root, "sf0.001")
    model = training.train_linear(training.consolidated_posts(spark, path), f"{scratch}/linear").model
    model_path = models.save_model(model, f"{scratch}/linear")
    batch = {r.id: r.prediction for r in training.score_posts(spark, path, model_path).collect()}
    streamed = {r.id: r.prediction for r in streams.stream_score(spark, path, model_path).collect()}
    assert batch == streamed


def test_stream_sample_and_monitor_bounds(spark, data_root, scratch):
    path = _folder(data_root, "sf0.01")
    sampled = streams.stream_sample(spark, path)
    n = read_statuses(spark, path).count()
    assert within(sampled.count(), n, 0.3)
    model_path = training.train_tree(training.consolidated_posts(spark, path), 1.0, f"{scratch}/tree").model_path
    metrics = streams.live_media_monitor(spark, path, model_path).collect()
    assert sum(r.n for r in metrics) == sampled.count()
    assert all(0.0 <= r.accuracy <= 1.0 for r in metrics)
