import datetime as dt

from pyspark.sql import functions as F

from post_analytics.operators import models
from post_analytics.operators.posts import normalize_statuses
from post_analytics.plans import streams
from post_analytics.sources.tables import stream_table
from post_analytics.streaming import jobs
from post_analytics.streaming.sinks import fold_batches, read_totals, run_to_end
from tests.rows import status, statuses

ONCE = {"availableNow": True}
BASE_MS = 1_772_409_600_000  # 2026-03-02 00:00 UTC


def _land(spark, folder, rows):
    statuses(spark, rows).write.mode("append").parquet(f"{folder}/statuses.parquet")


def test_word_counts_survive_a_restart(spark, scratch):
    a = [status(1, text="a b a", ts_ms=str(BASE_MS)), status(2, text="b", ts_ms=str(BASE_MS + 1000))]
    b = [status(3, text="a c", ts_ms=str(BASE_MS + 2000)), status(4, text="a", ts_ms=str(BASE_MS + 400_000))]
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, scratch, a)
    run_to_end(jobs.start_word_counts(stream_table(spark, scratch, "statuses"), out, ckpt, trigger=ONCE))
    _land(spark, scratch, b)
    run_to_end(jobs.start_word_counts(stream_table(spark, scratch, "statuses"), out, ckpt, trigger=ONCE))
    schema, keys = jobs.word_count_rows(statuses(spark, a)).schema, ["window_start", "word"]

    def counts(**folded):
        return {(r.window_start.minute, r.word): r.c for r in read_totals(spark, out, schema, keys, **folded).collect()}

    assert counts() == {(0, "a"): 3, (0, "b"): 2, (0, "c"): 1, (5, "a"): 1}
    assert fold_batches(spark, out, schema, keys, f"{scratch}/folded") == 0
    assert counts(folded=f"{scratch}/folded") == counts()


def test_archive_stream_restart_has_no_duplicates(spark, scratch):
    lines = f"{scratch}/status_lines.parquet"

    def mk(i, ms):
        value = f'{{"id":{i},"user":{{"id":1}},"timestamp_ms":"{ms}","coordinates":{{"coordinates":[1.0,2.0]}}}}'
        return ("p", i, value)

    spark.createDataFrame([mk(1, BASE_MS), mk(2, BASE_MS + 299_999)], "path string, line_no long, value string").write.parquet(lines)
    out, ckpt = f"{scratch}/archive", f"{scratch}/ckpt"
    run_to_end(jobs.start_archive(stream_table(spark, scratch, "status_lines"), out, ckpt, trigger=ONCE))
    spark.createDataFrame([mk(3, BASE_MS + 300_000)], "path string, line_no long, value string").write.mode("append").parquet(lines)
    run_to_end(jobs.start_archive(stream_table(spark, scratch, "status_lines"), out, ckpt, trigger=ONCE))
    got = sorted((r.id, r.window_end_ms) for r in spark.read.parquet(out).collect())
    assert got == [(1, BASE_MS + 300_000), (2, BASE_MS + 300_000), (3, BASE_MS + 600_000)]


def test_rows_count_however_late_they_are(spark, scratch):
    day = 86_400_000
    ahead = [status(1, text="x", ts_ms=str(BASE_MS + 30 * day))]
    late = [status(2, text="y", ts_ms=str(BASE_MS + 7 * day)), status(3, text="z", ts_ms=str(BASE_MS))]
    for batch in (ahead, late):
        _land(spark, scratch, batch)
        got = streams.stream_word_counts(spark, scratch, f"{scratch}/out", f"{scratch}/ckpt")
    assert {r.word: r.c for r in got.collect()} == {"x": 1, "y": 1, "z": 1}
    again = streams.stream_word_counts(spark, scratch, f"{scratch}/out", f"{scratch}/ckpt")
    assert {r.word: r.c for r in again.collect()} == {"x": 1, "y": 1, "z": 1}


def test_continuous_runs_look_for_input_every_minute(spark, scratch):
    assert streams._run(spark, "x", f"{scratch}/t", f"{scratch}/c", True).trigger == {"processingTime": "1 minute"}


def test_hashtags_per_window(spark, scratch):
    text = "a#b #C, #d-e ##f # #C #É_1"
    _land(spark, scratch, [status(1, text=text, ts_ms=str(BASE_MS)), status(2, text=None, ts_ms=str(BASE_MS))])
    got = {r.hashtag: r.c for r in streams.stream_hashtag_counts(spark, scratch).collect()}
    assert got == {"#c": 2, "#d": 1, "#f": 1, "#é_1": 1}


def test_stream_scoring_equals_batch_scoring(spark, scratch):
    rows = [status(i, text=("photo cam" if i % 3 == 0 else "lunch now"), media=([i] if i % 3 == 0 else None)) for i in range(60)]
    _land(spark, scratch, rows)
    train = normalize_statuses(statuses(spark, rows)).withColumn("label", F.col("has_media").cast("double"))
    model = models.linear_pipeline().fit(train)
    out, ckpt = f"{scratch}/scored", f"{scratch}/ckpt"
    run_to_end(jobs.start_scoring(stream_table(spark, scratch, "statuses"), model, out, ckpt, trigger=ONCE))
    streamed = {r.id: r.prediction for r in spark.read.parquet(out).collect()}
    batch = {r.id: r.prediction for r in models.score(model, train).collect()}
    assert streamed == batch


def test_a_tree_scores_a_stream_as_it_scores_a_batch(spark, scratch):
    rows = [status(i, text=("photo cam" if i % 3 == 0 else "lunch now"), media=([i] if i % 3 == 0 else None)) for i in range(60)]
    _land(spark, scratch, rows)
    train = normalize_statuses(statuses(spark, rows)).withColumn("label", F.col("has_media").cast("double"))
    path = models.save_model(models.tree_pipeline(seed=1).fit(train), f"{scratch}/tree")
    streamed = {r.id: r.prediction for r in streams.stream_score(spark, scratch, path).collect()}
    assert streamed == {r.id: r.prediction for r in models.score(models.load_model(path), train).collect()}


def test_monitor_counts_each_window_on_its_own(spark, scratch):
    rows = [
        status(i, text=("photo cam" if i % 2 else "lunch"), media=([i] if i % 2 else None), ts_ms=str(BASE_MS + i * 10_000))
        for i in range(200)
    ]
    _land(spark, scratch, rows)
    train = normalize_statuses(statuses(spark, rows)).withColumn("label", F.col("has_media").cast("double"))
    tree = models.tree_pipeline(seed=1).fit(train)
    out, ckpt = f"{scratch}/metrics", f"{scratch}/ckpt"
    run_to_end(jobs.start_monitor(stream_table(spark, scratch, "statuses"), tree, out, ckpt, trigger=ONCE))
    schema = jobs.monitor_outcomes(statuses(spark, rows), tree).schema
    totals = read_totals(spark, out, schema, ["window_start", "window_end"])
    metrics = jobs.with_accuracy(totals).collect()
    assert len(metrics) == 7
    assert all(0.0 <= m.accuracy <= 1.0 and abs(m.error - (1 - m.accuracy)) < 1e-12 for m in metrics)
    assert all(m.window_end - m.window_start == dt.timedelta(minutes=5) for m in metrics)
    sampled = jobs.window_sample(normalize_statuses(statuses(spark, rows))).count()
    assert sum(m.n for m in metrics) == sampled


def test_outputs_read_empty_before_any_input(spark, scratch):
    import os

    from post_analytics.streaming.sinks import read_output, start_counts, start_files

    os.makedirs(f"{scratch}/statuses.parquet")
    landed = stream_table(spark, scratch, "statuses")
    run_to_end(start_counts(landed, jobs.word_count_rows, f"{scratch}/counts", f"{scratch}/ck1", ONCE))
    schema = jobs.word_count_rows(landed).schema
    counts = read_totals(spark, f"{scratch}/counts", schema, ["window_start", "word"])
    assert counts.count() == 0 and counts.columns == ["window_start", "word", "c"]
    sample = jobs.sample_rows(stream_table(spark, scratch, "statuses"))
    run_to_end(start_files(sample, f"{scratch}/sample", f"{scratch}/ck2", ONCE))
    got = read_output(spark, f"{scratch}/sample", sample.schema)
    assert got.count() == 0 and got.columns == ["id", "text", "window_start", "window_end"]


def test_archive_stream_with_bounded_files_per_window(spark, scratch):
    import glob

    lines = f"{scratch}/status_lines.parquet"
    rows = [
        ("p", i, f'{{"id":{i},"user":{{"id":1}},"timestamp_ms":"{BASE_MS + i}","coordinates":{{"coordinates":[1.0,2.0]}}}}')
        for i in range(200)
    ]
    spark.createDataFrame(rows, "path string, line_no long, value string").repartition(8).write.parquet(lines)
    out, ckpt = f"{scratch}/archive", f"{scratch}/ckpt"
    q = jobs.start_archive(stream_table(spark, scratch, "status_lines"), out, ckpt, trigger=ONCE, files_per_window=2)
    run_to_end(q)
    files = glob.glob(f"{out}/window_end_ms=*/*.parquet")
    assert 1 <= len(files) <= 2
    assert spark.read.parquet(out).count() == 200


def test_a_backlog_is_archived_as_one_file_per_window(spark, scratch):
    rows = [
        ("p", i, f'{{"id":{i},"user":{{"id":1}},"timestamp_ms":"{BASE_MS + i * 10_000}","coordinates":{{"coordinates":[1.0,2.0]}}}}')
        for i in range(90)
    ]
    lines = spark.createDataFrame(rows, "path string, line_no long, value string")
    lines.repartition(4).write.parquet(f"{scratch}/status_lines.parquet")
    stored = streams.archive_stream(spark, scratch, f"{scratch}/archive", f"{scratch}/ckpt")
    assert stored.count() == 90 and len(stored.inputFiles()) == 3


def test_archive_stream_keeps_located_posts_without_a_time(spark, scratch):
    lines = [("p", 1, '{"id":1,"user":{"id":1},"coordinates":{"coordinates":[1.0,2.0]}}')]
    spark.createDataFrame(lines, "path string, line_no long, value string").write.parquet(f"{scratch}/status_lines.parquet")
    stored = streams.archive_stream(spark, scratch, f"{scratch}/archive", f"{scratch}/ckpt")
    assert [(r.id, r.created_at, r.window_end_ms) for r in stored.collect()] == [(1, None, None)]
    assert streams.archive_stream(spark, scratch, f"{scratch}/archive", f"{scratch}/ckpt").count() == 1
