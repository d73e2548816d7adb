import glob
import os

import pytest

from post_analytics.plans.archive import backfill_posts, consolidate
from post_analytics.schemas import LEGACY_WINDOW
from post_analytics.sources.archive import join_archives, legacy_windows_to_posts, read_legacy_window_folders, read_window_archive
from tests.rows import status, statuses


def _windows(spark):
    rows = [
        (300000, 1, 10, "a", (1.0, 2.0), True),
        (300000, 1, 10, "a", (1.0, 2.0), True),
        (600000, 1, 10, "a", (1.0, 2.0), True),
        (600000, 2, 11, None, (0.0, 0.0), False),
    ]
    return spark.createDataFrame(rows, LEGACY_WINDOW)


def test_consolidation_keeps_every_row_and_replaces(spark, scratch):
    target = f"{scratch}/consolidated"
    first = consolidate(_windows(spark), target, max_files=2)
    assert first.row_count == 4 and first.table.count() == 4
    assert first.table.columns == ["user", "id", "text", "location", "hasMedia"]
    assert len(glob.glob(f"{target}/part-*.parquet")) <= 2
    second = consolidate(_windows(spark).limit(1), target, max_files=2)
    assert second.table.count() == 1


def test_legacy_window_folders(spark, scratch):
    w = _windows(spark)
    for ms in (300000, 600000):
        w.where(f"window_ms = {ms}").drop("window_ms").write.parquet(f"{scratch}/windows/{ms}.parquet")
    got = read_legacy_window_folders(spark, f"{scratch}/windows")
    assert sorted((r.window_ms, r.id) for r in got.collect()) == [(300000, 10), (300000, 10), (600000, 10), (600000, 11)]


def test_backfill_partitions_by_window_and_rerun_replaces(spark, scratch):
    rows = [status(1, ts_ms="299999"), status(2, ts_ms="300000"), status(3, coords=None, ts_ms="1")]
    target = f"{scratch}/archive"
    out = backfill_posts(statuses(spark, rows), target)
    assert sorted((r.id, r.window_end_ms) for r in out.collect()) == [(1, 300000), (2, 600000)]
    assert sorted(os.listdir(target))[-2:] == ["window_end_ms=300000", "window_end_ms=600000"]
    backfill_posts(statuses(spark, rows[:1]), target)
    table = read_window_archive(spark, target)
    assert sorted((r.id, r.window_end_ms) for r in table.collect()) == [(1, 300000), (2, 600000)]
    sliced = table.where("window_end_ms = 600000")
    assert [r.id for r in sliced.collect()] == [2]
    assert "PartitionFilters: [isnotnull(window_end_ms" in sliced._jdf.queryExecution().executedPlan().toString()


def test_compaction_refuses_a_target_inside_its_source(spark, data_root):
    from post_analytics.plans.archive import consolidate_archive

    source = f"{data_root}/sf0.001"
    with pytest.raises(ValueError):
        consolidate_archive(spark, source, target=f"{source}/archive_windows.parquet/out")


def test_window_archive_splits_hot_windows_and_keeps_rows_without_one(spark, scratch):
    from pyspark.sql import functions as F

    from post_analytics.sources.archive import write_window_archive

    # One window holds most rows, the others one each, and some rows have none.
    hot = spark.range(0, 30_000, 1, 8).select("id", F.lit(300_000).cast("long").alias("window_end_ms"))
    cold = spark.range(100_000, 100_010).select("id", (F.col("id") * 300_000).alias("window_end_ms"))
    none = spark.range(200_000, 200_003).select("id", F.lit(None).cast("long").alias("window_end_ms"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        write_window_archive(hot.unionByName(cold).unionByName(none), f"{scratch}/t")
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{scratch}/t/window_end_ms=300000/*.parquet")) > 1
    back = spark.read.parquet(f"{scratch}/t")
    assert back.count() == 30_013 and back.select("id").distinct().count() == 30_013
    assert back.where("window_end_ms IS NULL").count() == 3


def test_read_consolidated_table_as_posts(spark, scratch):
    from post_analytics.sources.archive import read_consolidated_table

    target = f"{scratch}/consolidated"
    consolidate(_windows(spark), target)
    posts = read_consolidated_table(spark, target)
    assert posts.columns == ["user_id", "id", "text", "location", "has_media", "created_at"]
    assert posts.count() == 4 and posts.where("created_at IS NULL").count() == 4


def test_many_small_streamed_files_do_not_crowd_out_legacy_rows(spark, scratch):
    rows = [(300000, 1, i, "a", (1.0, 2.0), True) for i in range(1000)]
    legacy = spark.createDataFrame(rows, LEGACY_WINDOW).repartition(2)
    streamed = legacy_windows_to_posts(spark.createDataFrame(rows[:40], LEGACY_WINDOW).repartition(40))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # it would put this little data into one file
    spark.conf.set(merging, "false")
    try:
        assert join_archives(streamed, legacy, f"{scratch}/joined", max_files=4) == 1040
    finally:
        spark.conf.unset(merging)
    files = spark.read.parquet(f"{scratch}/joined").groupBy("_metadata.file_name").count().collect()
    assert len(files) == 4 and max(r["count"] for r in files) < 400
