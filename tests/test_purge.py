import pytest

from post_analytics.plans.archive import purge, purge_deleted_posts
from post_analytics.schemas import LEGACY_WINDOW
from post_analytics.sources.archive import replace_table
from post_analytics.sources.tables import read_archive_windows


def test_named_posts_leave_every_window_once_and_for_all(spark, scratch):
    big = 2**53 + 1
    rows = [(w, 1, i, "t", None, True) for w in (1, 2) for i in (big, big - 1, 7, 8)]
    windows = spark.createDataFrame(rows + rows[:1], LEGACY_WINDOW)
    # Made-up lines: two notices, and others that name nothing.
    values = [
        '{"delete":{"status":{"id":%d}}}' % big,
        '{"delete":{"status":{"id":99}}}',
        '{"delete":{"status":{"id":"7"}}}',
        '{"delete":{"status":{"id":7}}} x',
        '{"delete":{"status":{"id":8}',
        "{'delete':{'status':{'id':8}}}",
        "",
        None,
    ]
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    first = purge(windows, lines, scratch + "/first")
    assert first.removed == 3
    assert sorted(r.id for r in first.table.collect()) == sorted([big - 1, 7, 8] * 2)
    assert purge(first.table, lines, scratch + "/second").removed == 0


def test_the_purged_archive_takes_the_place_of_the_stored_one(spark, scratch):
    rows = [(w, 1, i, "t", None, True) for w in (1, 2) for i in (7, 8)]
    spark.createDataFrame(rows, LEGACY_WINDOW).write.parquet(scratch + "/archive_windows.parquet")
    # A made-up notice.
    lines = spark.createDataFrame([("a", 1, '{"delete":{"status":{"id":7}}}')], "path string, line_no bigint, value string")
    lines.write.parquet(scratch + "/status_lines.parquet")
    for _ in range(2):
        assert {r.id for r in purge_deleted_posts(spark, scratch, replace=True).collect()} == {8}
        assert read_archive_windows(spark, scratch).count() == 2


def test_a_failed_replacement_leaves_the_table(spark, scratch):
    spark.range(3).write.parquet(scratch + "/table")
    with pytest.raises(OSError):
        replace_table(spark, scratch + "/missing", scratch + "/table")
    assert spark.read.parquet(scratch + "/table").count() == 3
