import os

import pytest

from post_analytics.operators.posts import normalize_statuses
from post_analytics.operators.reach import add_posts, area_authors, daily_summaries, read_summaries
from post_analytics.plans import geo
from tests.compare import duckdb_rows
from tests.rows import status, statuses

MONDAY_MS = 1_772_409_600_000  # 2026-03-02 00:00 UTC
DAY_MS = 86_400_000


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimates_are_close_to_the_exact_numbers(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.exists(os.path.join(path, "statuses.parquet")):
        pytest.skip(f"no {folder} table set")
    exact = {row[:3]: row[3] for row in duckdb_rows(path, geo.EXACT_AREA_AUTHORS_SQL)[1]}
    found = {tuple(row)[:3]: row.authors for row in geo.area_authors(spark, path).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= max(1, 0.1 * n) for key, n in exact.items())


def test_many_authors_are_estimated_within_a_tenth(spark):
    posts = spark.range(60_000).selectExpr(
        "id % 20000 AS user_id", "named_struct('latitude', 48.0D, 'longitude', 2.0D + id % 2) AS location", "timestamp_millis(1772409600000) AS created_at"
    )
    assert all(abs(r.authors - 20_000) < 2_000 for r in area_authors(daily_summaries(posts)).where("length(geohash) = 1").collect())


def test_days_are_added_without_the_earlier_posts(spark, scratch):
    def day(k, users):
        return normalize_statuses(statuses(spark, [status(u, user=u, ts_ms=str(MONDAY_MS + k * DAY_MS)) for u in users]))

    path = f"{scratch}/summaries"
    for k, users in ((0, [1, 2]), (6, [2, 3]), (7, [3]), (0, [4, 1]), (6, [2, 3])):
        add_posts(day(k, users), path)
    found = {(r.period, str(r.period_start)): r.authors for r in area_authors(read_summaries(spark, path)).where("length(geohash) = 2").collect()}
    assert found == {
        ("day", "2026-03-02"): 3,
        ("day", "2026-03-08"): 2,
        ("day", "2026-03-09"): 1,
        ("week", "2026-03-02"): 4,
        ("week", "2026-03-09"): 1,
    }
