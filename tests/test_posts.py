import datetime as dt

from post_analytics.operators import posts as ops
from post_analytics.operators import windows
from post_analytics.operators.profile import numeric_profile
from tests.rows import T0, status, statuses


def _posts(spark, rows):
    return {r.id: r for r in ops.normalize_statuses(statuses(spark, rows)).collect()}


def test_location_media_and_time_edge_cases(spark):
    big = 2**60 + 1
    rows = [
        status(1, coords=None),
        status(2, coords=(0.0, 0.0)),
        status(3, coords=(5.0,)),
        status(4, coords=(1.0, 2.0, 3.0)),
        status(5, coords=(None, 2.0)),
        status(6, media=...),
        status(7, media=None),
        status(8, media=[]),
        status(9, media=[11, 12]),
        status(big, ts_ms="1772409646878"),
        status(11, ts_ms=None),
        status(12, ts_ms="not-a-number"),
    ]
    posts = _posts(spark, rows)
    assert posts[1].location is None
    assert posts[2].location.asDict() == {"latitude": 0.0, "longitude": 0.0}
    assert posts[3].location is None
    assert posts[4].location.asDict() == {"latitude": 2.0, "longitude": 1.0}
    assert posts[5].location is None
    assert [posts[i].has_media for i in (6, 7, 8, 9)] == [False, False, False, True]
    assert posts[big].created_at == dt.datetime(2026, 3, 2, 0, 0, 46, 878000)
    assert posts[11].created_at == T0.replace(tzinfo=None)
    assert posts[12].created_at == T0.replace(tzinfo=None)


def test_label_never_null(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id long, has_media boolean")
    assert [r.label for r in ops.with_label(df).orderBy("id").collect()] == [1.0, 0.0, 0.0]


def test_window_edges_are_half_open(spark):
    rows = [
        status(1, ts_ms=str(299_999)),
        status(2, ts_ms=str(300_000)),
    ]
    tagged = {r.id: r for r in windows.assign_window(ops.normalize_statuses(statuses(spark, rows))).collect()}
    assert tagged[1].window_start == dt.datetime(1970, 1, 1, 0, 0)
    assert tagged[2].window_start == dt.datetime(1970, 1, 1, 0, 5)
    assert tagged[2].window_end == dt.datetime(1970, 1, 1, 0, 10)


def test_profile_mean_is_exact_beyond_long_range(spark):
    big = 2**62
    df = spark.createDataFrame([(big,), (big + 2,), (None,)], "x long")
    row = numeric_profile(df, ["x"]).first()
    assert (row.n, row.min_value, row.max_value) == (2, big, big + 2)
    assert row.mean == float(big + 1)
    assert abs(row.stddev - 2**0.5) < 1e-9
    single = numeric_profile(spark.createDataFrame([(5,)], "x long"), ["x"]).first()
    assert single.stddev is None


def test_preview_is_smallest_ids(spark):
    rows = [status(i) for i in (5, 3, 9, 1, 3)]
    got = [r.id for r in ops.preview(ops.normalize_statuses(statuses(spark, rows)), 3).collect()]
    assert got == [1, 3, 3]


def test_normalisation_reads_only_needed_columns(spark, data_root):
    from post_analytics.sources.tables import read_statuses

    posts = ops.normalize_statuses(read_statuses(spark, f"{data_root}/sf0.001"))
    plan = posts.select("id", "has_media")._jdf.queryExecution().executedPlan().toString()
    assert "text" not in plan.split("ReadSchema:")[1].split("\n")[0]
