from post_analytics.operators.authors import activity_by_author
from post_analytics.operators.posts import latest_posts, normalize_statuses
from tests.rows import status, statuses


def test_main_cell_and_shares(spark):
    rows = [
        status(1, coords=[0.5, 0.5]),
        status(2, coords=[0.5, 0.5], media=[1]),
        status(3, coords=[100.0, 50.0]),
        status(4, coords=None),
        status(5, coords=[float("inf"), 1.0]),
        status(6, coords=[-1e30, 1.0]),
    ]
    [row] = activity_by_author(normalize_statuses(statuses(spark, rows))).collect()
    assert (row.posts, row.geotagged_share, row.media_share) == (6, 5 / 6, 1 / 6)
    assert (row.top_cell, row.top_cell_share) == ("s00", 1.0)


def test_latest_arrival_wins_whatever_the_order(spark):
    rows = [status(1, text="a"), status(1, text="a"), status(2, text=None)]
    posts = latest_posts(statuses(spark, rows))
    assert sorted((r.id, r.text) for r in posts.collect()) == [(1, "a"), (2, None)]
