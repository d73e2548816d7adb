import math

from post_analytics.operators.authors import author_cells, map_with_homes, regional_words
from post_analytics.operators.posts import normalize_statuses
from tests.rows import status, statuses


def _posts(spark, rows):
    return normalize_statuses(statuses(spark, rows))


def test_posts_without_a_place_count_at_their_authors_home(spark):
    rows = [
        status(1, user=1, coords=[0.5, 0.5]),
        status(2, user=1, coords=[0.5, 0.5]),
        status(3, user=1, coords=[100.0, 50.0]),
        status(4, user=1, coords=None),
        status(5, user=1, coords=[float("nan"), 0.0]),
        status(6, user=2, coords=None),
        status(7, user=None, coords=None),
        status(8, user=None, coords=[0.5, 0.5]),
    ]
    cells = {r.geohash: (r.c_located, r.c_placed, r.c) for r in map_with_homes(author_cells(_posts(spark, rows))).collect()}
    assert cells.pop("s00") == (3, 2, 5)
    assert list(cells.values()) == [(1, 0, 1)]


def test_a_busy_account_does_not_mark_its_region(spark):
    here, there = [0.5, 0.5], [100.0, 50.0]
    rows = [status(i, user=1, text="spam", coords=here) for i in range(20)]
    rows += [status(30 + u, user=u, text="Harbour\tfog ", coords=here) for u in (2, 3, 4)]
    rows += [status(40 + u, user=u, text="fog spam", coords=there) for u in (5, 6, 7)]
    rows += [status(50, user=8, text=None, coords=here), status(51, user=9, text="fog", coords=None)]
    found = {(r.geohash, r.word): r for r in regional_words(_posts(spark, rows + rows), k=1).collect()}
    row = found["s00", "harbour"]
    assert (row.authors, row.expected) == (3, 5 * 3 / 8)
    assert math.isclose(row.score, 3 * math.log(3 / row.expected))
    assert len(found) == 2
