import math
import random

import pytest

from post_analytics.operators.hotspots import hot_cells

POSTS = "user_id bigint, location struct<latitude: double, longitude: double>"


@pytest.mark.parametrize(("n", "columns", "rows"), [(1, 8, 4), (2, 32, 32), (3, 256, 128)])
def test_scores_match_plain_neighbourhoods(spark, n, columns, rows):
    chance = random.Random(n)
    posts = [(chance.randrange(40), (chance.uniform(-90, 90), chance.choice([-179.9, 179.9, 0.1, 1.5, -1.5]))) for _ in range(300)]
    posts += [(7, (5.0, 5.0))] * 50 + [(None, (5.0, 5.0)), (1, None), (1, (91.0, 0.0))]
    authors = {}
    for user, point in posts:
        if user is not None and point and abs(point[0]) <= 90:
            cell = (int((point[1] + 180) / 360 * columns), int((point[0] + 90) / 180 * rows))
            authors.setdefault(cell, set()).add(user)
    counts = {cell: len(users) for cell, users in authors.items()}
    total, mean = len(counts), sum(counts.values()) / len(counts)
    deviation = math.sqrt(sum((c - mean) ** 2 for c in counts.values()) / total)
    want = []
    for (x, y), own in counts.items():
        group = {((x + dx) % columns, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)} & counts.keys()
        w, spread = len(group), deviation * math.sqrt(len(group) * (total - len(group)) / (total - 1))
        want.append((own, round((sum(counts[g] for g in group) - w * mean) / spread, 6)))
    found = hot_cells(spark.createDataFrame(posts, POSTS), n).collect()
    assert sorted((r.authors, round(r.z, 6)) for r in found) == sorted(want)


def test_one_cell_and_even_cells_do_not_stand_out(spark):
    one = hot_cells(spark.createDataFrame([(1, (5.0, 5.0))], POSTS)).collect()
    even = hot_cells(spark.createDataFrame([(1, (5.0, 5.0)), (1, (50.0, 50.0))], POSTS)).collect()
    assert [r.z for r in one] == [None] and [r.z for r in even] == [None, None]
