import datetime as dt
import itertools
import math
import random

import pytest

from post_analytics.operators.bursts import best_runs, hashtag_bursts

POSTS = "text string, created_at timestamp"
START = dt.datetime(2026, 3, 2, 5, 0, tzinfo=dt.timezone.utc)


def _runs(marked):
    """First and last hour of each unbroken run of a list of marks."""
    runs, at = [], 0
    for mark, group in itertools.groupby(marked):
        length = len(list(group))
        if mark:
            runs.append((at, at + length - 1))
        at += length
    return runs


def _best(gains, cost):
    """The best choice of hours, by trying all of them."""

    def worth(marked):
        return round(sum(g for g, m in zip(gains, marked) if m) - cost * len(_runs(marked)), 9), -sum(marked)

    chosen = max(itertools.product((False, True), repeat=len(gains)), key=worth)
    return [(a, b, pytest.approx(sum(gains[a : b + 1]) - cost)) for a, b in _runs(chosen)]


def test_runs_match_trying_all_choices():
    chance = random.Random(6)
    for _ in range(300):
        gains = [chance.choice([-3, -2, -1, -0.5, 0, 1, 1.5, 2, 4]) for _ in range(9)]
        assert list(best_runs([(i, g, 0.0) for i, g in enumerate(gains)], 2.5)) == _best(gains, 2.5)


def test_bursts_match_trying_all_choices(spark):
    chance = random.Random(7)
    used = {"#Été": [0, 9, 8, 0, 0, 0, 1, 9, 0, 0], "#b": [1, 0, 0, 7, 0, 9, 0, 0, 0, 1], "#rare": [0, 0, 0, 0, 1, 0, 0, 0, 0, 0]}
    posts = []
    for hour in range(10):
        for tag, uses in used.items():
            posts += [(f"{tag} and {tag.upper()}", hour)] * uses[hour]
        posts += [(None, hour), ("no tag", hour)] * (0 if hour == 4 else 15)
    chance.shuffle(posts)
    rows = [(text, START + dt.timedelta(hours=hour, minutes=chance.randrange(60))) for text, hour in posts]
    n = [sum(h == hour for _, h in posts) for hour in range(10)]
    want = []
    for tag, uses in used.items():
        p = sum(uses) / len(posts)
        gains = [r * math.log(2) + (m - r) * math.log((1 - 2 * p) / (1 - p)) for r, m in zip(uses, n)]
        want += [(tag.lower(), a, b + 1, sum(uses[a : b + 1]), weight) for a, b, weight in _best(gains, math.log(10))]
    found = []
    for r in hashtag_bursts(spark.createDataFrame(rows, POSTS)).orderBy("hashtag", "burst_start").collect():
        hours = [(t.astimezone(dt.timezone.utc) - START).total_seconds() / 3600 for t in (r.burst_start, r.burst_end)]
        found.append((r.hashtag, *hours, r.c, r.weight))
    assert found == sorted(want, key=lambda w: w[:2]) and len(found) >= 3


def test_common_hashtags_and_no_posts_have_no_bursts(spark):
    rows = [("#always", START + dt.timedelta(hours=i % 5)) for i in range(50)]
    assert hashtag_bursts(spark.createDataFrame(rows, POSTS)).count() == 0
    assert hashtag_bursts(spark.createDataFrame([], POSTS)).count() == 0
