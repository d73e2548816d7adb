import datetime as dt
import math
import random

from post_analytics.operators.movement import impossible_journeys

POSTS = "user_id bigint, id bigint, location struct<latitude: double, longitude: double>, created_at timestamp"


def _km(a, b):
    (la, lo), (lb, lp) = ([math.radians(v) for v in p] for p in (a, b))
    return 6371 * math.acos(max(-1, min(1, math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(lo - lp))))


def test_journeys_match_a_walk_over_each_authors_posts(spark):
    chance = random.Random(2)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        point = (chance.uniform(-80, 80), chance.uniform(-180, 180)) if i % 3 else (10.0, 20.0)
        rows.append((chance.choice([1, 1, 1, 2, 3]), i, point, start + dt.timedelta(minutes=chance.randrange(4_000))))
    unplaced = [(1, 1_000, None, start), (1, 1_001, (95.0, 0.0), start), (1, 1_002, (float("nan"), 0.0), start), (None, 1_003, (0.0, 0.0), start)]
    want = {}
    for user in (1, 2, 3):
        own = sorted((r for r in rows if r[0] == user), key=lambda r: (r[3], r[1]))
        for a, b in zip(own, own[1:]):
            km, hours = _km(a[2], b[2]), (b[3] - a[3]).total_seconds() / 3600
            if km > 100 and km > 1000 * hours:
                want[b[1]] = (user, a[1], round(km, 2), round(hours, 6))
    found = impossible_journeys(spark.createDataFrame(rows + unplaced, POSTS)).collect()
    assert {r.id: (r.user_id, r.previous_id, round(r.km, 2), round(r.hours, 6)) for r in found} == want and len(found) == len(want) > 20
