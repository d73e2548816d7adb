import datetime as dt
import random

from post_analytics.operators.calibration import calibrate

SCORES = "post_id bigint, model_id string, scored_at timestamp, label double, probability double"
END = dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)


def _pooled(points):
    """Non-decreasing least-squares fit: neighbours out of order are averaged until none are left."""
    blocks = []
    for p in sorted({p for p, _ in points}):
        labels = [label for q, label in points if q == p]
        blocks.append([sum(labels), len(labels), [p]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, ps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + ps]
    return [(p, total / n) for total, n, ps in blocks for p in ps]


def _at(fitted, p):
    below, above = [f for f in fitted if f[0] <= p], [f for f in fitted if f[0] >= p]
    if not below or not above or below[-1] == above[0]:
        return (below[-1:] or above[:1])[0][1]
    (a, x), (b, y) = below[-1], above[0]
    return x + (y - x) * (p - a) / (b - a)


def test_calibrated_values_match_pooled_neighbours(spark):
    chance = random.Random(3)
    rows = []
    for i in range(600):
        p = round(chance.random(), 2)
        rows.append((i, chance.choice(["a", "b"]), END - dt.timedelta(hours=chance.randrange(500)), float(chance.random() < p * p), p))
    rows += rows[:40] + [(9_000, "new", END, 1.0, 0.7), (9_001, "a", END, 1.0, 0.5), (9_001, "a", END - dt.timedelta(hours=300), 0.0, 0.9)]
    found = calibrate(spark.createDataFrame(rows, SCORES))
    start = END - dt.timedelta(hours=168)
    once = set(rows[:-1])
    fitted = {m: _pooled([(r[4], r[3]) for r in once if r[1] == m and r[2] <= start]) for m in ("a", "b")}
    got = {(r.post_id, r.model_id): r.calibrated for r in found.scores.collect()}
    want = {(r[0], r[1]): _at(fitted[r[1]], r[4]) if r[1] in fitted else None for r in once if r[2] > start}
    assert got.keys() == want.keys() and found.scores.count() == len(want)
    assert all(got[k] is None if v is None else abs(got[k] - v) < 1e-9 for k, v in want.items())
    errors = {r.model_id: r for r in found.errors.collect()}
    assert errors["a"].after < errors["a"].before and errors["new"].after is None
