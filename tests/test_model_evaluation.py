import datetime as dt
import random

from post_analytics.operators.evaluation import confusion_and_auc, latest_scores
from post_analytics.plans.training import backtest_by_week
from post_analytics.schemas import LEGACY_WINDOW


def test_area_under_the_curve_counts_every_pair(spark):
    luck = random.Random(5)
    rows = [("a" if i % 3 else None, float(luck.random() < 0.4), luck.randrange(40) / 40) for i in range(600)]
    rows += [("one label", 1.0, 0.5)]
    scored = spark.createDataFrame(
        [(g, y, float(p >= 0.5), p) for g, y, p in rows], "model string, label double, prediction double, probability double"
    )
    found = {r["model"]: r for r in confusion_and_auc(scored, ["model"]).collect()}
    assert (found["one label"].n, found["one label"].auc, found["one label"].recall) == (1, None, 1.0)
    for group in ("a", None):
        high = [p for g, y, p in rows if g == group and y]
        low = [p for g, y, p in rows if g == group and not y]
        won = sum((h > x) + (h == x) / 2 for h in high for x in low)
        assert abs(found[group].auc - won / (len(high) * len(low))) < 1e-12
        assert found[group].tp == sum(p >= 0.5 for p in high) and found[group].n == len(high) + len(low)


def test_only_the_latest_score_counts(spark):
    day = dt.datetime(2026, 3, 2)
    rows = [(1, "m", day, 1.0, 0.0, 0.2), (1, "m", day + dt.timedelta(1), 1.0, 1.0, 0.9)]
    columns = "post_id bigint, model_id string, scored_at timestamp, label double, prediction double, probability double"
    [row] = latest_scores(spark.createDataFrame(rows + rows, columns)).collect()
    assert (row.prediction, row.probability) == (1.0, 0.9)


def test_backtest_learns_from_earlier_weeks_only(spark):
    sunday = 1_773_014_399_999  # the last moment of Sunday, 8 March 2026, UTC
    rows = [(sunday, 1, i, "photo", None, True) for i in range(3)]
    rows += [(sunday + 1, 1, i, "photo", None, True) for i in range(2)]  # in the archive since the week before
    rows += [(sunday + 1, 1, 10 + i, None if i else "words", None, False) for i in range(4)]
    rows += [(sunday + 1 + 7 * 86_400_000, 1, 20, "photo", None, True)]
    found = [tuple(r) for r in backtest_by_week(spark.createDataFrame(rows, LEGACY_WINDOW)).collect()]
    assert found == [(dt.date(2026, 3, 9), 3, 4, 0.0, 0.0), (dt.date(2026, 3, 16), 7, 1, 1.0, 0.0)]
