"""When hashtags trend."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from post_analytics.functions.text import hashtags

HOUR_US = 3_600_000_000
BURSTS = "hashtag string, first bigint, last bigint, c bigint, weight double"
# Sums of logarithms that differ by less count as equal.
TIE = 1e-9


def best_runs(hours: Iterable[tuple[int, float, float]], cost: float) -> Iterator[tuple[int, int, float]]:
    """The runs of hours with the largest total gain, when each run costs ``cost``; of equal choices the fewest hours.

    ``hours`` are (hour, gain, loss since the hour before it in the list), in order. Yields first hour, last hour and gain less cost.

    A run is certain once its gain exceeds the cost, and over once it has lost that much since its best hour.
    """
    first = last = None
    total = best = 0.0
    for hour, gain, loss in hours:
        total -= loss
        if last is not None and best - total >= cost - TIE:
            yield first, last, best - cost
            first = last = None
        if last is None and (first is None or total <= TIE):
            first, total = hour, 0.0
        total += gain
        if last is None:
            if total > cost + TIE:
                last, best = hour, total
            elif total <= TIE:
                first = None
        elif total > best + TIE:
            last, best = hour, total
        elif best - total >= cost - TIE:
            yield first, last, best - cost
            first = last = None
    if last is not None:
        yield first, last, best - cost


def hourly_uses(posts: DataFrame) -> DataFrame:
    """Posts with each ``hashtag`` in each ``hour`` since 1970 as ``r``; the empty hashtag stands for all posts."""
    tags = F.concat(F.array(F.lit("")), F.array_distinct(hashtags(F.coalesce("text", F.lit("")))))
    hour = F.floor(F.unix_micros("created_at") / HOUR_US).alias("hour")
    return posts.select(hour, F.explode(tags).alias("hashtag")).groupBy("hashtag", "hour").agg(F.count("*").alias("r"))


def hashtag_bursts(posts: DataFrame, factor: float = 2.0) -> DataFrame:
    """The stretches of hours in which each hashtag was used far more than usual.

    An hour speaks for a burst as far as its posts are likelier with ``factor`` times the hashtag's usual share than with
    that share itself. The hours with the largest total are chosen, when each stretch costs the logarithm of the number of
    hours from the first post to the last, both included. Takes one post for each id.

    Posts are counted by hashtag and hour first, so a group holds at most one row for each hour. Hashtags
    with too few uses to outweigh the cost of one stretch are left out before grouping.
    """
    uses = hourly_uses(posts).checkpoint()
    everything = uses.where("hashtag = ''")
    span, total = everything.agg(F.max("hour") - F.min("hour") + 1, F.sum("r")).first()
    cost = math.log(span or 1)
    in_hour = everything.select("hour", F.col("r").alias("n"))
    tagged = uses.where("hashtag <> ''")
    usual = tagged.groupBy("hashtag").agg(F.sum("r").alias("uses"))
    usual = usual.where((F.col("uses") * math.log(factor) > cost) & (F.col("uses") * factor < F.lit(total)))
    # One row for each hour of the whole period: small enough to be summed up in one task.
    running = in_hour.selectExpr("hour", "n", "sum(n) OVER (ORDER BY hour) AS upto")

    def runs_of(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("hour", ignore_index=True)
        p = group["uses"][0] / total
        other = math.log((1 - factor * p) / (1 - p))
        gain = group["r"] * math.log(factor) + (group["n"] - group["r"]) * other
        between = (group["upto"] - group["n"] - group["upto"].shift()).fillna(0)
        runs = best_runs(zip(group["hour"], gain, -other * between), cost)
        rows = [(group["hashtag"][0], a, b, group["r"][group["hour"].between(a, b)].sum(), weight) for a, b, weight in runs]
        return pd.DataFrame(rows, columns=["hashtag", "first", "last", "c", "weight"])

    bursts = tagged.join(usual, "hashtag").join(running, "hour").groupBy("hashtag").applyInPandas(runs_of, BURSTS)
    start, end = F.timestamp_seconds(F.col("first") * 3600), F.timestamp_seconds((F.col("last") + 1) * 3600)
    return bursts.select("hashtag", start.alias("burst_start"), end.alias("burst_end"), "c", "weight")
