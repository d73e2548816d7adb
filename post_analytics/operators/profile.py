"""Counts and numeric profiles of a post table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n`` = rows, repeated rows counted each time."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def class_balance(posts: DataFrame, flag: str = "has_media") -> DataFrame:
    """Rows per value of the media flag."""
    return posts.groupBy(F.col(flag).alias("has_media")).agg(F.count(F.lit(1)).alias("n"))


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each integer column.

    The mean is taken over exact decimal values, because sums of 64-bit ids
    overflow a ``long``. The deviation is computed on values centred on the
    column minimum (a scalar subquery): ids near 2**61 lose their low bits
    as doubles, centred differences do not.
    """
    minimums = df.select(
        F.struct(*[F.min(c).cast("decimal(20,0)").alias(f"p{i}") for i, c in enumerate(columns)])
    ).scalar()
    pivots = {i: minimums[f"p{i}"] for i in range(len(columns))}
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x.cast("decimal(38,0)")).cast("double").alias(f"mean{i}"),
            F.stddev_samp((x.cast("decimal(20,0)") - pivots[i]).cast("double")).alias(f"sd{i}"),
            F.min(x).cast("long").alias(f"min{i}"),
            F.max(x).cast("long").alias(f"max{i}"),
        ]
    stats = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("n"),
                    F.col(f"mean{i}").alias("mean"),
                    F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("stddev"),
                    F.col(f"min{i}").alias("min_value"),
                    F.col(f"max{i}").alias("max_value"),
                )
                for i, c in enumerate(columns)
            ]
        )
    ).alias("r")
    return stats.select(rows).select("r.*")
