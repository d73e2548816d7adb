"""Sampling and train/test splitting.

Seeded operators decide per row from a hash of the seed, a purpose and the
row's key (see :mod:`post_analytics.functions.sampling`), so they repeat
exactly across runs, partitionings, recomputed partitions and streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from post_analytics.functions.sampling import unit_hash


def sample_random(df: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Bernoulli sample without replacement; unseeded unless ``seed`` is given."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_seeded(df: DataFrame, fraction: float, seed: int = 1, key: str = "id", purpose: str = "sample") -> DataFrame:
    """Keep each row with probability ``fraction``, repeatably for the same seed."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError(f"fraction must be in (0, 1], got {fraction}")
    return df.where(unit_hash(seed, purpose, key) < F.lit(fraction))


def with_side(
    df: DataFrame,
    weights: Sequence[float] = (0.7, 0.3),
    names: Sequence[str] = ("train", "test"),
    seed: int = 1,
    key: str = "id",
    purpose: str = "split",
    out: str = "side",
) -> DataFrame:
    """Assign every row to exactly one side, with probability proportional to its weight."""
    if len(weights) != len(names) or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative, sum above zero and match the side names")
    total = float(sum(weights))
    u = unit_hash(seed, purpose, key)
    side = None
    bound = 0.0
    for w, name in list(zip(weights, names))[:-1]:
        bound += w / total
        side = F.when(u < bound, F.lit(name)) if side is None else side.when(u < bound, F.lit(name))
    last = F.lit(names[-1])
    return df.withColumn(out, last if side is None else side.otherwise(last))


def split(
    df: DataFrame,
    weights: Sequence[float] = (0.7, 0.3),
    seed: int = 1,
    key: str = "id",
) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete (train, test) sides."""
    sided = with_side(df, weights, ("train", "test"), seed, key)
    return (
        sided.where(F.col("side") == "train").drop("side"),
        sided.where(F.col("side") == "test").drop("side"),
    )
