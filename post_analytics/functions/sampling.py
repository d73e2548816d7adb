"""Repeatable pseudo-random numbers derived from row content.

Spark's ``sample`` and ``randomSplit`` depend on partitioning and row order,
so a recomputed partition (after a lost executor) or a re-read in another
order may pick other rows. Hashing a key with the seed and a purpose gives
each row a fixed number in [0, 1) instead: the same rows always give the
same sample, in batch and on streams, and different purposes (sampling
versus splitting) are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def unit_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Uniform double in [0, 1) from ``xxhash64(purpose:seed, keys...)``."""
    if not keys:
        raise ValueError("unit_hash needs at least one key column")
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(f"{purpose}:{seed}"), *cols)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)
