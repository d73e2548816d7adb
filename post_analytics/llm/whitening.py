"""Whitening of embeddings from exact sums of products.

Entries become integers, so sums over any number of rows are exact and do not
depend on how the rows are dealt. The products come from bit slices: each bit of
a dimension, taken across rows, is packed into machine words. For two slices,
the number of rows with both bits set is a population count of their AND, and
weighted by the bits' values these counts add up to the sum of products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Integer entries are floor(SCALE * value) + OFFSET, cut to plus or minus LARGEST before the offset.
SCALE = 64
OFFSET = 1_000_000
LARGEST = 1 << 31


@dataclass(frozen=True)
class Whitening:
    """Exact mean ``sums / n`` of the fitted vectors, and their principal components."""

    n: int
    sums: list[int]
    components: np.ndarray  # one unit vector a column, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # share of each component in the total variance
    identity_error: float


def to_integers(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Replace the vectors by integers in a column ``x``, leaving out rows that lack a finite number somewhere.

    Shorter vectors are filled up with zeros to the length of the longest.
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.filter(F.col(vector).isNotNull() & usable)
    scaled = F.transform(
        vector,
        lambda c: F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))) + OFFSET,
    )
    longest = rows.agg(F.max(F.size(vector))).first()[0] or 0
    padding = F.array_repeat(F.lit(OFFSET).cast("bigint"), F.lit(longest) - F.size(vector))
    return rows.withColumn("x", F.concat(scaled, padding))


def _products(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of dimensions from their bit slices; ``weights`` has each slice's value by dimension."""
    both = np.empty((len(slices), len(slices)), dtype=np.int64)
    for i, one in enumerate(slices):
        both[i] = np.bitwise_count(slices & one).sum(axis=1, dtype=np.int64)
    return weights.T @ both @ weights


def scatter(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact column sums and sums of products of an integer matrix, as Python integers."""
    n, d = x.shape
    least = x.min(axis=0)
    shifted = (x - least).astype(np.uint64)
    widths = [int(top).bit_length() for top in shifted.max(axis=0)]
    slices = np.zeros((sum(widths), -(-n // 64) * 8), dtype=np.uint8)
    # Small enough sums fit machine words, the others take Python's integers.
    exact = np.int64 if 2 * max(widths, default=0) + n.bit_length() < 63 else object
    weights = np.zeros((len(slices), d), dtype=exact)
    row = 0
    for j, width in enumerate(widths):
        for bit in range(width):
            packed = np.packbits((shifted[:, j] >> np.uint64(bit)).astype(np.uint8) & 1)
            slices[row, : len(packed)] = packed
            weights[row, j] = 1 << bit
            row += 1
    above = _products(slices.view(np.uint64), weights).astype(object)
    low, sums = least.astype(object), shifted.sum(axis=0, dtype=np.uint64).astype(object)
    products = above + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)
    return sums + n * low, products


def _principal(n: int, sums: np.ndarray, products: np.ndarray, most: int) -> Whitening:
    centred = n * products - np.outer(sums, sums)  # exact: n squared times the covariance
    covariance = (centred / (n * n)).astype(np.float64)
    variances, components = np.linalg.eigh(covariance)
    variances, components = variances[::-1], components[:, ::-1]
    varied = variances > len(variances) * np.finfo(np.float64).eps * max(variances[0], 0)
    kept = min(most, int(varied.sum()))
    total = float(np.trace(covariance))
    variances, components = variances[:kept], components[:, :kept]
    scaled = components / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(kept)).max(initial=0.0)
    return Whitening(n, sums.tolist(), components, variances, variances / total if kept else variances, float(error))


def fit_whitening(integers: DataFrame, components: int = 16) -> Whitening | None:
    """Fit to column ``x`` of :func:`to_integers`, each different vector once; None without vectors.

    Every task returns one number for each pair of dimensions. Directions
    in which the vectors do not differ have no component.
    """

    def sums_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums, products = 0, 0, 0
        for rows in batches:
            if len(rows):
                more = scatter(np.stack(rows["x"].to_numpy()))
                n, sums, products = n + len(rows), sums + more[0], products + more[1]
        if n:
            i, j = np.triu_indices(len(sums))
            values = [n, *sums, *products[i, j]]
            yield pd.DataFrame(
                {"i": [-1, *range(len(sums)), *i], "j": [-1] * (len(sums) + 1) + j.tolist(), "value": [Decimal(int(v)) for v in values]}
            )

    parts = integers.select("x").filter(F.size("x") > 0).distinct().mapInPandas(sums_of, "i int, j int, value decimal(38,0)")
    totals = {(r.i, r.j): int(r.value) for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}
    if not totals:
        return None
    d = max(i for i, _ in totals) + 1
    sums = np.array([totals[i, -1] for i in range(d)], dtype=object)
    products = np.array([[totals[min(i, j), max(i, j)] for j in range(d)] for i in range(d)], dtype=object)
    return _principal(totals[-1, -1], sums, products, components)


def whiten(integers: DataFrame, fitted: Whitening) -> DataFrame:
    """Add ``whitened``, the vector's coordinates on the components, each with variance 1 over the fitted vectors,
    and ``deviation``, the squared distance of ``n * x`` from ``sums``, exact."""
    whole = np.array([s // fitted.n for s in fitted.sums], dtype=np.int64)
    rest = [s % fitted.n for s in fitted.sums]
    n, fraction = fitted.n, np.array([r / fitted.n for r in rest])
    axes = fitted.components / np.sqrt(fitted.variances)

    @F.pandas_udf("whitened array<double>, deviation decimal(38,0)")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            if not len(vectors):
                yield pd.DataFrame({"whitened": [], "deviation": []})
                continue
            away = np.stack(vectors.to_numpy()) - whole
            fits = int(np.abs(away).max()) < 1 << 20 and n * len(whole) < 1 << 42  # sums stay within 64 bits
            exact = away if fits else away.astype(object)
            squares = (exact * exact).sum(axis=1).astype(object)
            crossed = (exact * np.array(rest, dtype=exact.dtype)).sum(axis=1).astype(object)
            deviation = n * n * squares - 2 * n * crossed + sum(r * r for r in rest)
            yield pd.DataFrame({"whitened": list((away - fraction) @ axes), "deviation": [Decimal(int(v)) for v in deviation]})

    return integers.withColumn("placed", place("x")).select(*integers.columns, "placed.*")


def whitened_embeddings(
    vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = 16
) -> DataFrame:
    """Every usable vector in whitened coordinates, one row for each component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (the
    different vectors fitted), ``deviation``, ``whitened``, ``explained`` and
    ``identity_error`` (how far the whitened covariance is from the identity).
    Vectors that are null or hold a null or non-finite entry are left out;
    repeated vectors are fitted once and all returned. Tables without two different
    vectors give no rows. Ids may be null or repeat, and further columns are ignored.
    """
    integers = to_integers(vectors.select(F.col(id_column).alias("vec_id"), F.col(vector).alias("vector")), "vector")
    integers = integers.select("vec_id", "x")
    fitted = fit_whitening(integers, components)
    if fitted is None or not len(fitted.variances):
        kind = integers.schema["vec_id"].dataType.simpleString()
        columns = "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], f"vec_id {kind}, {columns}")
    explained = F.array(*(F.lit(float(e)) for e in fitted.explained))
    return whiten(integers, fitted).select(
        "vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("at", "axis")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        "deviation",
        "axis.whitened",
        "axis.explained",
        F.lit(fitted.identity_error).alias("identity_error"),
    )
