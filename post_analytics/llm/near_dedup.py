"""Near-duplicate documents by SimHash, with pigeonring filtering of candidates.

A fingerprint has one bit per column of its shingles' 64-bit hashes: 1 where
over half of them have a 1. Documents link when their fingerprints differ in at
most ``max_bits`` bits, and linked documents form components.

Candidates come from the pigeonring principle. Cut a fingerprint into
``max_bits + 1`` segments on a ring. If two fingerprints differ in at most
``max_bits`` bits, then from some segment on, every chain of 1, 2, 3, ...
consecutive segments differs in at most 0, 1, 2, ... bits. The first two links of
the chain are a join key (the first segment as it is, the second with at most one
bit flipped), the others are checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from post_analytics.llm.components import connected_components

SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of UTF-8 text: A-Z lower-cased, words between ASCII white space; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(shingles), _BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles[start : start + _BLOCK]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """:func:`fingerprint` of a text column as a long with the same 64 bits; null counts as empty."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    return prints(F.coalesce(text, F.lit("")).cast("binary"))


def _rotated(value: Column, bits: int) -> Column:
    if bits == 0:
        return value
    return F.shiftrightunsigned(value, bits).bitwiseOR(F.shiftleft(value, 64 - bits))


def _low(value: Column, bits: int) -> Column:
    return value if bits == 64 else value.bitwiseAND(F.lit((1 << bits) - 1))


def _signed(bits: int) -> int:
    """The long with these 64 bits."""
    return bits - (1 << 64) if bits >> 63 else bits


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of different values of column ``fingerprint`` that differ in at most ``max_bits`` bits.

    ``prints`` holds each fingerprint once. A pair may come more than once.
    """
    if not 0 < max_bits < 32:
        raise ValueError("max_bits must be between 1 and 31")
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    widths = [b - a for a, b in zip(edges, edges[1:])]
    keys, probes, chains = [], [], []
    for i, start in enumerate(edges[:-1]):
        ring = widths[i:] + widths[:i]
        key = _low(_rotated(F.col("fingerprint"), start), ring[0] + ring[1])
        keys.append(F.struct(F.lit(i).alias("segment"), key.alias("key")))
        flips = [0, *(1 << bit for bit in range(ring[0], ring[0] + ring[1]))]
        probes += [F.struct(F.lit(i).alias("segment"), key.bitwiseXOR(F.lit(_signed(f))).alias("key")) for f in flips]
        differing = _rotated(F.col("a").bitwiseXOR(F.col("b")), start)
        within = [F.bit_count(_low(differing, sum(ring[: n + 1]))) <= n for n in range(2, max_bits + 1)]
        chain = F.lit(True)
        for check in within:
            chain = chain & check
        chains.append((F.col("segment") == i) & chain)
    agreed = chains[0]
    for chain in chains[1:]:
        agreed = agreed | chain
    # A fingerprint is small but makes many probes, so their number of tasks must not follow from the bytes read.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = prints.repartition(tasks, "fingerprint")
    left = dealt.select(F.col("fingerprint").alias("a"), F.inline(F.array(*probes)))
    # Spark guesses the keys' size from the fingerprints alone, and would broadcast far more rows than the driver can hold.
    right = prints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*keys))).hint("merge")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right, ["segment", "key"]).filter((F.col("a") < F.col("b")) & agreed & near).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Components of documents whose fingerprints are linked.

    Returns one row for each input row: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id that it reaches, itself
    included. Texts without a word have fingerprint zero and link like any other.
    Null ids are passed over by the minimum, so only a component without other
    ids has a null ``component_id``. Copies share one fingerprint and are
    compared once, as one.
    """
    prints = docs.select(
        F.col(id_column).alias("doc_id"), fingerprint_column(F.col(text), shingle_words).alias("print")
    ).checkpoint()
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("least_id")).checkpoint()
    links = close_pairs(groups.select(F.col("print").alias("fingerprint")), max_bits)
    linked = connected_components(links).withColumnsRenamed({"node": "print", "component": "root"})
    rooted = groups.join(linked, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = rooted.join(least, "root").select("print", "component_id")
    return prints.join(components, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
