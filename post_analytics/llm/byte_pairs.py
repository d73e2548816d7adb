"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

Merging always takes the pair of the lowest rank, the leftmost of equal ones. A
segment tree over the pairs keeps that pair at its root: a merge changes three
leaves, each updated in logarithmic time, until no mergeable pair remains. So a
very long run without white space costs n log n steps rather than n squared.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from post_analytics.llm.bytelevel import BYTE_TO_CHAR, to_bytes
from post_analytics.llm.remembered import at_work

# How byte-level vocabularies cut a text before merging: contractions, then words, numbers, other signs, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Scripts in which the tokenizers library does not know the letters that were assigned last, so that it cuts there otherwise.
_GROWING_SCRIPTS = re.compile("[\u0530-\u1fff\u2080-\U0010ffff]")

# Words remembered by a Python worker, so that frequent words are merged once.
REMEMBERED_WORDS = 400_000


def merge_pairs(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge ``symbols`` as byte-pair encoding does; ``merges`` maps a pair to its rank and the merged symbol."""
    n = len(symbols)
    if n < 2:
        return symbols
    symbols, after, before = list(symbols), list(range(1, n + 1)), list(range(-1, n - 1))
    size = 1 << (n - 1).bit_length()
    never = 1 << 62
    tree = [never] * (2 * size)
    lookup = merges.get
    for i in range(n - 1):
        if found := lookup((symbols[i], symbols[i + 1])):
            tree[size + i] = found[0] * size + i
    if min(tree[size:]) == never:
        return symbols
    for i in range(size - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b

    while (least := tree[1]) < never:
        left = least % size
        right, first = after[left], before[left]
        symbols[left] = merged = merges[symbols[left], symbols[right]][1]
        symbols[right] = -1
        after[left] = follower = after[right]
        changed = [(right, never)]
        found = None
        if follower < n:
            before[follower] = left
            found = lookup((merged, symbols[follower]))
        changed.append((left, found[0] * size + left if found else never))
        if first >= 0:
            found = lookup((symbols[first], merged))
            changed.append((first, found[0] * size + first if found else never))
        for leaf, value in changed:
            at = size + leaf
            while tree[at] != value:
                tree[at] = value
                if at == 1:
                    break
                other = tree[at ^ 1]
                if other < value:
                    value = other
                at >>= 1
    return [s for s in symbols if s >= 0]


class _Words(dict):
    """Ids of pieces of text that follow a space, as little-endian 32-bit integers, made when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[piece] = self.encode(" " + piece)
        return ids


class BytePairCodec:
    """Encoder and decoder of a byte-level vocabulary in the ``tokenizers`` library's JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.byte_ids = [vocab[BYTE_TO_CHAR[b]] for b in range(256)]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        spelling = {i: to_bytes(symbol) for symbol, i in vocab.items()}
        spelling |= {i: content.encode() for content, i in self.special.items()}
        self.spelling = [spelling.get(i, b"") for i in range(max(spelling) + 1)]
        self.cut = regex.compile(SPLIT_PATTERN)
        self.library_cut = ByteLevel(add_prefix_space=False, use_regex=True)
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.special_cut = regex.compile("(" + "|".join(names) + ")") if names else None
        self.merged = functools.lru_cache(maxsize=REMEMBERED_WORDS)(self._merged)
        self.words = _Words(self._encode_whole)

    def forget(self) -> None:
        self.words.clear()
        self.merged.cache_clear()

    def _merged(self, word: str) -> bytes:
        ids = merge_pairs([self.byte_ids[b] for b in word.encode()], self.merges)
        return np.array(ids, dtype="<u4").tobytes()

    def _pieces(self, text: str) -> list[str]:
        if _GROWING_SCRIPTS.search(text):
            return [text[start:end] for _, (start, end) in self.library_cut.pre_tokenize_str(text)]
        return self.cut.findall(text)

    def _encode_plain(self, text: str) -> bytes:
        return b"".join([self.merged(w) if len(w) < 64 else self._merged(w) for w in self._pieces(text)])

    def _encode_whole(self, text: str) -> bytes:
        if self.special_cut is None:
            return self._encode_plain(text)
        parts = self.special_cut.split(text)  # every second part is a special token
        return b"".join(
            np.array([self.special[p]], dtype="<u4").tobytes() if i % 2 else self._encode_plain(p)
            for i, p in enumerate(parts)
        )

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers; special tokens' strings become their ids."""
        if _UNEVEN_SPACE.search(text) or any(name in text for name in self.special):
            return self._encode_whole(text)
        first, *rest = text.split(" ")  # a space before a word always starts a new piece
        return self._encode_whole(first) + b"".join(map(self.words.__getitem__, rest))

    def decode(self, ids: bytes) -> str:
        """Text of the ids, special tokens included; bytes that are not UTF-8 become replacement characters."""
        spelling = self.spelling
        return b"".join([spelling[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")


# A space within a longer run of white space, where cutting at spaces would part the run.
_UNEVEN_SPACE = re.compile(r" (?<=\s )(?:\s|\Z)")


@functools.lru_cache(maxsize=2)
def load_codec(path: str) -> BytePairCodec:
    """The codec of the vocabulary file at ``path``, loaded once in each Python worker."""
    return BytePairCodec(path)


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (little-endian unsigned 32-bit integers) and ``decoded``, the text that they stand for.

    Both replace columns of the same name. Rows keep their number. Null and empty
    texts have no ids and decode to an empty text.
    """

    @F.pandas_udf("token_ids binary, decoded string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = load_codec(vocabulary)
        at_work(codec)
        for texts in batches:
            ids = [codec.encode(t) for t in texts]
            yield pd.DataFrame({"token_ids": ids, "decoded": [codec.decode(i) for i in ids]})

    both = docs.withColumn("__coded", coded(F.coalesce(F.col(text), F.lit(""))))
    return both.withColumns({"token_ids": F.col("__coded.token_ids"), "decoded": F.col("__coded.decoded")}).drop("__coded")
