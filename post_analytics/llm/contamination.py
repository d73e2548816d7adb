"""Benchmark passages in a corpus, found by edit distance between word sequences.

A passage is held by a text where some stretch of the text turns into it by a
limited number of word edits; the stretch may be shorter or longer than the passage.

The CGK embedding turns edit distance into Hamming distance: a walk reads a sequence
word by word and stays on a word or moves on by a coin that depends on the step and the
word, so two sequences fall back into step after an edit. Passages and windows of
the texts as long as them are embedded by the same walks, and each walk samples a few
positions of its output as a hash key. Where a window shares a key with a passage, the
text around it is aligned with the passage exactly. There are as many walks as it takes to find the wanted
share of passages at the most edits allowed.

Most windows are ruled out beforehand, without loss: an edit breaks three of the
passage's three-word sequences at most, so a stretch keeps a known number of them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from post_analytics.llm.remembered import at_work

# Tokens remembered by a Python worker between batches.
REMEMBERED_TOKENS = 400_000

_SIGNS = re.compile(r"[\W_]+")
# Characters of scripts written without spaces (Thai to Khmer, Chinese, Japanese): each counts as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_TABLE_BITS = 24
_NO_WORD = -2  # a token of signs alone, or what lies beyond a text
_MOST_WALKS = 128


def _tokens(text: str) -> list[str]:
    return (text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)).split()


class _WordIds(dict):
    """Number of each token's word in the passages' vocabulary, -1 for other words; case and signs are ignored."""

    def __init__(self, vocabulary: dict[str, int]):
        super().__init__()
        self.vocabulary = vocabulary

    def __reduce__(self):
        return _WordIds, (self.vocabulary,)

    def __missing__(self, token: str) -> int:
        if len(self) >= REMEMBERED_TOKENS:
            self.clear()
        word = _SIGNS.sub("", token).lower()
        number = self[token] = self.vocabulary.get(word, -1) if word else _NO_WORD
        return number


def _hashed_triples(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number below 2^24 for the three consecutive words at each place."""
    mixed = (words[at] * 1_000_003 + words[at + 1]) * 1_000_003 + words[at + 2]
    return ((mixed * -7046029254386353131) >> (64 - _TABLE_BITS)) & ((1 << _TABLE_BITS) - 1)


def _dense(places: np.ndarray, needed: int, span: int) -> np.ndarray:
    """First of each ``needed`` consecutive sorted places that are at most ``span`` apart, by its index."""
    return np.flatnonzero(places[needed - 1 :] - places[: max(0, len(places) - needed + 1)] <= span)


# A cell of an alignment is edits * 2^20 + start, so the least one is the closest, then the first.
_EDIT = 1 << 20


def _aligned(passages: np.ndarray, regions: np.ndarray, inside: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Cells of whole passages against the words up to each place of a region; ``row`` has those of no word."""
    cost = np.where(inside, _EDIT, _EDIT << 20)
    total = np.concatenate([np.zeros((len(cost), 1), dtype=np.int64), np.cumsum(cost, axis=1)], axis=1)
    for i in range(passages.shape[1]):
        new = row + _EDIT
        kept = row[:, :-1] + np.where(inside & (regions == passages[:, i : i + 1]), 0, cost)
        new[:, 1:] = np.minimum(new[:, 1:], kept)
        row = np.minimum.accumulate(new - total, axis=1) + total
    return row


def edit_distances(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Edit distance of each row of ``a`` to the same row of ``b``; exact up to ``most``, above it ``most + 1``."""
    row = (np.arange(b.shape[1] + 1) * _EDIT)[None, :].repeat(len(b), axis=0)
    return np.minimum(_aligned(a, b, np.ones(b.shape, dtype=bool), row)[:, -1] // _EDIT, most + 1)


def best_stretches(passages: np.ndarray, regions: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretch of each region that is closest to the passage in the same row: edits, start and words.

    Of equally close stretches it is the first, with a length next to the passage's.
    Stretches hold only words that are ``inside``.
    """
    n, ends = passages.shape[1], np.arange(regions.shape[1] + 1)
    row = _aligned(passages, regions, inside, ends[None, :].repeat(len(regions), axis=0))
    least = row.min(axis=1)
    start = least % _EDIT
    words = ends - start[:, None]
    size = np.where(row == least[:, None], np.abs(words - n), 2 * len(ends) + n).argmin(axis=1) - start
    return least // _EDIT, start, size


class PassageIndex:
    """Passages of one benchmark block, ready to be found in word sequences."""

    def __init__(
        self,
        items: list[tuple[int, str]],
        similarity: float = 0.8,
        min_words: int = 8,
        recall: float = 0.99,
        samples: int = 2,
    ):
        vocabulary: dict[str, int] = {}
        by_size: dict[int, list[tuple[int, list[int]]]] = {}
        for item_id, text in items:
            words = [w for w in (_SIGNS.sub("", t).lower() for t in _tokens(text or "")) if w]
            if len(words) > 1:  # a single word is no passage
                numbers = [vocabulary.setdefault(w, len(vocabulary)) for w in words]
                by_size.setdefault(len(words), []).append((item_id, numbers))
        self.words = _WordIds(vocabulary)
        self.triples = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.sizes = {n: (np.array([i for i, _ in g]), np.array([w for _, w in g])) for n, g in sorted(by_size.items())}
        # Two words have no triple, so they are looked up as they are.
        self.pairs: dict[tuple[int, int], list[int]] = {}
        for item_id, passage in zip(*self.sizes.pop(2, ((), ()))):
            self.pairs.setdefault(tuple(passage.tolist()), []).append(int(item_id))
        self.pair_keys = np.array(sorted(a * len(vocabulary) + b for a, b in self.pairs), dtype=np.int64)
        self.allowed = {n: math.floor((1 - similarity) * n + 1e-9) if n >= min_words else 0 for n in self.sizes}
        self.needed = {n: n - 2 - 3 * self.allowed[n] for n in self.sizes}
        if min(self.needed.values(), default=1) < 1:
            raise ValueError("passages this short can lose every three-word sequence at this similarity")
        kept = [
            (_hashed_triples(words, np.arange(n - 2)), group % 63)
            for group, (n, (_, passages)) in enumerate(self.sizes.items())
            for words in passages
        ]
        # The distinct triples, and by bits the groups of passage lengths that have each.
        self.known = np.unique(np.concatenate([t for t, _ in kept])) if kept else np.zeros(0, dtype=np.int64)
        self.groups = np.zeros(len(self.known), dtype=np.int64)
        for triples, group in kept:
            self.groups[np.searchsorted(self.known, triples)] |= 1 << group
        self.triples[self.known] = True
        self.samples, self.walks, self.recall = samples, 0, {}
        while self.walks < _MOST_WALKS and (not self.walks or min(self.recall.values(), default=1) < recall):
            self._draw_walks(2 * self.walks or 16)
            self.recall = {n: self._found_share(n) for n in self.sizes}
        self.buckets = {n: self._buckets(passages) for n, (_, passages) in self.sizes.items()}

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "triples"}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.triples = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.triples[self.known] = True

    def forget(self) -> None:
        self.words.clear()

    def _draw_walks(self, walks: int) -> None:
        chance = np.random.default_rng(7)
        # Multiplied with a word's number, these give its coin at each step of each walk.
        self.coins = chance.integers(1 << 61, size=(2 * max(self.sizes, default=0) + 1, walks)) * 2 + 1
        self.sampled, self.walks = chance.random((walks, self.samples)), walks

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash keys of word sequences of one length, a column for each walk."""
        count, n = windows.shape
        padded = np.concatenate([windows, np.full((count, 1), _NO_WORD)], axis=1)
        rows, at = np.arange(count)[:, None], np.zeros((count, self.walks), dtype=np.int64)
        keys = np.zeros((count, self.walks), dtype=np.int64)
        sampled = (self.sampled * 1.5 * n).astype(int)  # a walk moves on at every second step on average
        for step in range(sampled.max() + 1):
            words = padded[rows, at]
            if (noted := (sampled == step).any(axis=1)).any():
                keys[:, noted] = keys[:, noted] * 1_000_003 + words[:, noted] + 3
            at = np.minimum(at + (((words + 3) * self.coins[step] >> 40) & 1), n)
        return keys

    def _found_share(self, n: int) -> float:
        """Share of passages that some walk finds after as many random edits as are allowed; the others are misses."""
        chance, passages = np.random.default_rng(n), self.sizes[n][1][:50].repeat(4, axis=0)
        edited = np.full_like(passages, _NO_WORD)
        for row, words in enumerate(passages.tolist()):
            for edit in chance.integers(3, size=self.allowed[n]).tolist():
                at = int(chance.integers(len(words)))
                words[at : at + (edit != 1)] = [-1] * (edit != 0)  # lost, gained or replaced
            edited[row, : len(words)] = words[:n]
        return float((self.keys(passages) == self.keys(edited)).any(axis=1).mean())

    def _buckets(self, passages: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        keys = self.keys(passages)
        orders = [np.argsort(keys[:, walk], kind="stable") for walk in range(self.walks)]
        return [(keys[order, walk], order) for walk, order in enumerate(orders)]

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """Matches (text, item, first word, words, edits) in whole texts, the closest one for each text and item."""
        if not self.sizes and not self.pairs:
            return []
        parts = [np.fromiter(map(self.words.__getitem__, _tokens(t)), dtype=np.int64) for t in texts]
        parts = [p[p != _NO_WORD] for p in parts]
        if sum(map(len, parts)) < 2:
            return []
        words, text_of = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        first_word = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        known = (words[:-2] >= 0) & (words[1:-1] >= 0) & (words[2:] >= 0)
        places = np.flatnonzero(known & (text_of[:-2] == text_of[2:]))
        triples = _hashed_triples(words, places)
        places, triples = places[self.triples[triples]], triples[self.triples[triples]]
        groups = self.groups[np.searchsorted(self.known, triples)]
        best = self._pairs_in(words, text_of, first_word)
        for group, (n, (item_ids, passages)) in enumerate(self.sizes.items()):
            own = groups >> (group % 63) & 1 == 1
            longest = n + self.allowed[n]
            for item, place in self._candidates(n, places[own], words, text_of):
                # Neighbouring places of one passage and text share an alignment, which covers all their stretches.
                text, block = text_of[place], place // longest
                _, once = np.unique((item * len(parts) + text) * len(words) + block, return_index=True)
                for part in np.split(once, range(100_000 // longest + 1, len(once), 100_000 // longest + 1)):
                    i, t, start = item[part], text[part], (block[part] - 1) * longest
                    at = start[:, None] + np.arange(3 * longest)
                    inside = (at >= first_word[t][:, None]) & (at < first_word[t + 1][:, None])
                    regions = words[np.clip(at, 0, len(words) - 1)]
                    edits, begin, size = best_stretches(passages[i], regions, inside)
                    near = edits <= self.allowed[n]
                    begin += start - first_word[t]
                    for t, i, *found in zip(*(x[near].tolist() for x in (t, item_ids[i], edits, begin, size))):
                        best[t, i] = min(best.get((t, i), found), found)
        return [(text, item, start, size, edits) for (text, item), (edits, start, size) in best.items()]

    def _pairs_in(self, words: np.ndarray, text_of: np.ndarray, first_word: np.ndarray) -> dict[tuple[int, int], list[int]]:
        """Passages of two words: edits, start and words of the first place in each text."""
        found: dict[tuple[int, int], list[int]] = {}
        if self.pairs:
            a, b = words[:-1], words[1:]
            same = (a >= 0) & (b >= 0) & (text_of[:-1] == text_of[1:])
            for at in np.flatnonzero(same & np.isin(a * len(self.words.vocabulary) + b, self.pair_keys)).tolist():
                text = int(text_of[at])
                for item in self.pairs[int(words[at]), int(words[at + 1])]:
                    found.setdefault((text, item), [0, at - int(first_word[text]), 2])
        return found

    def _candidates(
        self, n: int, places: np.ndarray, words: np.ndarray, text_of: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Passages of ``n`` words, each with every place whose window shares a key with it, in portions."""
        needed, longest = self.needed[n], n + self.allowed[n]
        dense = _dense(places, needed, longest - 3)
        if not len(dense):
            return
        first, last = places[dense], places[dense + needed - 1]
        low = np.minimum(np.maximum(last - (n - 3), 0), first)
        marks = np.bincount(low, minlength=len(words) + 1) - np.bincount(first + 1, minlength=len(words) + 1)
        starts = np.flatnonzero(np.cumsum(marks)[: len(words)] > 0)
        for part in np.split(starts, range(20_000, len(starts), 20_000)):
            at = part[:, None] + np.arange(n)
            within = np.minimum(at, len(words) - 1)
            own = (at < len(words)) & (text_of[within] == text_of[part][:, None])
            windows = np.where(own, words[within], _NO_WORD)
            # Copies of a passage give the same windows over and over, which are embedded once.
            _, once, copy = np.unique(windows @ self.coins[:n, 0], return_index=True, return_inverse=True)
            keys, pairs = self.keys(windows[once]), []
            for walk, (sorted_keys, order) in enumerate(self.buckets[n]):
                begin = np.searchsorted(sorted_keys, keys[:, walk], side="left")
                count = np.searchsorted(sorted_keys, keys[:, walk], side="right") - begin
                window = np.repeat(np.arange(len(once)), count)
                nth = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
                pairs.append(window * len(order) + order[begin[window] + nth])
            window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.sizes[n][1]))
            # Each candidate holds for all places of its window.
            order = np.argsort(copy, kind="stable")
            copies = np.bincount(copy, minlength=len(once))
            begin, count = (np.cumsum(copies) - copies)[window], copies[window]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            yield np.repeat(item, count), part[order[np.repeat(begin, count) + nth]]


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    similarity: float = 0.8,
    min_words: int = 8,
    recall: float = 0.99,
    items_per_block: int = 20_000,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Which documents hold which benchmark passages (``items``: ``item_id``, ``text``).

    A passage of n words is held where a stretch of the text, shorter or longer ones
    included, turns into it by at most ``(1 - similarity) * n`` word edits; ``recall`` is the
    wanted share of such stretches to be found at the most edits. Returns
    ``doc_id``, ``item_id``, ``first_word``, ``words`` and ``edits`` of the closest
    stretch, one row for each input row and passage that match. Passages of fewer than
    ``min_words`` words are held only as they are; null ones and single words match
    nothing: texts hold them by chance. In scripts written without spaces each character
    counts as a word. Passages are sent to the executors in blocks of about
    ``items_per_block``; each block reads the documents once.
    """
    passages = items.select("item_id", "text").filter("text IS NOT NULL AND item_id IS NOT NULL").distinct()
    blocks = -(-passages.count() // items_per_block) or 1
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = []
    for block in range(blocks):
        rows = passages.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = PassageIndex(sorted((r["item_id"], r["text"]) for r in rows), similarity, min_words, recall)
        found.append(_matches(texts, index))
    return reduce(DataFrame.union, found)


def _matches(texts: DataFrame, index: PassageIndex) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(index)  # one block of passages

    @F.pandas_udf("array<struct<item_id: bigint, first_word: int, words: int, edits: int>>")
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at_work(shared.value)
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for text, item, start, words, edits in shared.value.find(batch.tolist()):
                found[text].append({"item_id": item, "first_word": start, "words": words, "edits": edits})
            yield pd.Series(found, dtype=object)

    return texts.select("doc_id", F.inline(matches("text")))
