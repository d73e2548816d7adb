"""Ranked search of all documents for a set of query texts, with exact skipping of blocks.

Every batch of documents becomes a small index of its own. A term's posting list
is clustered by the similarity of its documents, and each block keeps a summary:
the largest impact of every term in any of its documents. A query's score on the
summary bounds its score on all documents of the block, so a block is skipped
exactly when that bound is below the k-th best score so far. Batches are
searched where they lie and only their best documents are moved.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

# Documents of a block, and impacts of an index held in memory at a time.
_BLOCK = 64
_CELLS = 12_000_000
# Queries searched in one pass over the corpus, and the terms that they may have together.
_QUERIES = 2_000
_TERMS = 50_000
# Stands for a missing document id and comes before all others.
_NO_ID = -(1 << 63)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z lower-cased, as UTF-8."""
    return (text or "").encode().translate(_FOLDED).split()


@dataclass(frozen=True)
class Query:
    """A query's terms, by falling weight, and the weight of each with repeats."""

    terms: np.ndarray
    weights: np.ndarray


@dataclass
class Best:
    """The best documents of a query so far."""

    scores: np.ndarray
    docs: np.ndarray

    def add(self, scores: np.ndarray, docs: np.ndarray, k: int) -> None:
        scores, docs = np.concatenate((self.scores, scores)), np.concatenate((self.docs, docs))
        order = np.lexsort((docs, -scores))[:k]
        self.scores, self.docs = scores[order], docs[order]


class Shard:
    """Index of a batch of documents: impacts by document and term, and blocked posting lists, made when first asked for."""

    def __init__(self, impacts: np.ndarray, docs: np.ndarray) -> None:
        self.impacts, self.docs = impacts, docs
        self.largest = impacts.max(axis=0).astype(np.int64)
        directions = np.random.default_rng(1).normal(size=(impacts.shape[1], 16)).astype(np.float32)
        places = impacts @ directions
        self.places = places / np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The term's documents with similar ones together, where each block begins, and the blocks' summaries."""
        if term not in self.lists:
            rows = np.flatnonzero(self.impacts[:, term])
            centres = rows[:: _BLOCK]
            nearest = np.argmax(self.places[rows] @ self.places[centres].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            rows, nearest = rows[order], nearest[order]
            starts = np.flatnonzero(np.concatenate(([True], nearest[1:] != nearest[:-1])))
            self.lists[term] = rows, starts, np.maximum.reduceat(self.impacts[rows], starts, axis=0)
        return self.lists[term]

    def search(self, query: Query, best: Best, k: int) -> None:
        """Add the documents that belong to the query's ``k`` best."""
        seen = np.zeros(len(self.docs), dtype=bool)
        reach = self.largest[query.terms] * query.weights
        ahead = np.cumsum(reach[::-1])[::-1]  # the most that documents with this and later terms only can score
        for i, term in enumerate(query.terms.tolist()):
            least = int(best.scores[-1]) if len(best.scores) == k else 1
            if ahead[i] < least:
                break
            if not reach[i]:
                continue
            rows, starts, summaries = self.blocks(term)
            passed = summaries[:, query.terms].astype(np.int64) @ query.weights >= least
            rows = rows[np.repeat(passed, np.diff(np.append(starts, len(rows))))]
            rows = rows[~seen[rows]]
            seen[rows] = True
            scores = self.impacts[np.ix_(rows, query.terms)].astype(np.int64) @ query.weights
            good = scores >= least
            best.add(scores[good], self.docs[rows[good]], k)


def _statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that hold each term of the vocabulary."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for rows in batches:
            for text in rows["text"]:
                if terms := terms_of(text):
                    found[-1] += 1
                    found[-2] += len(terms)
                    found.update(vocabulary[t] for t in vocabulary.keys() & set(terms))
        yield pd.DataFrame({"term": list(found.keys()), "n": list(found.values())}, dtype="int64")

    totals = docs.select("text").mapInPandas(counts, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r.term: r.n for r in totals.collect()}
    return found.get(-1, 0), found.get(-2, 0), np.array([found.get(i, 0) for i in range(len(vocabulary))], dtype=np.int64)


def impacts_of(texts: list[str | None], vocabulary: dict[bytes, int], documents: int, occurrences: int) -> np.ndarray:
    """Saturated frequency of each vocabulary term in each text, up to a million, less in texts longer than the average."""
    counts = np.zeros((len(texts), len(vocabulary)), dtype=np.float32)
    lengths = np.ones(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        terms = terms_of(text)
        if known := [vocabulary[t] for t in terms if t in vocabulary]:
            counts[i] = np.bincount(known, minlength=len(vocabulary))
            lengths[i] = 75 + 25 * len(terms) * documents // occurrences
    row, term = np.nonzero(counts)
    times = counts[row, term].astype(np.int64)
    counts[row, term] = 1_000_000_000 * times // (1000 * times + 12 * lengths[row])
    return counts


def _search(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """Best documents of each query, named by its place in ``texts``."""
    wanted = [Counter(terms_of(text)) for text in texts]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    documents, occurrences, holders = _statistics(docs, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holders], dtype=np.int64)
    queries = []
    for counted in wanted:
        terms = np.array([vocabulary[t] for t in counted], dtype=np.int64)
        total = weights[terms] * np.array(list(counted.values()), dtype=np.int64)
        order = np.argsort(-total, kind="stable")
        queries.append(Query(terms[order], total[order]))
    batch = max(1, _CELLS // max(1, len(vocabulary)))

    def best_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [Best(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        for rows in batches:
            for at in range(0, len(rows), batch):
                part = rows[at : at + batch]
                shard = Shard(impacts_of(part["text"].tolist(), vocabulary, documents, occurrences), part["doc"].to_numpy())
                for query, best in zip(queries, found):
                    shard.search(query, best, k)
        yield pd.DataFrame(
            {
                "query": np.repeat(np.arange(len(found)), [len(b.docs) for b in found]),
                "doc": np.concatenate([np.empty(0, np.int64), *(b.docs for b in found)]),
                "score": np.concatenate([np.empty(0, np.int64), *(b.scores for b in found)]),
            }
        )

    return docs.mapInPandas(best_of, "query int, doc bigint, score bigint")


def _blocks_of(items: DataFrame) -> Iterator[list]:
    """The queries in blocks that fit a task, read from the driver one block at a time."""
    block, terms = [], 0
    for row in items.toLocalIterator():
        size = len(set(terms_of(row.text)))
        if block and (len(block) == _QUERIES or terms + size > _TERMS):
            yield block
            block, terms = [], 0
        block.append(row)
        terms += size
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each text of ``items``.

    A term's weight falls with the number of documents that hold it, its impact
    saturates with its occurrences and shrinks in long documents; a score sums
    both over the query's terms, repeats included. Returns ``item_id``, ``rank``
    (from 1), ``doc_id`` and ``score``; only documents with a score above 0 are
    ranked, equal scores by ascending id, null ids first.

    ``docs`` has an integer ``doc_id`` and ``text``, ``items`` an ``item_id`` and ``text``; further
    columns are ignored. Null texts have no terms. Repeated document rows are
    documents of their own; equal item rows are one query, and items that share
    an id but not a text are ranked apart. Queries are searched in blocks, with two scans of
    the corpus for each. An empty table on either side gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc"), "text")
    kind = items.schema["item_id"].dataType.simpleString()
    spark = docs.sparkSession
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    for block in _blocks_of(items.select("item_id", "text").distinct()):
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"query int, item_id {kind}")
        ranked = _search(texts, [row.text for row in block], k).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        doc_id = F.when(F.col("doc") != _NO_ID, F.col("doc")).alias("doc_id")
        result = result.union(ranked.join(F.broadcast(names), "query").select("item_id", "rank", doc_id, "score"))
    return result
