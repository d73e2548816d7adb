"""Word vectors for vocabularies of any size, as Spark ML stages.

Skip-gram with negative sampling. Posts are dealt out to shards by a hash of
their tokens, each shard trains the words that it holds, and a word's vector is
its mean over the shards, weighted by its uses. The first shard goes ahead, and
the others start from its common words; any other word starts from a vector
drawn from the word itself. The vectors are a stored table, one row
for each word however rare, and posts are embedded by joining it, so that no
machine ever holds the vocabulary.

Vectors are multiples of ``1 / GRID``. Their sums are exact in any order, so the
same posts and seed give the same vectors however the rows are stored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from post_analytics.session import scratch_path

GRID = 1 << 20
SHARD_TOKENS = 500_000
NOISE_WORDS = 5
COMMON_USES = 5
MOST_PULLS = 64
_BATCH = 256
_TRAINED = "word string, n bigint, vector array<double>, context array<double>"


def _starting_vectors(words: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A vector for each word with entries within 0.5 / size of zero; shape (size, words)."""
    keys = (pd.util.hash_array(np.array([f"{seed} {i} {w}" for w in words], dtype=object)) for i in range(size))
    return np.stack([(k >> np.uint64(11)) / 2.0**53 - 0.5 for k in keys]) / size


def _held(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each id, the share of its pulls that counts. ``counts`` has a zero for every word, before and after."""
    np.add.at(counts, ids, 1.0)
    share = 1.0 / np.maximum(counts[ids] / MOST_PULLS, 1.0)
    counts[ids] = 0.0
    return share


def train_shard(
    posts: list[np.ndarray], size: int, window: int, step: float, seed: int, start: pd.DataFrame | None = None
) -> pd.DataFrame:
    """One pass of skip-gram over token lists: each ``word``, its uses ``n``, its ``vector`` and its ``context`` vector.

    Words of ``start``, an earlier result, go on from there.
    """
    ids, words = pd.factorize(np.concatenate(posts).astype(object))
    post = np.repeat(np.arange(len(posts)), [len(p) for p in posts])
    chance = np.random.default_rng(seed)
    reach = chance.integers(1, window + 1, len(ids))
    offsets = np.array([d for d in range(-window, window + 1) if d])
    inner, outer = _starting_vectors(words, size, seed), np.zeros((size, len(words)))
    if start is not None and len(start):
        known = pd.Index(start["word"]).get_indexer(words)
        inner[:, known >= 0] = np.stack(start["vector"])[known[known >= 0]].T
        outer[:, known >= 0] = np.stack(start["context"])[known[known >= 0]].T
    wanted = np.zeros((1 + NOISE_WORDS, 1))
    wanted[0] = 1.0
    counts = np.zeros(len(words))
    for first in range(0, len(ids), _BATCH):
        at = np.arange(first, min(first + _BATCH, len(ids)))[:, None]
        near = np.clip(at + offsets, 0, len(ids) - 1)
        used = (near == at + offsets) & (post[near] == post[at]) & (np.abs(offsets) <= reach[at])
        word = ids[np.broadcast_to(at, near.shape)[used]]
        noise = ids[chance.integers(0, len(ids), (len(word), NOISE_WORDS))]
        others = np.vstack([ids[near[used]], noise.T])
        v, u = [row[word] for row in inner], [row[others] for row in outer]
        expected = 1.0 / (1.0 + np.exp(-np.clip(sum(a * b for a, b in zip(v, u)), -30, 30)))
        pull = step * max(1 - first / len(ids), 1e-4) * (wanted - expected)
        # All pairs of a batch pull at once, so the pulls on a very common word are held to those of a few pairs.
        pulled = others.T.ravel()
        word_share, pulled_share = _held(word, counts), _held(pulled, counts)
        for d in range(size):
            np.add.at(inner[d], word, (pull * u[d]).sum(axis=0) * word_share)
            np.add.at(outer[d], pulled, (pull * v[d]).T.ravel() * pulled_share)
    uses = np.bincount(ids, minlength=len(words))
    return pd.DataFrame({"word": words, "n": uses, "vector": list(inner.T), "context": list(outer.T)})


def _list_key(tokens: str) -> Column:
    """A short key of a token list. Tokens hold no white space, so joined lists differ if their sizes or tokens do."""
    return F.unhex(F.md5(F.concat_ws(" ", F.size(tokens).cast("string"), F.col(tokens)).cast("binary")))


def one_task_each(dealt: DataFrame, shards: int) -> DataFrame:
    """The same rows with each shard in a task of its own: it holds little data but makes much work.

    A hash would put several shards into some tasks and none into others. Shards are of like size, so
    with two ranges for each, some range ends in every shard.
    """
    return dealt.repartitionByRange(2 * shards, "shard")


class WordVectorModel(Model, MLWritable, MLReadable):
    """Learned word vectors; adds to each row the mean of its tokens' vectors, where unknown tokens count as zero."""

    def __init__(self, table: str = "", size: int = 3, tokens: str = "words", out: str = "wordvecs"):
        super().__init__()
        self.table, self.size, self.tokens, self.out = table, size, tokens, out

    def vectors(self) -> DataFrame:
        """One row for each word: ``word, vector`` (array of doubles)."""
        return SparkSession.active().read.schema("word string, vector array<double>").parquet(self.table)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keyed = dataset.withColumn("__list", _list_key(self.tokens))
        lists = keyed.select("__list", self.tokens).dropDuplicates(["__list"])
        words = lists.select("__list", F.size(self.tokens).alias("n"), F.explode(self.tokens).alias("word"))
        sums = [F.sum(F.col("vector")[i]) for i in range(self.size)]
        means = words.join(self.vectors(), "word").groupBy("__list").agg(F.array(*(s / F.first("n") for s in sums)).alias("__mean"))
        if not dataset.isStreaming:
            means = means.checkpoint()  # a fit and its reports read the rows many times
        mean = F.coalesce("__mean", F.array(*[F.lit(0.0)] * self.size))
        return keyed.join(means, "__list", "left").withColumn(self.out, array_to_vector(mean)).drop("__list", "__mean")

    def write(self) -> _Writer:
        return _Writer(self)

    @classmethod
    def read(cls) -> _Reader:
        return _Reader(cls)


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        model = self.instance
        settings = {"size": model.size, "tokens": model.tokens, "out": model.out}
        DefaultParamsWriter.saveMetadata(model, path, self.sparkSession, extraMetadata={"settings": settings})
        model.vectors().write.parquet(f"{path}/vectors")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> WordVectorModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = WordVectorModel(f"{path}/vectors", **metadata["settings"])
        model._resetUid(metadata["uid"])
        return model


class WordVectors(Estimator):
    """Learns a vector for every word of a column of token lists that is used ``min_count`` times or more."""

    def __init__(
        self,
        vector_size: int = 3,
        min_count: int = 0,
        window_size: int = 5,
        step_size: float = 0.025,
        seed: int = 1,
        tokens: str = "words",
        out: str = "wordvecs",
    ):
        super().__init__()
        self.vector_size, self.min_count, self.window_size = vector_size, min_count, window_size
        self.step_size, self.seed, self.tokens, self.out = step_size, seed, tokens, out

    def _fit(self, dataset: DataFrame) -> WordVectorModel:
        size, window, step, seed = self.vector_size, self.window_size, self.step_size, self.seed
        posts = dataset.select(F.col(self.tokens).alias("post")).where(F.size("post") > 0)
        posts = posts.groupBy("post").count().checkpoint()  # splitting texts takes long, so it is done once
        uses = posts.agg(F.sum(F.size("post") * F.col("count"))).first()[0] or 0
        shards = -(-uses // SHARD_TOKENS) or 1
        # Copies of a post are numbered, so that many of them are dealt out like different posts.
        copies = posts.select("post", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
        place = F.xxhash64(F.lit(seed), "copy", "post")
        dealt = copies.select("post", place.alias("place"), F.pmod(place, F.lit(shards)).alias("shard"))

        def trained(posts: DataFrame, start: pd.DataFrame | None) -> DataFrame:
            def train(shard: pd.DataFrame) -> pd.DataFrame:
                ordered = shard.sort_values("place", kind="stable")["post"]
                return train_shard(list(ordered), size, window, step, seed, start)

            return posts.groupBy("shard").applyInPandas(train, _TRAINED)

        # Shards that start on their own turn their vectors differently, and means of those say little.
        parts = trained(dealt.where("shard = 0"), None).checkpoint()
        if shards > 1:
            start = parts.where(F.col("n") >= COMMON_USES).orderBy("word").toPandas()
            others = one_task_each(dealt.where("shard > 0"), shards)
            parts = parts.unionByName(trained(others, start))
        sums = [F.sum(F.rint(F.col("vector")[i] * F.col("n") * GRID).cast("bigint")) for i in range(size)]
        vector = F.array(*(F.rint(s / F.sum("n")) / GRID for s in sums))
        learned = parts.groupBy("word").agg(vector.alias("vector"), F.sum("n").alias("n"))
        table = scratch_path(dataset.sparkSession, "word-vectors")
        learned.where(F.col("n") >= self.min_count).select("word", "vector").write.parquet(table)
        return WordVectorModel(table, size, self.tokens, self.out)
