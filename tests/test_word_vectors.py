import numpy as np
from pyspark.sql import functions as F

from post_analytics.operators import features, word_vectors
from post_analytics.operators.word_vectors import WordVectors, train_shard


def _words(n):
    # Made-up posts: common words, one that no other post has, and many copies of one post.
    return [(f"w{i % 7} w{i % 11} only{i}" if i % 3 else "the same again",) for i in range(n)]


def test_every_word_gets_a_vector_whatever_the_number_of_shards(spark, monkeypatch):
    posts = spark.createDataFrame(_words(600), "text string")
    monkeypatch.setattr(word_vectors, "SHARD_TOKENS", 200)
    found = [
        {r.word: tuple(r.vector) for r in features.word_vector_table(features.fit_word_vectors(df)).collect()}
        for df in (posts.coalesce(1), posts.orderBy(F.desc("text")).repartition(5))
    ]
    assert found[0] == found[1]
    assert set(found[0]) == {word for (text,) in _words(600) for word in text.split()}
    assert np.isfinite(list(found[0].values())).all()


def test_no_task_trains_two_shards(spark):
    place = F.xxhash64("id")
    dealt = spark.range(20_000).select(F.pmod(place, F.lit(40)).alias("shard"), place.alias("place"))
    tasks = word_vectors.one_task_each(dealt, 40).groupBy(F.spark_partition_id()).agg(F.count_distinct("shard").alias("n"))
    assert [r.n for r in tasks.collect()] == [1] * 40


def test_vectors_stay_small_however_common_a_word_is():
    posts = [np.array(["a", "a", "b", "a", f"c{i % 3}"], dtype=object) for i in range(40_000)]
    trained = train_shard(posts, size=3, window=5, step=0.025, seed=1)
    assert trained["n"].sum() == 200_000 and np.abs(np.stack(trained["vector"])).max() < 100


def test_rare_words_can_be_left_out(spark):
    tokens = spark.createDataFrame([(["a", "b"],), (["a"],), ([],)], "words array<string>")
    model = WordVectors(min_count=2).fit(tokens)
    assert [r.word for r in model.vectors().collect()] == ["a"]
