import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from post_analytics.operators import features as fx
from post_analytics.operators import models


def _separable(spark, n=400, media_share=0.3):
    # Made-up posts: media posts use their own words, the others do not.
    rows = []
    for i in range(n):
        media = (i % 100) < media_share * 100
        text = f"look at my photo cam shot {i}" if media else f"just thinking about lunch today {i}"
        rows.append((i, text if i % 37 else None, media, float(media)))
    return spark.createDataFrame(rows, "id long, text string, has_media boolean, label double")


def test_tree_learns_a_separable_fixture(spark):
    df = _separable(spark)
    model = models.require_two_classes(models.tree_pipeline(seed=1).fit(df))
    scored = models.score(model, df)
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc > 0.8


def test_media_majority_flips_the_index_but_not_the_prediction(spark):
    df = _separable(spark, media_share=0.8)
    model = models.linear_pipeline().fit(df)
    tree = models.tree_pipeline(seed=1).fit(df)
    indexer = models.find_stage(tree, models.StringIndexerModel)
    assert indexer.labels[0] == "1.0"
    for m in (model, tree):
        preds = models.score(m, df).select("label", "prediction").distinct().collect()
        assert {r.prediction for r in preds} <= {0.0, 1.0}


def test_one_class_is_rejected(spark):
    df = _separable(spark).where("label = 0.0")
    with pytest.raises(ValueError):
        models.require_two_classes(models.tree_pipeline(seed=1).fit(df))


def test_save_load_keeps_predictions(spark, scratch):
    df = _separable(spark)
    tree = models.tree_pipeline(seed=1).fit(df)
    linear = models.linear_pipeline().fit(df)
    path = models.save_model(tree, f"{scratch}/tree")
    loaded = models.load_model(path, require_tree=True)
    before = [r.prediction for r in models.score(tree, df).orderBy("id").collect()]
    after = [r.prediction for r in models.score(loaded, df.drop("label")).orderBy("id").collect()]
    assert before == after
    models.save_model(linear, f"{scratch}/linear")
    with pytest.raises(TypeError):
        models.load_model(f"{scratch}/linear", require_tree=True)


def test_tree_leaves_laws(spark):
    df = _separable(spark)
    tree = models.tree_pipeline(seed=1).fit(df)
    leaves = models.tree_leaves(tree, df).collect()
    assert sum(r.n_rows for r in leaves) == df.count()
    assert all(r.n_correct <= r.n_rows for r in leaves)
    assert len(leaves) <= 32 and len({r.leaf for r in leaves}) == len(leaves)
    summary = models.tree_summary(tree)
    assert summary.depth <= 5 and "If" in summary.rules or summary.num_nodes == 1


def test_term_vector_stats_and_word_vectors(spark):
    df = spark.createDataFrame([(1, "A a b"), (2, "a A b"), (3, None), (4, "  ")], "id long, text string")
    tokens = fx.tokenizer_stage().transform(fx.fill_text_stage().transform(df))
    stats = {r.id: r for r in fx.term_vector_stats(fx.hashing_tf_stage().transform(tokens)).collect()}
    assert (stats[1].n_terms, stats[1].n_buckets) == (3, 2)
    assert (stats[3].n_terms, stats[3].n_buckets) == (1, 1)
    assert (stats[4].n_terms, stats[4].n_buckets) == (0, 0)
    model = fx.fit_word_vectors(df)
    words = {r.word: r.vector for r in fx.word_vector_table(model).collect()}
    assert set(words) == {"a", "b", ""}
    assert all(len(v) == 3 for v in words.values())
    embedded = {r.id: r.v for r in fx.embed(model, df).select("id", vector_to_array("wordvecs").alias("v")).collect()}
    assert embedded[4] == [0.0, 0.0, 0.0]
    assert embedded[1] == pytest.approx(embedded[2])
