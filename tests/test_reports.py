"""What the training and exploration jobs keep and report beside the table they return."""

import logging

from post_analytics.operators import features, models
from post_analytics.plans import training, words


def test_linear_job_meets_its_floor_and_keeps_the_model(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    rows = training.train_media_linear(spark, folder, f"{scratch}/linear").cache()
    assert rows.where("label = prediction").count() / rows.count() >= 0.85
    again = models.score(models.load_model(f"{scratch}/linear"), rows.drop("prediction"))
    assert again.where("prediction = label").count() == rows.where("prediction = label").count()


def test_tree_job_stores_and_logs_its_report(spark, data_root, scratch, caplog):
    with caplog.at_level(logging.INFO, logger="post_analytics"):
        metrics = training.train_media_tree(spark, f"{data_root}/sf0.001", model_path=f"{scratch}/tree").first()
    assert "If (feature" in caplog.text or "Predict:" in caplog.text
    kept = {name: spark.read.parquet(f"{scratch}/tree-report/{name}").count() for name in ("correct", "incorrect")}
    assert (kept["correct"], kept["incorrect"]) == (metrics.n_correct, metrics.n_incorrect)
    assert spark.read.parquet(f"{scratch}/tree-report/class_balance").count() == 2


def test_exploration_logs_profile_and_balance(spark, data_root, caplog):
    with caplog.at_level(logging.INFO, logger="post_analytics"):
        words.explore_words(spark, f"{data_root}/sf0.001")
    assert "user_id" in caplog.text and "has_media" in caplog.text


def test_word_vectors_repeat_over_several_files(spark, scratch):
    rows = [(f"w{i % 7} w{i % 11} w{i % 5}",) for i in range(400)]
    spark.createDataFrame(rows, "text string").repartition(8).write.parquet(f"{scratch}/t")

    def vectors():
        model = features.fit_word_vectors(spark.read.parquet(f"{scratch}/t"), seed=1)
        return sorted((r.word, tuple(r.vector)) for r in features.word_vector_table(model).collect())

    assert vectors() == vectors()
