"""Stages of the corpus pipeline on documents whose ids repeat or are missing. All texts are made up for the tests."""

import random

import corpus_pipeline


def _texts(count):
    chance = random.Random(5)
    return [" ".join(f"w{chance.randrange(5_000)}" for _ in range(60)) for _ in range(count)]


def test_each_row_is_kept_or_dropped_by_its_own_text(spark, data_root):
    a, b, c, d = _texts(4)
    rows = [(1, a), (1, b), (2, a), (3, c), (3, c), (None, d), (None, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for stage, first in ((corpus_pipeline.drop_exact_duplicates, 2), (corpus_pipeline.drop_near_duplicates, 1)):
        kept = [tuple(r) for r in stage(spark, docs, data_root).collect()]
        assert sorted(kept, key=str) == sorted([(first, a), (1, b), (3, c), (None, d)], key=str)


def test_only_the_rows_with_a_passage_are_dropped(spark, scratch):
    held, clean = _texts(2)
    spark.createDataFrame([(1, held)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, held), (1, clean), (None, held), (None, clean)], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, clean), (None, clean)]


def test_languages_keep_columns_with_clashing_names(spark, data_root):
    rows = [(i, t, "en", 0.5, "x") for i, t in enumerate(_texts(6))] + [(9, "12 ½", "en", 0.5, "x"), (10, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double, lang_pred string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, data_root)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows[:6]
