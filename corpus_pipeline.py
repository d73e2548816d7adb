"""Training corpus pipeline: documents in, digests of their tokens out.

``STAGES`` lists the stages in order. Each takes the documents that the stage
before it kept and returns those that it keeps, with all their columns; the last
one returns the tokenised result. :func:`run` stores the result of every stage,
so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from post_analytics.llm import jobs, language
from post_analytics.llm.contamination import find_passages
from post_analytics.llm.exact_dedup import exact_duplicates
from post_analytics.llm.near_dedup import near_duplicates
from post_analytics.session import scratch_path
from post_analytics.sources.tables import read_table

# Column with each row's own number while a stage decides.
ROW = "__row"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in no language: missing, or without a letter."""
    model = jobs.fit_on_labelled_documents(docs)
    if not model.languages:  # nothing is labelled, so only the letters can tell
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")  # so that no column of theirs is replaced
    judged = language.detect_languages(rows, model)
    return judged.filter(F.col("lang_pred") != language.UNDETERMINED).select("row.*")


def _with_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """A stored copy of the documents with a number of its own for each row, as ids can repeat or be missing."""
    path = scratch_path(spark, "keyed")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _without(keyed: DataFrame, dropped: DataFrame, docs: DataFrame) -> DataFrame:
    return keyed.join(dropped, ROW, "left_anti").select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of identical texts, one with the largest id."""
    keyed = _with_keys(spark, docs)
    ranked = keyed.select(F.struct("doc_id", ROW).alias("rank"), "text")
    dropped = exact_duplicates(ranked, id_column="rank").filter("NOT kept").select(f"doc_id.{ROW}")
    return _without(keyed, dropped, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each component of near duplicates, one with the smallest id."""
    keyed = _with_keys(spark, docs)
    ranked = keyed.select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW).alias("rank"), "text")
    found = near_duplicates(ranked, id_column="rank")
    dropped = found.filter(f"doc_id.{ROW} <> component_id.{ROW}").select(f"doc_id.{ROW}")
    return _without(keyed, dropped, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the rows that hold a benchmark passage."""
    keyed = _with_keys(spark, docs)
    found = find_passages(keyed, read_table(spark, data_dir, "benchmark"), id_column=ROW)
    return _without(keyed, found.select(F.col("doc_id").alias(ROW)).distinct(), docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left and check it by decoding."""
    return jobs.byte_pair_digests(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
