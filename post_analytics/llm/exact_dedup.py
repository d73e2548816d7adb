"""Exact deduplication by content-defined chunk recipes.

A text is cut where its own content says so, after the end of a sentence, so
equal texts are cut alike. Every chunk gets an identifier, each identifier is
checked to stand for one chunk only, and a text becomes its recipe: the ordered
list of its chunks' identifiers. Texts are equal exactly when their recipes are,
so grouping moves 32 bytes per chunk instead of the documents themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A chunk has 1,024 to 16,384 characters and ends after a sentence or with the text.
CHUNK_PATTERN = r"(?s).{1024,16384}?(?:(?<=[.!?]\s)|\z)|.{1,16384}"


def chunks_of(text: Column) -> Column:
    """The chunks of a text in order; together they are the whole text. Null counts as empty: no chunks."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CHUNK_PATTERN), F.lit(0))


def _identifier(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def verify_identifiers(docs: DataFrame, text: str = "text") -> None:
    """Compare the distinct chunks themselves: two that share an identifier stop the job."""
    chunks = docs.select(F.explode(chunks_of(F.col(text))).alias("chunk")).distinct()
    shared = chunks.groupBy(_identifier(F.col("chunk")).alias("id")).count().filter("count > 1")
    if not shared.isEmpty():
        raise ValueError("different chunks share an identifier")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents with identical texts and keep the one with the largest id.

    Returns one row for each input row: ``doc_id``, ``keep_id`` (the id that
    stays), ``group_size``, ``kept`` and ``text_sha256``. A null text equals an
    empty one. Rows that repeat one id share its fate; a null id stays only in a
    group without other ids. Further columns of ``docs`` are ignored, and an
    empty table gives an empty result.
    """
    verify_identifiers(docs, text)
    recipes = docs.select(
        F.col(id_column).alias("doc_id"),
        F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256"),
        F.transform(chunks_of(F.col(text)), _identifier).alias("recipe"),
    ).checkpoint()
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.checkpoint()  # joined as a table of its own, so that a large group's rows can be split
    return recipes.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
