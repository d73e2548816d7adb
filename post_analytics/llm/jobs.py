"""The corpus operators as jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from post_analytics.llm import contamination, credentials, language, lexical_search, near_dedup, perspectives, personal_data
from post_analytics.llm import token_files, whitening
from post_analytics.llm.byte_pairs import encode_documents
from post_analytics.llm.exact_dedup import exact_duplicates
from post_analytics.llm.repeated_passages import remove_repeats
from post_analytics.llm.url_policy import Rule, judge_pages
from post_analytics.session import scratch_path
from post_analytics.sources.tables import read_table

# The house policy for web pages.
PAGE_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Ends a document in the token files.
END_ID = 1


def vocabulary_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of identical texts and whether it stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint (3-word shingles) and its component at 3 bits or fewer."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold, with a checksum of each document's ids."""
    path = scratch_path(spark, "token-files")
    vocabulary = vocabulary_file("word_bpe_49k.json")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary, END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credential-like value in the documents with the forest's verdict.

    The forest learns from the findings that their own format labels.
    """
    docs = read_table(spark, data_dir, "documents")
    findings = credentials.find_candidates(docs).checkpoint()
    dictionary = credentials.frequent_words(docs)
    model = credentials.train_forest(credentials.label_by_format(findings), dictionary)
    return credentials.judge(findings, model, dictionary)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page judged by the house policy, with blocks spread over redirects and canonical links."""
    return judge_pages(read_table(spark, data_dir, "pages"), PAGE_RULES)


def _held_out(doc_id: str = "doc_id"):
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fit_on_labelled_documents(docs: DataFrame, per_language: int = 300) -> language.LanguageModel:
    """Language model from the labelled documents that are not held out, about ``per_language`` of each language."""
    return language.fit_language_model(language.sample_passages(docs.filter(~_held_out()), per_language))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; a third of them, by a hash of the id, is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    judged = language.detect_languages(docs.select("doc_id", "text"), fit_on_labelled_documents(docs))
    return judged.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and of the decoded text."""
    return byte_pair_digests(read_table(spark, data_dir, "documents"))


def byte_pair_digests(docs: DataFrame) -> DataFrame:
    """Digests of each document's byte-pair ids and of the text that they decode to."""
    coded = encode_documents(docs.select("doc_id", "text"), vocabulary_file("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of what the patterns accept, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    field = personal_data.fit_mention_field(personal_data.sample_texts(docs, 20_000))
    tagged = personal_data.tag_personal_data(docs, field)
    accepted = F.filter("spans", lambda s: s["by_pattern"])

    def listed(spans):
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(parts, ",")

    def number_of(kind: str):
        return F.size(F.filter(accepted, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [number_of(kind) for kind in personal_data.KINDS]
    return tagged.select(
        "doc_id", *counts, F.sha2(listed(accepted), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered for each of its participants."""
    return perspectives.render_perspectives(read_table(spark, data_dir, "conversations"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and where it begins."""
    return contamination.find_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 100 bytes or more that stand earlier in the corpus, as counts and a digest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), length=100)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on up to 16 whitened components; a deviation beyond 64 bits is null."""
    found = whitening.whitened_embeddings(read_table(spark, data_dir, "embeddings"), components=16)
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=20)
