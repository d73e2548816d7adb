"""The corpus jobs on small tables, against plain versions. All texts are made up for the tests."""

import hashlib
import os
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from post_analytics.llm import jobs

ODD = [None, "", "   ", "it's 12 – naïve\n\n  漢字 ½", "tail " * 3_000, "same", "same", "mail a.b@c.de or 10.1.2.3"]


@pytest.fixture()
def folder(spark, scratch):
    docs = [(i, t, "en", "web", "clash", "clash") for i, t in enumerate(ODD)]
    schema = "doc_id bigint, text string, lang string, source string, score string, spans string"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def _encoder(name):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder.no_truncation()
    encoder.no_padding()
    return encoder


def test_token_files_hold_the_tokens(spark, folder):
    encoder, start = _encoder("word_bpe_49k.json"), 0
    got = {r.doc_id: r for r in jobs.tokenised_documents(spark, folder).collect()}
    for i, text in enumerate(ODD):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(packed))
        start += len(ids)


def test_byte_pair_digests(spark, folder):
    encoder = _encoder("byte_bpe_50k.json")
    got = {r.doc_id: r for r in jobs.byte_pair_round_trip(spark, folder).collect()}
    for i, text in enumerate(ODD):
        ids = encoder.encode(text or "", add_special_tokens=False).ids
        decoded = encoder.decode(ids, skip_special_tokens=False)
        assert got[i].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert (got[i].n_tokens, got[i].decoded_sha256) == (len(ids), hashlib.sha256(decoded.encode()).hexdigest())


def test_personal_data_digest(spark, folder):
    row = next(r for r in jobs.document_personal_data(spark, folder).collect() if r.doc_id == 7)
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 0, 0)
    assert row.base_sha256 == hashlib.sha256(b"email:5:13,ip:17:25").hexdigest() and row.spans == "email:5:13,ip:17:25"


def test_credentials_without_examples_and_empty_tables(spark, folder, scratch):
    assert {r.is_credential for r in jobs.credential_findings(spark, folder).collect()} <= {False}
    for name, schema in {
        "documents": "doc_id bigint, text string, lang string, source string",
        "benchmark": "item_id bigint, text string",
        "conversations": "conv_id bigint, turn int, role string, text string",
        "embeddings": "vec_id bigint, embedding array<float>",
    }.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/empty/{name}.parquet")
    for job in (
        jobs.credential_findings,
        jobs.document_languages,
        jobs.byte_pair_round_trip,
        jobs.document_personal_data,
        jobs.dialogue_perspectives,
        jobs.tokenised_documents,
        jobs.contaminated_documents,
        jobs.repeated_passages,
        jobs.ranked_documents,
        jobs.whitened_vectors,
    ):
        assert job(spark, f"{scratch}/empty").count() == 0, job


def test_documents_without_letters_have_no_language(spark, scratch):
    rows = [(i, t, "en", "web") for i, t in enumerate(["½ ² ③ Ⅷ 12", "word words", "more of them", "ª"] * 3)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r.lang_pred for r in jobs.document_languages(spark, scratch).collect()}
    assert found == {i: "und" if i % 4 == 0 else "en" for i in found}
