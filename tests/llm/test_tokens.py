import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from post_analytics.llm.byte_pairs import encode_documents, load_codec
from post_analytics.llm.token_files import load_encoder, pack, read_token_files, unpack, write_token_files

PARTS = ["a", "the", " ", "  ", "\n", "\t", " ", "　", "'s", "É", "é", "12", "!", "<|endoftext|>", "😀", "漢字",
         "\x1c", "\x00", "İ", "Σ", "ß", "٣", "x" * 70]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def _texts(count):
    chance = random.Random(3)
    return ["", *("".join(chance.choices(PARTS, k=chance.randint(1, 12))) for _ in range(count))]


def test_byte_pairs_equal_the_library(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library, codec = Tokenizer.from_file(path), load_codec(path)
    for text in _texts(5_000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), dtype="<u4").tolist() == ids
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_letters_of_all_scripts_are_cut_as_in_the_library(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library, codec, chance = Tokenizer.from_file(path), load_codec(path), random.Random(5)
    late = [0x558, 0x58B, 0x88F, 0xC5C, 0x208F, 0xA7CE, 0x3FC3F]
    every = [c for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    for code in late + list(range(0x80, 0x530)) + list(range(0x2000, 0x2090)) + chance.sample(every, 5_000):
        text = f"a{chr(code)}'s 1{chr(code)}2 {chr(code)} b"
        assert np.frombuffer(codec.encode(text), dtype="<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_very_long_words_encode_and_decode(folder):
    codec = load_codec(os.path.join(folder, "byte_bpe_50k.json"))
    text = "abcdefgh" * 20_000
    assert codec.decode(codec.encode(text)) == text


def test_documents_round_trip_with_clashing_columns(spark, folder):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "x"), (2, "", "x")], "doc_id int, text string, token_ids string")
    got = encode_documents(docs, os.path.join(folder, "byte_bpe_50k.json")).collect()
    assert sorted((r.doc_id, r.decoded, len(r.token_ids)) for r in got) == [(1, "a b", 8), (2, "", 0), (2, "", 0)]


def test_words_equal_the_library(folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), load_encoder(path)
    for text in _texts(5_000):
        ids = np.frombuffer(encoder.encode(text.encode()), dtype="<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids


def test_variable_length_code_round_trip():
    for values in ([], [0], [255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1], list(range(1001))):
        values = np.array(values, dtype="<u4")
        assert unpack(*pack(values), len(values)).tolist() == values.tolist()


def test_token_files_hold_all_documents_in_order(spark, scratch, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), [*_texts(200), None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string").orderBy(F.rand(1))
    write_token_files(docs, f"{scratch}/files", path, end_id=1)
    start = 0
    for row in read_token_files(spark, f"{scratch}/files").orderBy("doc_id").collect():
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.token_ids, dtype="<u4").tolist() == ids
        start += len(ids)
    empty = docs.limit(0)
    write_token_files(empty, f"{scratch}/none", path, end_id=1)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
