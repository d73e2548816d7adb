import pytest

from post_analytics.operators.features import tokenize
from post_analytics.operators.words import words


# (text, words split at single spaces, classifier tokens)
CASES = [
    ("A  b ", ["A", "", "b", ""], ["a", "", "b"]),
    (" a", ["", "a"], ["", "a"]),
    ("a\tb\nc", ["a\tb\nc"], ["a", "b", "c"]),
    ("", [""], [""]),
    ("  ", ["", "", ""], []),
    ("a\u00a0b", ["a\u00a0b"], ["a\u00a0b"]),
    ("x\u3000y Z", ["x\u3000y", "Z"], ["x\u3000y", "z"]),
    (None, [], [""]),
]


@pytest.mark.parametrize("text,split,tokens", CASES)
def test_word_split_and_tokens(spark, text, split, tokens):
    df = spark.createDataFrame([(1, text)], "id long, text string")
    assert [r.word for r in words(df).collect()] == split
    assert tokenize(df).first().tokens == tokens


def test_nfc_and_nfd_stay_different_words(spark):
    # The same word composed (NFC) and decomposed (NFD).
    from post_analytics.operators.words import word_counts

    df = spark.createDataFrame([(1, "caf\u00e9 cafe\u0301 caf\u00e9")], "id long, text string")
    counts = {r.word: r.c for r in word_counts(df).collect()}
    assert counts == {"caf\u00e9": 2, "cafe\u0301": 1}
