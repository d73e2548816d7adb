import math
import random
import re
from collections import Counter

import pytest

from post_analytics.llm import lexical_search
from post_analytics.llm.lexical_search import rank_documents, terms_of

DOCS = "doc_id bigint, text string, score string, rank string"
PATTERN = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _plain_terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in PATTERN.findall(text or "")]


def _plain(docs, items, k):
    terms = [(i, _plain_terms(t)) for i, t in docs]
    documents, total = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    holding = Counter(term for _, t in terms for term in set(t))
    result = set()
    for item, text in items:
        scored = []
        for doc, own in terms:
            score = 0
            for term in _plain_terms(text):
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                times = own.count(term)
                if times:
                    length = 100 - 25 + 25 * len(own) * documents // total
                    score += weight * (1_000_000_000 * times // (1000 * times + 12 * length))
            if score > 0:
                scored.append((-score, doc))
        result |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return result


def test_terms_match_their_definition():
    text = "".join(map(chr, range(0x250))) + " aB9_c-D.É漢字 ½ x y z \U0001f600 " + "Z" * 10_000
    assert [t.decode() for t in terms_of(text)] == _plain_terms(text)
    assert terms_of(None) == terms_of(" -_-\n") == []


@pytest.mark.parametrize("k", [1, 7])
def test_ranks_match_scores_of_all_documents(spark, k):
    chance = random.Random(6)
    words = [f"w{i}" for i in range(120)] + ["É", "漢字"]
    odds = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return " ".join(chance.choices(words, odds, k=n))

    docs = [(i, text(chance.randint(0, 60))) for i in range(500)]
    docs += [(i, docs[i % 9][1]) for i in range(500, 560)] + [(560, None), (561, "..."), (562, text(4_000).upper())]
    items = [(i, text(chance.randint(1, 25))) for i in range(12)] + [(20, None), (21, "nowhere"), (22, "w1 W1 w1"), (22, "w1 W1 w1")]
    table = spark.createDataFrame([(*d, "clash", "clash") for d in docs], DOCS).repartition(3)
    found = rank_documents(table, spark.createDataFrame(items, "item_id int, text string"), k)
    assert {tuple(r) for r in found.collect()} == _plain(docs, items, k) and found.count() == len(_plain(docs, items, k))


def test_blocks_of_queries_give_the_same_ranks(spark, monkeypatch):
    docs = [(i, f"a{i % 5} b{i % 7} c{i % 11}") for i in range(60)]
    items = [(f"q{i}", f"a{i} b{i} c{i}") for i in range(5)]
    monkeypatch.setattr(lexical_search, "_QUERIES", 2)
    table = spark.createDataFrame([(*d, "", "") for d in docs], DOCS)
    found = rank_documents(table, spark.createDataFrame(items, "item_id string, text string"), 4)
    assert {tuple(r) for r in found.collect()} == _plain(docs, items, 4)


def test_null_ids_and_empty_tables(spark):
    some = spark.createDataFrame([(None, "a b", "", ""), (3, "a c", "", ""), (3, "a c", "", ""), (4, "d", "", "")], DOCS)
    items = spark.createDataFrame([(1, "b c")], "item_id int, text string")
    assert [(r.rank, r.doc_id) for r in rank_documents(some, items).orderBy("rank").collect()] == [(1, None), (2, 3), (3, 3)]
    assert rank_documents(some.limit(0), items).count() == rank_documents(some, items.limit(0)).count() == 0
