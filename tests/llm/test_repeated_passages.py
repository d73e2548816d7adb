import random

import numpy as np
import pandas as pd
import pytest

from post_analytics.llm import repeated_passages
from post_analytics.llm.repeated_passages import compare_sorted, equal_strings, landmarks, remove_repeats

SCHEMA = "doc_id bigint, text string, spans string, kept string"


def _plain(texts, length=100):
    """Spans and what is kept of each text, found with a set of all strings so far."""
    seen, results = set(), []
    for data in (t.encode() for t in texts):
        covered = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                covered[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        edges = [i for i in range(len(data) + 1) if (i and covered[i - 1]) != (i < len(data) and covered[i])]
        results.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, c in zip(data, covered) if not c)))
    return results


def _corpus():
    chance = random.Random(3)

    def prose(n):
        return " ".join("".join(chance.choices("abcdeé漢", k=chance.randint(2, 7))) for _ in range(n))

    shared, line = prose(60), prose(200)[:90]
    texts = [prose(chance.randint(1, 150)) for _ in range(40)]
    for i in range(0, 40, 2):
        cut = chance.randint(0, 60)
        texts[i] = texts[i][:cut] + shared[chance.randint(0, 40) :] + texts[i][cut:]
    texts += [f"{prose(8)} {line} {prose(8)}" for _ in range(40)]
    texts += [texts[3], texts[3], texts[4] + "x", "", "a" * 99, "a" * 100, "b" * 101, "ab" * 300, shared * 3, "a" * 5_000]
    return texts


def _check(spark, texts, parts=5):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(parts)
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, (spans, kept) in enumerate(_plain(texts)):
        assert [(s.start, s.end) for s in got[i].spans or []] == spans, i
        assert bytes(got[i].kept) == kept and got[i].n_bytes == len(texts[i].encode())


def test_removed_bytes_match_a_set_of_all_strings(spark):
    _check(spark, _corpus())


def test_landmarks_cover_every_string(monkeypatch):
    monkeypatch.setattr(repeated_passages, "_BLOCK", 64)
    texts = [t.encode() for t in _corpus()]
    found = landmarks(texts, 100)
    assert ((found.place >= found["last"]) & (found.place + repeated_passages.GRAM <= found["first"] + 100)).all()
    for i, data in enumerate(texts):
        runs = found[found.owner == i]
        assert [n for a, b in zip(runs["first"], runs["last"]) for n in range(a, b + 1)] == list(range(len(data) - 99))


def test_records_of_one_landmark_may_come_in_parts():
    line = b"a very common line of sixty bytes that many documents share."
    rows = [(line + b"%040d" % (i % 7), b"%020d" % (i % 3), i, 0, 10, 30) for i in range(200)]
    table = pd.DataFrame(sorted(rows), columns=["suffix", "before", "doc", "text_key", "first", "last"])
    parts = [table[i : i + 30] for i in range(0, 200, 30)]
    found = pd.concat(compare_sorted(iter(parts), 100, most_records=40))
    settled = {(r.doc, i) for r in found.itertuples() if r.string is None for i in range(r.first, r.last + 1)}
    earliest: dict[bytes, int] = {}
    for r in sorted((r for r in found.itertuples() if r.string is not None), key=lambda r: r.doc):
        if earliest.setdefault(r.string, r.doc) != r.doc:
            settled.add((r.doc, r.first))
    seen, want = set(), set()
    for suffix, before, doc, *_ in rows:
        for i in range(21):
            string = (before + suffix)[i : i + 100]
            want |= {(doc, 10 + i)} if string in seen else set()
            seen.add(string)
    assert settled == want


def test_multikey_sort_finds_equal_strings():
    chance = np.random.default_rng(1)
    data = chance.integers(0, 2, 4_000, dtype=np.uint8)
    data[2_000:2_900] = data[100:1_000]
    at = np.arange(len(data) - 63)
    order, number = equal_strings(data, at, np.zeros(len(at), dtype=np.int64), 64)
    got = {frozenset(order[number == n].tolist()) for n in np.unique(number)}
    want: dict[bytes, set] = {}
    for i in at.tolist():
        want.setdefault(data[i : i + 64].tobytes(), set()).add(i)
    assert got == {frozenset(v) for v in want.values() if len(v) > 1}


def test_null_and_repeated_rows(spark):
    a, b = "x1y2z3" * 30, "".join(map(str, range(100, 180)))
    rows = [(1, b), (1, b), (None, b), (2, None), (3, b + a), (3, a + b), (None, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    kept = sorted((r.doc_id or 0, len(r.kept)) for r in got)
    assert kept[:4] == [(0, 0), (0, 240), (1, 0), (1, 0)] and kept[4] == (2, 0)
    assert sum(n for i, n in kept if i == 3) <= 112  # the period of a, once, and what follows a join
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_length_must_hold_a_landmark(spark):
    with pytest.raises(ValueError):
        remove_repeats(spark.createDataFrame([], "doc_id bigint, text string"), length=40)
