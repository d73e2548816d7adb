import hashlib
import itertools
import random

from pyspark.sql import functions as F

from post_analytics.llm.components import connected_components
from post_analytics.llm.exact_dedup import chunks_of, exact_duplicates
from post_analytics.llm.near_dedup import close_pairs, fingerprint, near_duplicates

SCHEMA = "doc_id bigint, text string, recipe string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)


def test_chunks_are_the_whole_text(spark):
    texts = ["", "a", "x" * 50_000, "One. Two! " * 3_000, "é漢\n\n" * 9_000, None]
    joined = _docs(spark, texts).select("doc_id", F.array_join(chunks_of(F.col("text")), "").alias("t"))
    assert {r.doc_id: r.t for r in joined.collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_exact_groups_match_brute_force(spark):
    long = "A sentence that ends. " * 2_000
    texts = ["a", "b", "a", None, "", "A", "a ", long, long, long + "x", "a"]
    got = {r.doc_id: r for r in exact_duplicates(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "a", ""), (1, "a", ""), (None, "a", ""), (None, "b", "")]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("1", "1", 3, True), ("1", "1", 3, True), ("None", "1", 3, False), ("None", "None", 1, True),
    ]
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(empty).count() == 0 and near_duplicates(empty).count() == 0


def test_close_pairs_match_brute_force(spark):
    chance = random.Random(5)
    values = {chance.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for bits in (1, 2, 3, 3, 4, 5):
            values.add(value ^ sum(1 << b for b in chance.sample(range(64), bits)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    for most in (1, 3, 4):
        want = {
            (min(a, b), max(a, b))
            for a, b in itertools.combinations(signed, 2)
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= most
        }
        assert {(r.a, r.b) for r in close_pairs(prints, most).collect()} == want


def test_no_side_of_the_candidate_join_is_held_whole(spark, capsys):
    close_pairs(spark.range(50).select(F.col("id").alias("fingerprint"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_reach_across_links(spark):
    base = [f"word{i}" for i in range(400)]
    near = " ".join([*base[:399], "other"])
    texts = [" ".join(base), near, near.upper(), "quite different text", "", None, " \n"]
    got = {r.doc_id: r for r in near_duplicates(_docs(spark, texts)).collect()}
    assert got[1].component_id == got[2].component_id == (0 if _linked(texts[0], near) else 1)
    assert got[3].component_id == 3
    assert [got[i].component_id for i in (4, 5, 6)] == [4, 4, 4] and got[4].fingerprint == "0" * 16


def _linked(a, b):
    return (fingerprint(a.encode()) ^ fingerprint(b.encode())).bit_count() <= 3


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 200), (50, 49)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    got = {r.node: r.component for r in found.collect()}
    want = {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 140)} | {50: 49}
    assert got == want
