import glob
import json

from post_analytics.operators import cells
from post_analytics.plans.geo import export_geojson
from post_analytics.schemas import POST

# Points chosen so that three fall in one length-1 cell and one each in two others.
POINTS = [(10.0, 10.0), (11.0, 11.0), (12.0, 12.0), (-10.0, -10.0), (50.0, 100.0), (None, None), (95.0, 0.0)]


def _posts(spark):
    rows = [(1, i, "t", None if lat is None else (lat, lon), i % 2 == 0, None) for i, (lat, lon) in enumerate(POINTS)]
    return spark.createDataFrame(rows, POST)


def test_heatmap_shares_and_scaling(spark):
    got = {r.geohash: r for r in cells.heatmap(_posts(spark), 1).collect()}
    assert sorted(r.c for r in got.values()) == [1, 1, 3]
    assert sorted(r.p for r in got.values()) == [20.0, 20.0, 60.0]
    assert sorted(r.p_scaled for r in got.values()) == [1 / 3, 1 / 3, 1.0]


def test_empty_input_gives_no_cells(spark):
    empty = spark.createDataFrame([], POST)
    assert cells.heatmap(empty, 3).count() == 0
    assert cells.top_cells(empty, 3, 5).count() == 0


def test_multi_precision_counts_nest(spark):
    got = cells.multi_precision_cells(_posts(spark), (1, 2, 3)).collect()
    by_level = {}
    for r in got:
        by_level.setdefault(r.precision, {})[r.geohash] = r.c
    assert {sum(v.values()) for v in by_level.values()} == {5}
    for gh, c in by_level[2].items():
        assert c == sum(v for k, v in by_level[3].items() if k.startswith(gh))


def test_geojson_collections_per_shard(spark, scratch):
    rows = export_geojson(_posts(spark), scratch, n=2, shard_length=1).collect()
    files = glob.glob(f"{scratch}/collections/collection=*/part-*")
    docs = {}
    for f in files:
        text = open(f).read()
        if text.strip():
            docs[f.split("collection=")[1].split("/")[0]] = json.loads(text)
    assert set(docs) == {r.shard for r in rows}
    for shard, doc in docs.items():
        assert doc["type"] == "FeatureCollection"
        counts = [int(f["properties"]["description"].rsplit(" ", 1)[1]) for f in doc["features"]]
        assert counts == sorted(counts, reverse=True)
        for f in doc["features"]:
            ring = f["geometry"]["coordinates"][0]
            assert ring[0] == ring[-1] and len(ring) == 5
            assert f["id"].startswith(shard)


def test_single_collection(spark, scratch):
    export_geojson(_posts(spark), scratch, n=3, shard_length=0)
    text = "".join(open(f).read() for f in glob.glob(f"{scratch}/collections/collection=all/part-*"))
    assert len(json.loads(text)["features"]) == cells.cell_counts(_posts(spark), 3).count()


def test_counter_clockwise_ring(spark):
    feats = cells.features_of(cells.heatmap_cells(_posts(spark), 1), 1, counter_clockwise=True).collect()
    for f in feats:
        (w, n), (w2, s), (e, s2), (e2, n2), last = f.ring
        assert (w, n) == tuple(last) and w == w2 and s == s2 and e == e2 and n == n2 and s < n and w < e


def test_top_per_group_ranks_with_ties(spark):
    from post_analytics.operators.words import top_per_group

    rows = [("a", w, c) for w, c in [("p", 5), ("q", 5), ("r", 5), ("s", 3), ("t", 1)]] + [("b", "x", 2)]
    df = spark.createDataFrame(rows, "g string, word string, c long")
    got = top_per_group(df, "g", 2, "c", "word").collect()
    a = sorted((r.c, r.rank) for r in got if r.g == "a")
    assert a == [(5, 1), (5, 1)]
    assert [(r.word, r.rank) for r in got if r.g == "b"] == [("x", 1)]
    three = sorted((r.c, r.rank) for r in top_per_group(df, "g", 4, "c", "word").collect() if r.g == "a")
    assert three == [(3, 4), (5, 1), (5, 1), (5, 1)]


def test_shard_prefix_longer_than_geohash_is_rejected(spark, scratch):
    import pytest

    with pytest.raises(ValueError):
        export_geojson(_posts(spark), scratch, n=2, shard_length=3)
