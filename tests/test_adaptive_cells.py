import glob
import json
import math
import random
from collections import Counter

from post_analytics.functions.geohash import with_geohash
from post_analytics.operators.cells import adaptive_cells, adaptive_features
from post_analytics.sources.geojson import export_features

POSTS = "id bigint, location struct<latitude: double, longitude: double>"


def test_cells_are_split_until_they_hold_few_posts(spark, scratch):
    chance = random.Random(4)
    points = [(chance.gauss(48, 1.0), chance.gauss(11, 1.0)) for _ in range(400)]
    points += [(chance.uniform(-90, 90), chance.uniform(-180, 180)) for _ in range(100)] + [(1.0, 1.0)] * 30
    odd = [None, (91.0, 0.0), (float("nan"), 0.0)]
    posts = spark.createDataFrame(list(enumerate(points + odd)), POSTS)
    finest = [r.g for r in with_geohash(posts, "location.latitude", "location.longitude", 5, "g").collect() if r.g]
    want, open_ = {}, [""]
    while open_:
        parent = open_.pop()
        for cell, c in Counter(g[: len(parent) + 1] for g in finest if g.startswith(parent)).items():
            if c > 10 and len(cell) < 5:
                open_.append(cell)
            else:
                want[cell] = c
    cells = adaptive_cells(posts, 10, 5)
    found = {r.geohash: r for r in cells.collect()}
    assert {g: r.c for g, r in found.items()} == want and sum(want.values()) == 530
    assert adaptive_cells(posts.limit(0), 10, 5).count() == 0
    everywhere = [(i * 8 + j, (float(lat), 45.0 * j - 160)) for i, lat in enumerate((-60, -20, 20, 60)) for j in range(8)]
    whole = adaptive_cells(spark.createDataFrame(everywhere, POSTS), 10, 1).collect()
    assert math.isclose(sum(r.c / r.density for r in whole), 4 * math.pi * 6371**2, rel_tol=1e-9)
    export_features(adaptive_features(cells), scratch)
    [file] = glob.glob(f"{scratch}/collections/collection=all/*.txt")
    features = json.load(open(file))["features"]
    assert {f["id"] for f in features} == set(want) and max(f["properties"]["fill-opacity"] for f in features) == 1.0
