import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from post_analytics.functions.geohash import (
    code_to_geohash,
    with_box,
    with_cell_code,
    with_geohash,
    with_geohash_box,
)

CASES = [
    (42.6, -5.6, 5, "ezs42"),
    (57.64911, 10.40744, 11, "u4pruydqqvj"),
    (0.0, 0.0, 5, "s0000"),
    (-1e-20, -1e-20, 5, "7zzzz"),
    (45.0, 90.0, 5, "y0000"),
    (44.99999999999999, 89.99999999999999, 5, "tzzzz"),
    (90.0, 180.0, 5, "zzzzz"),
    (-90.0, -180.0, 5, "00000"),
    (90.0, 180.0, 12, "zzzzzzzzzzzz"),
    (90.0, 180.0, 1, "z"),
    (None, 1.0, 5, None),
    (1.0, None, 5, None),
    (float("nan"), 1.0, 5, None),
    (1.0, float("nan"), 5, None),
    (91.0, 0.0, 5, None),
    (0.0, -180.5, 5, None),
]


@pytest.mark.parametrize("n", sorted({c[2] for c in CASES}))
def test_known_geohashes(spark, n):
    rows = [(lat, lon, want) for lat, lon, m, want in CASES if m == n]
    df = spark.createDataFrame(rows, "lat double, lon double, want string")
    got = with_geohash(df, "lat", "lon", n, "gh").collect()
    assert [(r.want, r.gh) for r in got] == [(r.want, r.want) for r in got]


def test_decoded_box_of_known_cell(spark):
    df = spark.createDataFrame([("ezs42",), ("not-a-hash",)], "gh string")
    box = {r.gh: r.box for r in with_geohash_box(df, "gh").collect()}
    assert box["ezs42"].asDict() == {
        "west": -5.625,
        "south": 42.5830078125,
        "east": -5.5810546875,
        "north": 42.626953125,
    }
    assert box["not-a-hash"] is None


@pytest.mark.parametrize("n", [0, 13, 2.5])
def test_length_outside_range_is_rejected(spark, n):
    df = spark.createDataFrame([(0.0, 0.0)], "lat double, lon double")
    with pytest.raises(ValueError):
        with_geohash(df, "lat", "lon", n)


points = st.tuples(
    st.floats(min_value=-90, max_value=90, allow_nan=False),
    st.floats(min_value=-180, max_value=180, allow_nan=False),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(points, min_size=1, max_size=60))
def test_point_lies_in_its_cell_and_prefixes_nest(spark, pts):
    df = spark.createDataFrame(pts, "lat double, lon double")
    tagged = with_cell_code(df, "lat", "lon", 7, "code")
    tagged = with_box(tagged, "code", 7).withColumn("gh7", code_to_geohash("code", 7))
    tagged = with_geohash(tagged, "lat", "lon", 4, "gh4")
    for r in tagged.collect():
        b = r.box
        assert b.south <= r.lat and (r.lat < b.north or r.lat == 90.0)
        assert b.west <= r.lon and (r.lon < b.east or r.lon == 180.0)
        assert r.gh7.startswith(r.gh4)


def test_encoding_agrees_with_plain_bisection(spark):
    import random

    rng = random.Random(7)
    pts = []
    for _ in range(300):
        # Points on and next to cell edges, where rounding matters.
        lat = rng.randint(-64, 64) * 180.0 / 128 + rng.choice([0.0, 1e-12, -1e-12])
        lon = rng.randint(-128, 128) * 360.0 / 256 + rng.choice([0.0, 1e-12, -1e-12])
        pts.append((max(-90.0, min(90.0, lat)), max(-180.0, min(180.0, lon))))
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r.gh for r in with_geohash(df, "lat", "lon", 5, "gh").collect()]

    def loop(lat, lon, n):
        alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
        lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
        bits, out, even = [], [], True
        while len(bits) < 5 * n:
            if even:
                mid = (lon_lo + lon_hi) / 2
                bits.append(1 if lon >= mid else 0)
                lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
            else:
                mid = (lat_lo + lat_hi) / 2
                bits.append(1 if lat >= mid else 0)
                lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
            even = not even
        for i in range(0, len(bits), 5):
            out.append(alphabet[int("".join(map(str, bits[i : i + 5])), 2)])
        return "".join(out)

    assert got == [loop(lat, lon, 5) for lat, lon in pts]
    assert not any(math.isnan(x) for p in pts for x in p)


def test_expression_stays_in_generated_code(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "lat double, lon double")
    plan = with_geohash(df, "lat", "lon", 12, "gh")._jdf.queryExecution().executedPlan().toString()
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert with_geohash(df, "lat", "lon", 12, "gh").select(F.length("gh")).first()[0] == 12


@pytest.mark.parametrize("n", [1, 2, 3, 4, 6, 7, 8, 9, 10, 11, 12])
def test_every_length_agrees_with_plain_bisection(spark, n):
    import random

    rng = random.Random(n)
    pts = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    # Points exactly on cell edges of this length, where rounding matters most.
    lon_bits, lat_bits = (5 * n + 1) // 2, 5 * n // 2
    pts += [
        (rng.randint(0, 2**lat_bits) * 180.0 / 2**lat_bits - 90, rng.randint(0, 2**lon_bits) * 360.0 / 2**lon_bits - 180)
        for _ in range(150)
    ]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r.gh for r in with_geohash(df, "lat", "lon", n, "gh").collect()]
    assert got == [_bisect(lat, lon, n) for lat, lon in pts]
    boxes = with_geohash_box(with_geohash(df, "lat", "lon", n, "gh"), "gh").collect()
    for (lat, lon), r in zip(pts, boxes):
        assert r.box.south <= lat and (lat < r.box.north or lat == 90.0)
        assert r.box.west <= lon and (lon < r.box.east or lon == 180.0)


def _bisect(lat, lon, n):
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, even = [], True
    while len(bits) < 5 * n:
        if even:
            mid = (lon_lo + lon_hi) / 2
            bits.append(1 if lon >= mid else 0)
            lon_lo, lon_hi = (mid, lon_hi) if lon >= mid else (lon_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(1 if lat >= mid else 0)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
        even = not even
    return "".join(alphabet[int("".join(map(str, bits[i : i + 5])), 2)] for i in range(0, 5 * n, 5))
