"""Geohash cells: counts, shares, heat-map scaling, boxes, polygons and map features.

Every operator takes posts with a ``location`` struct (``latitude``,
``longitude``); points that are null, NaN or out of range have no cell and
are left out of cells and totals.

Plans are built so that the posts are scanned and shuffled once: rows are
reduced to a ``long`` cell code, counted with partial (map-side) aggregation,
and text, boxes and features are made once per cell afterwards. Totals are
scalar subqueries over the cell table: Spark merges them into one aggregate,
reuses the cell-count shuffle for it and hands each task the two numbers. No
join and no window over all cells, which would pull every cell into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from post_analytics.functions.geohash import (
    box_ring,
    check_length,
    code_to_geohash,
    geohash_to_code,
    with_box,
    with_cell_code,
    with_geohash_box,
)

LAT = "location.latitude"
LON = "location.longitude"


def with_cells(posts: DataFrame, n: int, out: str = "cell", lat: str = LAT, lon: str = LON) -> DataFrame:
    """Add the length-``n`` cell code of each post; rows without a valid point get null."""
    return with_cell_code(posts, F.col(lat), F.col(lon), n, out)


def geohash_tag(posts: DataFrame, n: int = 3) -> DataFrame:
    """Each post's id, latitude, longitude and length-``n`` geohash (null when unplaceable)."""
    tagged = with_cells(posts.select("id", F.col(LAT).alias("latitude"), F.col(LON).alias("longitude")), n, "cell", "latitude", "longitude")
    return tagged.select("id", "latitude", "longitude", code_to_geohash("cell", n).alias("geohash"))


def _cell_code_counts(posts: DataFrame, n: int, *extra: F.Column) -> DataFrame:
    coded = with_cells(posts, n)
    return coded.where(F.col("cell").isNotNull()).groupBy("cell").agg(F.count(F.lit(1)).alias("c"), *extra)


def _counted_cells(posts: DataFrame, n: int) -> DataFrame:
    check_length(n)
    return _cell_code_counts(posts, n).withColumn("geohash", code_to_geohash("cell", n))


def cell_counts(posts: DataFrame, n: int = 3) -> DataFrame:
    """One row per occupied cell: ``geohash``, ``c`` = posts in it."""
    return _counted_cells(posts, n).select("geohash", "c")


def _total(cells: DataFrame) -> F.Column:
    """T, the posts with a cell, as a scalar subquery over the cell table."""
    return cells.select(F.sum("c")).scalar()


def _largest(cells: DataFrame) -> F.Column:
    """M, the largest cell count, as a scalar subquery over the cell table."""
    return cells.select(F.max("c")).scalar()


def cell_share(posts: DataFrame, n: int = 3) -> DataFrame:
    """Cells with ``p`` = 100 * c / T, T the posts with a cell."""
    cells = _counted_cells(posts, n)
    return cells.select("geohash", "c", (F.lit(100.0) * F.col("c") / _total(cells)).alias("p"))


def heatmap_cells(posts: DataFrame, n: int) -> DataFrame:
    """Heat-map cells keeping the ``cell`` code, for building features."""
    cells = _counted_cells(posts, n)
    return cells.select(
        "cell",
        "geohash",
        "c",
        (F.lit(100.0) * F.col("c") / _total(cells)).alias("p"),
        (F.col("c") / _largest(cells)).alias("p_scaled"),
    )


def heatmap(posts: DataFrame, n: int = 3) -> DataFrame:
    """Cells with count, percent share and ``p_scaled`` = c / (largest c)."""
    return heatmap_cells(posts, n).drop("cell")


def rank_top(df: DataFrame, k: int, value: str, tie: str) -> DataFrame:
    """The ``k`` rows with the largest ``value`` and ``rank`` = 1 + rows with a larger value.

    The limit runs as a distributed top-k (each partition keeps k rows), so
    the final window sees at most k rows.
    """
    top = df.orderBy(F.desc(value), F.asc(tie)).limit(k)
    return top.withColumn("rank", F.rank().over(Window.orderBy(F.desc(value))).cast("int"))


def top_cells(posts: DataFrame, n: int = 3, k: int = 20) -> DataFrame:
    """The ``k`` busiest cells with share and rank."""
    return rank_top(cell_share(posts, n), k, "c", "geohash").select("geohash", "c", "p", "rank")


def occupied_cells(posts: DataFrame, n: int = 3) -> DataFrame:
    """Distinct occupied cells as ``(cell, geohash)``."""
    check_length(n)
    cells = with_cells(posts, n).where(F.col("cell").isNotNull()).select("cell").distinct()
    return cells.withColumn("geohash", code_to_geohash("cell", n))


def cell_bounds(posts: DataFrame, n: int = 3) -> DataFrame:
    """Each occupied cell's bounding box in degrees."""
    boxed = with_box(occupied_cells(posts, n), "cell", n)
    return boxed.select("geohash", "box.west", "box.south", "box.east", "box.north")


def cell_polygons(posts: DataFrame, n: int = 3) -> DataFrame:
    """Each occupied cell as a closed ring [west,north],[east,north],[east,south],[west,south],[west,north]."""
    boxed = with_box(occupied_cells(posts, n), "cell", n)
    return boxed.select("geohash", box_ring("box").alias("ring"))


def features_of(cells: DataFrame, n: int | Column, counter_clockwise: bool = False) -> DataFrame:
    """Styled map features from heat-map cells (``geohash, c, p, p_scaled``).

    Keeps ``c`` and ``p`` for ordering. Uses the ``cell`` code when present. ``n`` is the cells' length,
    or a column with the length of each.
    """
    if "cell" not in cells.columns:
        cells = cells.withColumn("cell", geohash_to_code("geohash"))
    boxed = with_box(cells, "cell", n)
    return boxed.select(
        F.col("geohash").alias("id"),
        F.col("geohash").alias("title"),
        F.format_string("geohash: %s, tweets: %d", F.col("geohash"), F.col("c")).alias("description"),
        F.lit(0.5).alias("stroke_opacity"),
        F.lit("#ff0000").alias("fill"),
        F.col("p_scaled").alias("fill_opacity"),
        box_ring("box", counter_clockwise).alias("ring"),
        "c",
        "p",
    )


def cell_features(posts: DataFrame, n: int = 3) -> DataFrame:
    """One styled feature per cell: id/title, description with the count, stroke, fill and ring."""
    return features_of(heatmap_cells(posts, n), n).drop("c", "p")


def multi_precision_cells(posts: DataFrame, lengths: tuple[int, ...] = (1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Cell counts at several lengths in one pass over the posts.

    Posts are counted once at the finest length; a shorter geohash is a
    prefix of a longer one, so each coarser count is a sum over the fine
    cells, computed on the (much smaller) fine-cell table.
    """
    lengths = tuple(sorted({check_length(n) for n in lengths}))
    finest = lengths[-1]
    fine = _cell_code_counts(posts, finest)
    levels = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("precision"), F.shiftright(F.col("cell"), 5 * (finest - n)).alias("code"))
                for n in lengths
            ]
        )
    ).alias("level")
    per_level = (
        fine.select(levels, "c")
        .groupBy(F.col("level.precision").alias("precision"), F.col("level.code").alias("code"))
        .agg(F.sum("c").alias("c"))
    )
    return per_level.select(
        F.col("precision").cast("int").alias("precision"),
        code_to_geohash("code", F.col("precision")).alias("geohash"),
        F.col("c").cast("long").alias("c"),
    )


def media_share_by_cell(posts: DataFrame, n: int = 3) -> DataFrame:
    """Per cell: posts, posts with media and the media share."""
    check_length(n)
    counts = _cell_code_counts(posts, n, F.count_if(F.col("has_media")).alias("c_media"))
    return counts.select(
        code_to_geohash("cell", n).alias("geohash"),
        "c",
        "c_media",
        (F.col("c_media") / F.col("c")).alias("media_share"),
    )


def adaptive_cells(posts: DataFrame, most: int = 100, longest: int = 8) -> DataFrame:
    """Cells that are small where posts are dense: each is split until it holds at most ``most`` posts or has length ``longest``.

    Returns ``geohash``, ``c`` and ``density`` (posts per square kilometre). No cell lies within another, and every post
    with a valid point is in exactly one.
    """
    counts = multi_precision_cells(posts, tuple(range(1, check_length(longest) + 1)))
    whole_map = posts.sparkSession.createDataFrame([("",)], "parent string")
    split = counts.where((F.col("c") > most) & (F.col("precision") < longest)).select(F.col("geohash").alias("parent")).union(whole_map)
    ends = counts.where((F.col("c") <= most) | (F.col("precision") == longest))
    parent = F.col("geohash").substr(F.lit(1), F.col("precision") - 1)
    boxed = with_geohash_box(ends.withColumn("parent", parent).join(split, "parent", "left_semi"), "geohash")
    # The difference of the edges' sines, exact also for tiny cells.
    north, south = F.col("box.north"), F.col("box.south")
    height = 2 * F.sin(F.radians((north - south) / 2)) * F.cos(F.radians((north + south) / 2))
    area = 6371.0**2 * F.radians(F.col("box.east") - F.col("box.west")) * height
    return boxed.select("geohash", "c", (F.col("c") / area).alias("density"))


def adaptive_features(cells: DataFrame) -> DataFrame:
    """Styled map features of :func:`adaptive_cells`; the densest cell is filled most."""
    overall = cells.agg(F.sum("c").alias("total"), F.max("density").alias("densest"))
    scaled = cells.crossJoin(F.broadcast(overall)).withColumns(  # one row
        {"p": 100.0 * F.col("c") / F.col("total"), "p_scaled": F.col("density") / F.col("densest"), "length": F.length("geohash")}
    )
    return features_of(scaled, F.col("length"))
