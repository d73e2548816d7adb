"""Map cells that stand out from all others by their authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from post_analytics.functions.geohash import bit_counts, code_to_geohash, with_box, with_cell_code
from post_analytics.operators.cells import with_cells


def with_neighbours(cells: DataFrame, n: int) -> DataFrame:
    """Each length-``n`` ``cell`` with itself and the up to eight cells around it as ``near``.

    Cells touch across the 180 degree meridian, but not across a pole.
    """
    lon_bits, lat_bits = bit_counts(n)
    width, height = 360.0 / (1 << lon_bits), 180.0 / (1 << lat_bits)
    steps = F.array(*(F.struct(F.lit(x * width).alias("dx"), F.lit(y * height).alias("dy")) for x in (-1, 0, 1) for y in (-1, 0, 1)))
    around = with_box(cells, "cell", n, "box").select("*", F.inline(steps))
    lon = (F.col("box.west") + F.col("box.east")) / 2 + F.col("dx")
    lon = F.when(lon > 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon)
    centred = around.withColumns({"lon": lon, "lat": (F.col("box.south") + F.col("box.north")) / 2 + F.col("dy")})
    near = with_cell_code(centred, "lat", "lon", n, "near").where("near IS NOT NULL")
    return near.select(*cells.columns, "near").distinct()


def hot_cells(posts: DataFrame, n: int = 3) -> DataFrame:
    """How far each occupied cell and its neighbours stand out in number of authors (Getis-Ord statistic).

    Returns ``geohash``, ``authors`` (different authors with a located post there) and ``z``. It is null where nothing can stand
    out: with one cell, where all cells are neighbours, or with equal numbers everywhere.
    One busy account counts once in a cell.
    """
    authored = with_cells(posts.where("user_id IS NOT NULL").select("user_id", "location"), n).where("cell IS NOT NULL")
    cells = authored.select("cell", "user_id").distinct().groupBy("cell").agg(F.count("*").alias("authors"))
    sums = with_neighbours(cells, n).groupBy("near").agg(F.count("*").alias("w"), F.sum("authors").alias("a"))
    overall = cells.agg(F.count("*").alias("n"), F.avg("authors").alias("m"), F.stddev_pop("authors").alias("s"))
    scored = cells.join(sums, F.col("cell") == F.col("near")).crossJoin(F.broadcast(overall))  # one row
    spread = F.col("s") * F.sqrt(F.col("w") * F.try_divide(F.col("n") - F.col("w"), F.col("n") - 1))
    z = F.try_divide(F.col("a") - F.col("w") * F.col("m"), spread)
    return scored.select(code_to_geohash("cell", n).alias("geohash"), "authors", z.alias("z"))
