"""Geohash heat-map jobs over raw statuses, and the GeoJSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from post_analytics.operators import cells as ops
from post_analytics.operators import hotspots, reach
from post_analytics.operators.posts import normalize_statuses
from post_analytics.plans.sql_fragments import ALPHABET_SQL, CELL_COUNTS3, CELLS3, STATUS_POSTS, cells_sql
from post_analytics.session import scratch_path
from post_analytics.sources.geojson import export_features
from post_analytics.sources.archive import consolidated_to_posts
from post_analytics.sources.tables import read_archive_windows, read_statuses


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_statuses(read_statuses(spark, data_dir))


def geohash_tag(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every status with its point and length-``n`` geohash."""
    return ops.geohash_tag(_posts(spark, data_dir), n)


GEOHASH_TAG_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3}
SELECT p.id, p.latitude, p.longitude, l.geohash
FROM posts p
LEFT JOIN (SELECT DISTINCT latitude, longitude, geohash FROM located) l
  ON l.latitude = p.latitude AND l.longitude = p.longitude
"""


def cell_counts(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Posts per geohash cell."""
    return ops.cell_counts(_posts(spark, data_dir), n)


CELL_COUNTS_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3}
SELECT geohash, count(*) AS c FROM located GROUP BY geohash
"""


def cell_share(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each cell's percent share of located posts."""
    return ops.cell_share(_posts(spark, data_dir), n)


CELL_SHARE_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3}, {CELL_COUNTS3}
SELECT geohash, c, 100.0 * c / t AS p FROM cells, totals
"""


def cell_heatmap(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Heat-map cells: count, share and share scaled to the busiest cell."""
    return ops.heatmap(_posts(spark, data_dir), n)


CELL_HEATMAP_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3}, {CELL_COUNTS3}
SELECT geohash, c, 100.0 * c / t AS p, c::DOUBLE / m AS p_scaled FROM cells, totals
"""


def top_cells(spark: SparkSession, data_dir: str, n: int = 3, k: int = 20) -> DataFrame:
    """The ``k`` busiest cells."""
    return ops.top_cells(_posts(spark, data_dir), n, k)


TOP_CELLS_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3}, {CELL_COUNTS3},
ranked AS (SELECT geohash, c, 100.0 * c / t AS p,
                  (rank() OVER (ORDER BY c DESC))::INTEGER AS rank,
                  row_number() OVER (ORDER BY c DESC, geohash) AS rn
           FROM cells, totals)
SELECT geohash, c, p, rank FROM ranked WHERE rn <= 20
"""


def cell_bounds(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Bounding box of each occupied cell."""
    return ops.cell_bounds(_posts(spark, data_dir), n)


CELL_BOUNDS_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3}, {CELL_COUNTS3}
SELECT geohash, west, south, east, north FROM cells
"""


def cell_polygons(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Closed polygon ring of each occupied cell."""
    return ops.cell_polygons(_posts(spark, data_dir), n)


CELL_POLYGONS_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3}, {CELL_COUNTS3}
SELECT geohash,
       [[west, north], [east, north], [east, south], [west, south], [west, north]] AS ring
FROM cells
"""


def cell_features(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Styled map feature of each cell."""
    return ops.cell_features(_posts(spark, data_dir), n)


CELL_FEATURES_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3}, {CELL_COUNTS3}
SELECT geohash AS id, geohash AS title,
       'geohash: ' || geohash || ', tweets: ' || c::VARCHAR AS description,
       0.5 AS stroke_opacity, '#ff0000' AS fill, c::DOUBLE / m AS fill_opacity,
       [[west, north], [east, north], [east, south], [west, south], [west, north]] AS ring
FROM cells, totals
"""


def multi_precision_cells(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Cell counts at every length from 1 to 6 in one pass."""
    return ops.multi_precision_cells(_posts(spark, data_dir), lengths)


def media_share_by_cell(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per cell: posts, media posts and media share."""
    return ops.media_share_by_cell(_posts(spark, data_dir), n)


MEDIA_SHARE_BY_CELL_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3}
SELECT geohash, count(*) AS c, count(*) FILTER (WHERE has_media) AS c_media,
       (count(*) FILTER (WHERE has_media))::DOUBLE / count(*) AS media_share
FROM located GROUP BY geohash
"""


def export_geojson(posts: DataFrame, path: str, n: int = 3, shard_length: int = 0) -> DataFrame:
    """Write heat-map cells of ``posts`` as GeoJSON FeatureCollections, one file per shard.

    Returns the stored ``(geohash, shard, feature)`` rows.
    """
    if not 0 <= shard_length <= n:
        raise ValueError(f"shard prefix length must be between 0 and the geohash length {n}")
    features = ops.features_of(ops.heatmap_cells(posts, n), n)
    return export_features(features, path, shard_length).select("geohash", "shard", "feature")


def geojson_export(
    spark: SparkSession, data_dir: str, n: int = 3, shard_length: int = 0, path: str | None = None
) -> DataFrame:
    """Heat-map features of all statuses, written as GeoJSON to ``path`` (a new shared folder by default)."""
    return export_geojson(_posts(spark, data_dir), path or scratch_path(spark, "geojson"), n, shard_length)


GEOJSON_EXPORT_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3}, {CELL_COUNTS3}
SELECT geohash, '' AS shard,
       json_object('type', 'Feature', 'id', geohash,
                   'geometry', json_object('type', 'Polygon', 'coordinates',
                       [[[west, north], [east, north], [east, south], [west, south], [west, north]]]),
                   'properties', json_object('title', geohash,
                       'description', 'geohash: ' || geohash || ', tweets: ' || c::VARCHAR,
                       'stroke-opacity', 0.5, 'fill', '#ff0000', 'fill-opacity', c::DOUBLE / m))::VARCHAR AS feature
FROM cells, totals
"""


def geohash_heatmap_geojson(spark: SparkSession, data_dir: str, n: int = 3, path: str | None = None) -> DataFrame:
    """End-to-end heat map of the consolidated archive, written as one GeoJSON FeatureCollection.

    Returns the cells with count, share, scaled share, description and ring.
    """
    posts = consolidated_to_posts(read_archive_windows(spark, data_dir))
    features = ops.features_of(ops.heatmap_cells(posts, n), n)
    stored = export_features(features, path or scratch_path(spark, "heatmap-geojson"), 0)
    return stored.select(
        "geohash", "c", "p", F.col("fill_opacity").alias("p_scaled"), "description", "ring"
    )


GEOHASH_HEATMAP_GEOJSON_SQL = f"""
WITH posts AS (SELECT location.latitude AS latitude, location.longitude AS longitude FROM archive_windows),
{CELLS3}, {CELL_COUNTS3}
SELECT geohash, c, 100.0 * c / t AS p, c::DOUBLE / m AS p_scaled,
       'geohash: ' || geohash || ', tweets: ' || c::VARCHAR AS description,
       [[west, north], [east, north], [east, south], [west, south], [west, north]] AS ring
FROM cells, totals
"""


MULTI_PRECISION_CELLS_SQL = f"""
WITH {STATUS_POSTS},
lv AS (SELECT m AS precision, (5 * m + 1) // 2 AS lb, (5 * m) // 2 AS ab FROM range(1, 7) t(m)),
pts AS (SELECT latitude, longitude FROM posts
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
          AND NOT isnan(latitude) AND NOT isnan(longitude)),
est AS (SELECT precision, lb, ab, latitude, longitude,
               360.0::DOUBLE / (1::BIGINT << lb) AS wx, 180.0::DOUBLE / (1::BIGINT << ab) AS wy
        FROM pts, lv),
e2 AS (SELECT *, least(floor((longitude + 180) / wx), (1::BIGINT << lb) - 1)::BIGINT AS qx0,
                 least(floor((latitude + 90) / wy), (1::BIGINT << ab) - 1)::BIGINT AS qy0 FROM est),
q AS (SELECT *,
             CASE WHEN longitude < -180 + qx0 * wx THEN qx0 - 1
                  WHEN qx0 < (1::BIGINT << lb) - 1 AND longitude >= -180 + (qx0 + 1) * wx THEN qx0 + 1
                  ELSE qx0 END AS qx,
             CASE WHEN latitude < -90 + qy0 * wy THEN qy0 - 1
                  WHEN qy0 < (1::BIGINT << ab) - 1 AND latitude >= -90 + (qy0 + 1) * wy THEN qy0 + 1
                  ELSE qy0 END AS qy
      FROM e2),
coded AS (SELECT precision,
                 list_sum(list_transform(range(5 * precision), lambda p:
                   CASE WHEN p % 2 = 0 THEN ((qx >> (lb - 1 - p // 2)) & 1) ELSE ((qy >> (ab - 1 - p // 2)) & 1) END
                   << (5 * precision - 1 - p)))::BIGINT AS code
          FROM q)
SELECT precision::INTEGER AS precision,
       array_to_string(list_transform(range(precision), lambda i:
         substr({ALPHABET_SQL}, ((code >> (5 * (precision - 1 - i))) & 31)::INTEGER + 1, 1)), '') AS geohash,
       count(*) AS c
FROM coded GROUP BY ALL
"""


def adaptive_heatmap(spark: SparkSession, data_dir: str, k: int = 100, m: int = 8, path: str | None = None) -> DataFrame:
    """Heat map of the consolidated archive with cells of at most ``k`` posts, or of length ``m``.

    Also writes them as one GeoJSON FeatureCollection under ``path``.
    """
    posts = consolidated_to_posts(read_archive_windows(spark, data_dir))
    cells = ops.adaptive_cells(posts, k, m).checkpoint()
    export_features(ops.adaptive_features(cells), path or scratch_path(spark, "adaptive-geojson"), 0)
    return cells


ADAPTIVE_HEATMAP_SQL = f"""
WITH posts AS (SELECT location.latitude AS latitude, location.longitude AS longitude FROM archive_windows),
{cells_sql(8)},
counts AS (SELECT n, left(geohash, n) AS geohash, count(*) AS c,
                  min(qx >> (20 - (5 * n + 1) // 2)) AS x, min(qy >> (20 - 5 * n // 2)) AS y,
                  360.0::DOUBLE / (1 << ((5 * n + 1) // 2)) AS width, 180.0::DOUBLE / (1 << (5 * n // 2)) AS height
           FROM located, range(1, 9) lengths(n) GROUP BY ALL),
split AS (SELECT geohash FROM counts WHERE c > 100 UNION ALL SELECT '')
SELECT geohash, c,
       c / (6371.0::DOUBLE ^ 2 * radians(width) * 2 * sin(radians(height) / 2) * cos(radians(-90 + (y + 0.5::DOUBLE) * height))) AS density
FROM counts WHERE (c <= 100 OR n = 8) AND left(geohash, n - 1) IN (FROM split)
"""


def hot_cells(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """How far each cell and its neighbours stand out in number of authors from all occupied cells."""
    return hotspots.hot_cells(normalize_statuses(read_statuses(spark, data_dir)), n)


HOT_CELLS_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3},
cells AS (SELECT geohash, qx, qy, count(DISTINCT user_id) AS authors FROM located WHERE user_id IS NOT NULL GROUP BY ALL),
grouped AS (SELECT a.geohash, a.authors, count(*) AS w, sum(b.authors) AS near
            FROM cells a JOIN cells b ON abs(a.qy - b.qy) <= 1 AND (a.qx - b.qx + 257) % 256 <= 2 GROUP BY ALL),
overall AS (SELECT count(*) AS n, avg(authors) AS m, stddev_pop(authors) AS s FROM cells)
SELECT geohash, authors, CASE WHEN n > 1 AND w < n AND s > 0 THEN (near - w * m) / (s * sqrt(w * (n - w) / (n - 1))) END AS z
FROM grouped, overall
"""


def area_authors(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """How many different people posted in each area on each day and in each week.

    Adds the posts to the daily summaries under ``path`` (by default a new folder) and answers from these alone.
    """
    path = path or scratch_path(spark, "daily-authors")
    reach.add_posts(_posts(spark, data_dir), path)
    return reach.area_authors(reach.read_summaries(spark, path))


EXACT_AREA_AUTHORS_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3},
placed AS (SELECT DISTINCT user_id, geohash, created_at::DATE AS day FROM located WHERE user_id IS NOT NULL),
areas AS (SELECT user_id, day, left(geohash, unnest([1, 2, 3])) AS geohash FROM placed)
SELECT geohash, 'day' AS period, day AS period_start, count(DISTINCT user_id) AS authors FROM areas GROUP BY ALL
UNION ALL
SELECT geohash, 'week', date_trunc('week', day)::DATE, count(DISTINCT user_id) FROM areas GROUP BY ALL
"""
