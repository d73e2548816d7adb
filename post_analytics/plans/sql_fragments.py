"""Shared DuckDB SQL fragments for the reference queries.

``STATUS_POSTS`` is the post record of every ``statuses`` row; ``cells_sql`` adds
geohashes by explicit bisection arithmetic, ``CELLS3`` those of length 3. All are plain text
used to build the per-job reference statements.
"""

# The geohash base-32 alphabet as an SQL string literal.
ALPHABET_SQL = "'0123456789bcdefghjkmnpqrstuvwxyz'"

STATUS_POSTS = """
posts AS (
  SELECT s."user".id AS user_id,
         s.id,
         s.text,
         CASE WHEN s.coordinates.coordinates[1] IS NOT NULL AND s.coordinates.coordinates[2] IS NOT NULL
              THEN s.coordinates.coordinates[2] END AS latitude,
         CASE WHEN s.coordinates.coordinates[1] IS NOT NULL AND s.coordinates.coordinates[2] IS NOT NULL
              THEN s.coordinates.coordinates[1] END AS longitude,
         coalesce(len(s.entities.media) > 0, false) AS has_media,
         coalesce(make_timestamp(TRY_CAST(s.timestamp_ms AS BIGINT) * 1000),
                  timezone('UTC', s.received_at)) AS created_at
  FROM statuses s
)"""


def cells_sql(n: int) -> str:
    """Adds the length-``n`` geohash, the cell's column and row (``qx``, ``qy``) and its box to ``posts``, as ``located``."""
    lon_bits, lat_bits = (5 * n + 1) // 2, 5 * n // 2
    width, height = f"{360 / 2**lon_bits!r}::DOUBLE", f"{180 / 2**lat_bits!r}::DOUBLE"
    return f"""
est AS (
  SELECT *,
         least(floor((longitude + 180) / {width}), {2**lon_bits - 1})::BIGINT AS qx0,
         least(floor((latitude + 90) / {height}), {2**lat_bits - 1})::BIGINT AS qy0
  FROM posts
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT isnan(latitude) AND NOT isnan(longitude)
),
q AS (
  SELECT *,
         CASE WHEN longitude < -180 + qx0 * {width} THEN qx0 - 1
              WHEN qx0 < {2**lon_bits - 1} AND longitude >= -180 + (qx0 + 1) * {width} THEN qx0 + 1
              ELSE qx0 END AS qx,
         CASE WHEN latitude < -90 + qy0 * {height} THEN qy0 - 1
              WHEN qy0 < {2**lat_bits - 1} AND latitude >= -90 + (qy0 + 1) * {height} THEN qy0 + 1
              ELSE qy0 END AS qy
  FROM est
),
coded AS (
  SELECT *,
         list_sum(list_transform(range({5 * n}), lambda p:
            CASE WHEN p % 2 = 0 THEN ((qx >> ({lon_bits - 1} - p // 2)) & 1) ELSE ((qy >> ({lat_bits - 1} - p // 2)) & 1) END
            << ({5 * n - 1} - p)))::BIGINT AS code
  FROM q
),
located AS (
  SELECT *,
         array_to_string(list_transform(range({n}), lambda i:
            substr({ALPHABET_SQL}, ((code >> (5 * ({n - 1} - i))) & 31)::INTEGER + 1, 1)), '')
           AS geohash,
         -180 + qx * {width} AS west, -90 + qy * {height} AS south,
         -180 + (qx + 1) * {width} AS east, -90 + (qy + 1) * {height} AS north
  FROM coded
)"""


CELLS3 = cells_sql(3)

CELL_COUNTS3 = """
cells AS (SELECT geohash, count(*) AS c, min(west) AS west, min(south) AS south,
                 min(east) AS east, min(north) AS north
          FROM located GROUP BY geohash),
totals AS (SELECT sum(c) AS t, max(c) AS m FROM cells)"""
