"""Jobs over the post records of raw statuses: normalisation, labels,
projections, counts, profiles, windows and sampling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from post_analytics.operators import authors, movement
from post_analytics.operators import posts as post_ops
from post_analytics.operators import profile, sampling, windows
from post_analytics.plans.sql_fragments import CELLS3, STATUS_POSTS
from post_analytics.session import scratch_path
from post_analytics.sources.tables import read_statuses

log = logging.getLogger("post_analytics")

_POST_SELECT = """
SELECT user_id, id, text,
       CASE WHEN latitude IS NOT NULL THEN {'latitude': latitude, 'longitude': longitude} END AS location,
       has_media, created_at
FROM posts"""


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_ops.normalize_statuses(read_statuses(spark, data_dir))


def normalize_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status as a post record."""
    return _posts(spark, data_dir)


NORMALIZE_STATUSES_SQL = f"WITH {STATUS_POSTS} {_POST_SELECT}"


def geotagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with a point location."""
    return post_ops.geotagged(_posts(spark, data_dir))


GEOTAGGED_POSTS_SQL = f"WITH {STATUS_POSTS} {_POST_SELECT} WHERE latitude IS NOT NULL"


def media_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status's media flag and training label."""
    return post_ops.media_label(_posts(spark, data_dir))


MEDIA_LABEL_SQL = f"WITH {STATUS_POSTS} SELECT id, has_media, has_media::INTEGER::DOUBLE AS label FROM posts"


def labelled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``(id, text, label)`` training table."""
    return post_ops.labelled_text(_posts(spark, data_dir))


LABELLED_TEXT_SQL = f"WITH {STATUS_POSTS} SELECT id, text, has_media::INTEGER::DOUBLE AS label FROM posts"


def text_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the text of every status."""
    return post_ops.text_projection(read_statuses(spark, data_dir))


TEXT_PROJECTION_SQL = "SELECT text FROM statuses"


def post_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of statuses."""
    return profile.row_count(read_statuses(spark, data_dir))


POST_COUNT_SQL = "SELECT count(*) AS n FROM statuses"


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses with and without media."""
    return profile.class_balance(_posts(spark, data_dir))


CLASS_BALANCE_SQL = f"WITH {STATUS_POSTS} SELECT has_media, count(*) AS n FROM posts GROUP BY has_media"


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of author id and post id."""
    return profile.numeric_profile(_posts(spark, data_dir), ["user_id", "id"])


NUMERIC_PROFILE_SQL = f"""
WITH {STATUS_POSTS},
pivots AS (SELECT min(user_id) AS pu, min(id) AS pi FROM posts)
SELECT 'user_id' AS column_name, count(user_id) AS n, avg(user_id::HUGEINT)::DOUBLE AS mean,
       stddev_samp((user_id::HUGEINT - pu)::DOUBLE) AS stddev, min(user_id) AS min_value, max(user_id) AS max_value
FROM posts, pivots
UNION ALL
SELECT 'id', count(id), avg(id::HUGEINT)::DOUBLE, stddev_samp((id::HUGEINT - pi)::DOUBLE), min(id), max(id)
FROM posts, pivots
"""


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` posts by id."""
    return post_ops.preview(_posts(spark, data_dir), n)


PREVIEW_SQL = f"WITH {STATUS_POSTS} {_POST_SELECT} ORDER BY id LIMIT 20"


def window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status's five-minute window."""
    return windows.assign_window(_posts(spark, data_dir))


WINDOW_ASSIGN_SQL = f"""
WITH {STATUS_POSTS}
SELECT id, created_at,
       make_timestamp((epoch_us(created_at) // 300000000) * 300000000) AS window_start,
       make_timestamp((epoch_us(created_at) // 300000000) * 300000000 + 300000000) AS window_end
FROM posts
"""


def window_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, geotagged posts and media posts per five-minute window."""
    return windows.window_post_counts(_posts(spark, data_dir))


WINDOW_POST_COUNTS_SQL = f"""
WITH {STATUS_POSTS},
w AS (SELECT *, (epoch_us(created_at) // 300000000) * 300000000 AS ws FROM posts)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end,
       count(*) AS n, count(*) FILTER (WHERE latitude IS NOT NULL) AS n_geotagged,
       count(*) FILTER (WHERE has_media) AS n_media
FROM w GROUP BY ws
"""


def late_posts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, the statuses that arrived more than ten minutes after creation."""
    return windows.late_posts_per_window(read_statuses(spark, data_dir))


LATE_POSTS_PER_WINDOW_SQL = """
WITH t AS (
  SELECT TRY_CAST(timestamp_ms AS BIGINT) * 1000 AS cu, epoch_us(received_at) AS ru FROM statuses
), w AS (SELECT *, (cu // 300000000) * 300000000 AS ws, (ru - cu) / 1e6 AS delay FROM t WHERE cu IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, count(*) AS n, count(*) FILTER (WHERE delay > 600) AS n_late,
       max(delay)::DOUBLE AS max_delay_s
FROM w GROUP BY ws
"""


def sample_random(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Unseeded 10% sample of statuses."""
    sampled = sampling.sample_random(read_statuses(spark, data_dir), fraction)
    return sampled.select("id", F.col("user.id").alias("user_id"), "text")


def sample_seeded(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Repeatable sample of a fraction of the posts."""
    sampled = sampling.sample_seeded(_posts(spark, data_dir), fraction, seed)
    return sampled.select("id", "user_id", "text", "has_media")


def train_test_split(
    spark: SparkSession, data_dir: str, weights: tuple[float, float] = (0.7, 0.3), seed: int = 1
) -> DataFrame:
    """Every labelled post with its side, ``train`` or ``test``."""
    labelled = post_ops.labelled_text(_posts(spark, data_dir))
    return sampling.with_side(labelled, weights, ("train", "test"), seed)


def status_dedup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the replay-safe post table, one row for each status id, and return it."""
    target = target or scratch_path(spark, "latest-posts")
    post_ops.latest_posts(read_statuses(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


STATUS_DEDUP_SQL = f"""
WITH latest AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS k FROM statuses)
SELECT "user".id AS user_id, id, text,
       CASE WHEN coordinates.coordinates[1] IS NOT NULL AND coordinates.coordinates[2] IS NOT NULL
            THEN {{'latitude': coordinates.coordinates[2], 'longitude': coordinates.coordinates[1]}} END AS location,
       coalesce(len(entities.media), 0) > 0 AS has_media,
       coalesce(make_timestamp(TRY_CAST(timestamp_ms AS BIGINT) * 1000), timezone('UTC', received_at)) AS created_at,
       received_at
FROM latest WHERE k = 1
"""


def author_activity(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Posts, geotagged and media share of every author, and their share of the cell they post from most."""
    return authors.activity_by_author(_posts(spark, data_dir), n)


def home_cell_map(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Map all posts: those without a location count in the cell where their author usually posts."""
    counted = authors.author_cells(_posts(spark, data_dir), n).checkpoint()
    lost = authors.home_cells(counted).where("home IS NULL").agg(F.coalesce(F.sum("nowhere"), F.lit(0))).first()[0]
    log.info("%d posts have no cell", lost)
    return authors.map_with_homes(counted, n)


HOME_CELL_MAP_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3},
places AS (SELECT user_id, geohash, count(*) AS c FROM located GROUP BY ALL),
homes AS (
  SELECT user_id, geohash FROM places WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY c DESC, geohash) = 1
),
authors AS (SELECT user_id, count(*) AS n FROM posts GROUP BY user_id),
parts AS (
  SELECT geohash, c AS c_located, 0 AS c_placed FROM places
  UNION ALL
  SELECT geohash, 0, n - (SELECT sum(c) FROM places p WHERE p.user_id = homes.user_id) FROM homes JOIN authors USING (user_id)
)
SELECT geohash, sum(c_located)::BIGINT AS c_located, sum(c_placed)::BIGINT AS c_placed,
       sum(c_located + c_placed)::BIGINT AS c
FROM parts GROUP BY geohash
"""


def regional_words(spark: SparkSession, data_dir: str, n: int = 3, k: int = 10) -> DataFrame:
    """The words that mark each cell: used by more of its authors than expected from all authors."""
    return authors.regional_words(_posts(spark, data_dir), n, k)


REGIONAL_WORDS_SQL = f"""
WITH {STATUS_POSTS}, {CELLS3},
placed AS (SELECT user_id, geohash, text FROM located WHERE user_id IS NOT NULL),
used AS (
  SELECT DISTINCT user_id, geohash, unnest(string_split_regex(lower(text), '[ \\t\\n\\x0B\\f\\r]+')) AS word FROM placed
),
in_cell AS (SELECT geohash, count(DISTINCT user_id) AS m FROM placed GROUP BY geohash),
anywhere AS (SELECT word, count(DISTINCT user_id) AS a FROM used GROUP BY word),
words AS (SELECT geohash, word, count(*) AS authors FROM used WHERE word <> '' GROUP BY ALL),
expected AS (
  SELECT geohash, word, authors, m * a / (SELECT count(DISTINCT user_id) FROM placed) AS expected
  FROM words JOIN in_cell USING (geohash) JOIN anywhere USING (word)
)
SELECT *, authors * ln(authors / expected) AS score FROM expected
QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY score DESC, word) <= 10
"""


def impossible_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors whose next post is farther away than anyone can travel in the time between."""
    return movement.impossible_journeys(post_ops.latest_posts(read_statuses(spark, data_dir)))


IMPOSSIBLE_JOURNEYS_SQL = f"""
WITH newest AS (SELECT id, max(received_at) AS received_at FROM statuses GROUP BY id),
latest AS (SELECT DISTINCT ON (s.id) s.* FROM statuses s JOIN newest USING (id, received_at)),
{STATUS_POSTS.replace("FROM statuses s", "FROM latest s")},
steps AS (
  SELECT user_id, id, latitude, longitude, created_at, lag(id) OVER steps AS previous_id,
         lag(latitude) OVER steps AS from_latitude, lag(longitude) OVER steps AS from_longitude,
         epoch_us(created_at) - lag(epoch_us(created_at)) OVER steps AS us
  FROM posts
  WHERE user_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  WINDOW steps AS (PARTITION BY user_id ORDER BY created_at, id)
),
measured AS (
  SELECT user_id, previous_id, id,
         2 * 6371.0::DOUBLE * asin(sqrt(least(1, sin(radians(latitude - from_latitude) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(from_latitude)) * sin(radians(longitude - from_longitude) / 2) ^ 2))) AS km,
         us / 3600000000.0::DOUBLE AS hours
  FROM steps WHERE previous_id IS NOT NULL
)
SELECT * FROM measured WHERE km > 100 AND km > 1000 * hours
"""
