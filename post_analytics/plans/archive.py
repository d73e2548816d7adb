"""Jobs over the post archive: reading the legacy layout, consolidation,
summaries, the batch backfill of our window archive, and validation."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from post_analytics.operators import archive_checks, profile, sampling
from post_analytics.operators.posts import geotagged, normalize_statuses
from post_analytics.operators.windows import window_end_ms
from post_analytics.plans.sql_fragments import STATUS_POSTS
from post_analytics.session import scratch_path
from post_analytics.sources.archive import (
    LEGACY_COLUMNS,
    compact,
    consolidated_to_posts,
    legacy_windows_to_posts,
    read_window_archive,
    replace_table,
    write_window_archive,
)
from post_analytics.sources.landing import deleted_ids
from post_analytics.sources.tables import read_archive_windows, read_status_lines, read_statuses, table_path

log = logging.getLogger("post_analytics")


def read_legacy_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive window as one table in the current layout, with its window."""
    return legacy_windows_to_posts(read_archive_windows(spark, data_dir))


READ_LEGACY_ARCHIVE_SQL = """
SELECT "user" AS user_id, id, text, location, hasMedia AS has_media,
       NULL::TIMESTAMP AS created_at, window_ms AS window_end_ms
FROM archive_windows
"""


def read_consolidated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consolidated table (the archive without its window) in the current layout."""
    return consolidated_to_posts(read_archive_windows(spark, data_dir))


READ_CONSOLIDATED_POSTS_SQL = """
SELECT "user" AS user_id, id, text, location, hasMedia AS has_media, NULL::TIMESTAMP AS created_at
FROM archive_windows
"""


def _outside(source: str, target: str) -> str:
    """``target``, unless writing there would delete the source."""
    if target.rstrip("/") == source or target.startswith(source + "/"):
        raise ValueError(f"target {target} lies inside its source {source}")
    return target


@dataclass
class Consolidation:
    table: DataFrame
    row_count: int
    path: str


def consolidate(windows: DataFrame, target: str, max_files: int = 100) -> Consolidation:
    """Compact all archive windows into one table of at most ``max_files`` files at ``target``."""
    spark = windows.sparkSession
    count = compact(windows.select(*LEGACY_COLUMNS), target, max_files)
    log.info("consolidated %d posts into %s", count, target)
    return Consolidation(spark.read.parquet(target), count, target)


def consolidate_archive(spark: SparkSession, data_dir: str, target: str | None = None, max_files: int = 100) -> DataFrame:
    """Consolidate the archive windows (to a new shared folder by default) and return the table.

    The target may not lie inside the source: overwriting it would delete
    input that is still being read.
    """
    source = table_path(data_dir, "archive_windows").rstrip("/")
    target = _outside(source, target or scratch_path(spark, "consolidated"))
    return consolidate(read_archive_windows(spark, data_dir), target, max_files).table


CONSOLIDATE_ARCHIVE_SQL = 'SELECT "user", id, text, location, hasMedia FROM archive_windows'


@dataclass
class Summary:
    row_count: int
    sample: DataFrame


def summarise(windows: DataFrame, fraction: float = 0.1) -> Summary:
    """Exact row count and an unseeded sample of the archive."""
    table = windows.select(*LEGACY_COLUMNS)
    count = table.count()
    log.info("archive holds %d posts", count)
    return Summary(count, sampling.sample_random(table, fraction))


def summarise_archive(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """A 10% random sample of the archive for inspection."""
    return summarise(read_archive_windows(spark, data_dir), fraction).sample


def backfill_posts(statuses: DataFrame, target: str) -> DataFrame:
    """Archive the geotagged posts of ``statuses`` by window end at ``target``.

    Returns the stored archive.
    """
    posts = geotagged(normalize_statuses(statuses)).withColumn("window_end_ms", window_end_ms("created_at"))
    write_window_archive(posts, target)
    return read_window_archive(statuses.sparkSession, target)


def archive_posts_by_window(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Backfill the window archive from statuses (to a new shared folder by default)."""
    return backfill_posts(read_statuses(spark, data_dir), target or scratch_path(spark, "window-archive"))


ARCHIVE_POSTS_BY_WINDOW_SQL = f"""
WITH {STATUS_POSTS}
SELECT user_id, id, text, {{'latitude': latitude, 'longitude': longitude}} AS location, has_media, created_at,
       (epoch_ms(created_at) // 300000) * 300000 + 300000 AS window_end_ms
FROM posts WHERE latitude IS NOT NULL
"""


def archive_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct posts, media posts and missing text per archive window."""
    return archive_checks.window_profile(read_archive_windows(spark, data_dir))


ARCHIVE_WINDOW_PROFILE_SQL = """
SELECT window_ms, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE hasMedia) AS n_media, count(*) FILTER (WHERE text IS NULL) AS n_null_text
FROM archive_windows GROUP BY window_ms
"""


def cross_window_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts archived in more than one window."""
    return archive_checks.cross_window_duplicates(read_archive_windows(spark, data_dir))


CROSS_WINDOW_DUPLICATES_SQL = """
SELECT id, count(DISTINCT window_ms) AS n_windows, count(*) AS n_rows,
       min(window_ms) AS first_window_ms, max(window_ms) AS last_window_ms
FROM archive_windows GROUP BY id HAVING count(DISTINCT window_ms) >= 2
"""


def sampled_class_balance(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Class balance of the seeded training sample of the consolidated table."""
    posts = consolidated_to_posts(read_archive_windows(spark, data_dir))
    return profile.class_balance(sampling.sample_seeded(posts, fraction, seed))


@dataclass
class Purge:
    table: DataFrame
    removed: int
    earlier: str | None


def purge(windows: DataFrame, lines: DataFrame, target: str) -> Purge:
    """Put the archive without the posts that delete notices name at ``target``, which may be where ``windows`` come from.

    A named post goes from every window. The purged archive is written beside the
    target and takes its place when it is complete, so a failure on the way leaves the stored
    archive as it is. What it replaces is kept at ``earlier``, for its owner to
    delete. Running the job again removes nothing.
    """
    spark, target = windows.sparkSession, target.rstrip("/")
    before = windows.count()  # from file footers
    made = f"{target}-purged-{uuid.uuid4().hex[:12]}"
    windows.join(deleted_ids(lines), "id", "left_anti").select(windows.columns).write.parquet(made)
    removed = before - spark.read.parquet(made).count()
    earlier = replace_table(spark, made, target)
    log.info("removed %d archived rows of deleted posts; the earlier archive is at %s", removed, earlier)
    return Purge(spark.read.schema(windows.schema).parquet(target), removed, earlier)


def purge_deleted_posts(spark: SparkSession, data_dir: str, target: str | None = None, replace: bool = False) -> DataFrame:
    """Honour the landed delete notices: store the archive without the posts they name, and return it.

    With ``replace``, it takes the place of the stored archive, and all later jobs read it.
    """
    source = table_path(data_dir, "archive_windows").rstrip("/")
    target = source if replace else _outside(source, target or scratch_path(spark, "purged-archive"))
    return purge(read_archive_windows(spark, data_dir), read_status_lines(spark, data_dir), target).table


PURGE_DELETED_POSTS_SQL = """
WITH notices AS (
  SELECT CASE WHEN json_valid(value) THEN value END AS notice FROM status_lines
), named AS (
  SELECT TRY_CAST(notice ->> '$.delete.status.id' AS BIGINT) AS id
  FROM notices WHERE json_type(notice, '$.delete.status.id') IN ('UBIGINT', 'BIGINT')
)
SELECT * FROM archive_windows WHERE id NOT IN (SELECT id FROM named WHERE id IS NOT NULL)
"""
