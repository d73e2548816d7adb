"""Batch jobs over landed status lines: parse, and quarantine the rest."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from post_analytics.session import scratch_path
from post_analytics.sources import landing
from post_analytics.sources.tables import read_status_lines

log = logging.getLogger("post_analytics")


def parse_status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed status rows of all landed lines that are statuses."""
    return landing.parse_status_lines(read_status_lines(spark, data_dir))


PARSE_STATUS_LINES_SQL = """
WITH v AS (SELECT path, line_no, value FROM status_lines WHERE json_valid(value)),
j AS (SELECT path, line_no, value::JSON AS j FROM v WHERE json_type(value::JSON) = 'OBJECT')
SELECT path, line_no, (j->>'$.id')::BIGINT AS id, (j->>'$.user.id')::BIGINT AS user_id,
       j->>'$.user.screen_name' AS screen_name, j->>'$.text' AS text,
       CASE WHEN json_type(j, '$.coordinates.coordinates') = 'ARRAY'
            THEN (j->'$.coordinates.coordinates')::DOUBLE[] END AS coordinates,
       CASE WHEN json_type(j, '$.entities.media') = 'ARRAY'
            THEN list_transform((j->'$.entities.media')::JSON[], lambda m: (m->>'$.id')::BIGINT) END AS media_ids,
       TRY_CAST(j->>'$.timestamp_ms' AS BIGINT) AS timestamp_ms
FROM j
WHERE json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.user.id') IN ('UBIGINT', 'BIGINT')
"""


@dataclass
class Quarantine:
    rejected: DataFrame
    count: int
    path: str


def quarantine(lines: DataFrame, target: str) -> Quarantine:
    """Write the lines that yield no status to ``target`` and count them."""
    spark = lines.sparkSession
    landing.reject_status_lines(lines).write.mode("overwrite").parquet(target)
    stored = spark.read.parquet(target)
    count = stored.count()
    log.info("quarantined %d landed lines in %s", count, target)
    return Quarantine(stored, count, target)


def reject_status_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Quarantine table of landed lines that are not statuses (in a new shared folder by default)."""
    return quarantine(read_status_lines(spark, data_dir), target or scratch_path(spark, "quarantine")).rejected
