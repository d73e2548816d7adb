"""Landed status JSON: one line per status, as a collector writes it.

Lines are parsed with a declared schema (never inferred). A line yields a
status only when it is a JSON object with an integer ``id`` and an integer
``user.id``; anything else (empty, cut short, NUL-prefixed, delete or limit
notices, missing ids) yields none and goes to the quarantine with a reason.
Parsing is a projection, so the same functions serve batch replays and
streams, and any source with a string ``value`` column (a message queue's
payload cast to text, for instance); ``path`` and ``line_no`` are carried
through when the source has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from post_analytics.functions.status import (
    created_at_text_to_timestamp,
    epoch_ms_text_to_timestamp,
    has_media_flag,
    location_from_coordinates,
)
from post_analytics.schemas import STATUS_JSON

STATUS_COLUMNS = [
    "path",
    "line_no",
    "id",
    "user_id",
    "screen_name",
    "text",
    "coordinates",
    "media_ids",
    "timestamp_ms",
]


# Lines must be JSON as its standard has it, which Spark's parser does not ask for by itself.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

DELETE_JSON = "delete struct<status: struct<id: bigint>>"


def with_parsed(
    lines: DataFrame, value: str = "value", out: str = "status", schema: StructType = STATUS_JSON
) -> DataFrame:
    """Add the parsed JSON struct of each line; null unless the whole line is one JSON object.

    The line is read as the only element of an array, which shows any text after the object.
    """
    listed = F.from_json(F.concat(F.lit("["), F.col(value), F.lit("]")), ArrayType(schema), STRICT_JSON)
    # Spark parses a plain column again for every use of it in a filter, but a generated one only once.
    parsed = lines.select("*", F.explode(F.array(listed)).alias("__listed"))
    return parsed.withColumn(out, F.when(F.size("__listed") == 1, F.get("__listed", 0))).drop("__listed")


def is_status(parsed: str = "status") -> Column:
    """True for parsed lines with an integer ``id`` and ``user.id``."""
    s = F.col(parsed)
    return s.isNotNull() & s["id"].isNotNull() & s["user"]["id"].isNotNull()


def status_rows(parsed_lines: DataFrame, parsed: str = "status") -> DataFrame:
    """Typed status rows of the lines that are statuses."""
    s = F.col(parsed)
    path = F.col("path") if "path" in parsed_lines.columns else F.lit(None).cast("string")
    line_no = F.col("line_no") if "line_no" in parsed_lines.columns else F.lit(None).cast("long")
    return parsed_lines.where(is_status(parsed)).select(
        path.alias("path"),
        line_no.alias("line_no"),
        s["id"].alias("id"),
        s["user"]["id"].alias("user_id"),
        s["user"]["screen_name"].alias("screen_name"),
        s["text"].alias("text"),
        s["coordinates"]["coordinates"].alias("coordinates"),
        s["entities"]["media"]["id"].alias("media_ids"),
        s["timestamp_ms"].try_cast("bigint").alias("timestamp_ms"),
    )


def parse_status_lines(lines: DataFrame) -> DataFrame:
    """One typed row per landed line that is a status (repeated lines give repeated rows)."""
    return status_rows(with_parsed(lines))


def deleted_ids(lines: DataFrame) -> DataFrame:
    """The distinct status ids (``id``) that the lines' delete notices name; other lines name none."""
    notices = with_parsed(lines, out="notice", schema=StructType.fromDDL(DELETE_JSON))
    return notices.select(F.col("notice.delete.status.id").alias("id")).where("id IS NOT NULL").distinct()


def reject_reason(value: str = "value", parsed: str = "status") -> Column:
    """A short cause for a line that yields no status."""
    v, s = F.col(value), F.col(parsed)
    return (
        F.when(v.isNull() | (F.trim(v) == ""), F.lit("empty line"))
        .when(s.isNull() & ~F.ltrim(v).startswith("{"), F.lit("not a JSON object"))
        .when(s.isNull(), F.lit("not valid JSON or cut short"))
        .when(v.contains('"delete"') & s["id"].isNull(), F.lit("delete notice"))
        .when(v.contains('"limit"') & s["id"].isNull(), F.lit("limit notice"))
        .when(
            s["id"].isNull() & s["user"].isNull() & s["text"].isNull() & s["created_at"].isNull(),
            F.lit("not valid JSON or cut short"),
        )
        .when(s["id"].isNull(), F.lit("missing or non-integer id"))
        .otherwise(F.lit("missing or non-integer user.id"))
    )


def reject_status_lines(lines: DataFrame) -> DataFrame:
    """Lines that yield no status, unchanged, with a short reason."""
    parsed = with_parsed(lines)
    return parsed.where(~is_status()).select("path", "line_no", "value", reject_reason().alias("reason"))


def lines_to_posts(lines: DataFrame) -> DataFrame:
    """Post records of the status lines, with ``created_at`` from ``timestamp_ms`` or the text date."""
    parsed = with_parsed(lines)
    s = F.col("status")
    created = F.coalesce(
        epoch_ms_text_to_timestamp(s["timestamp_ms"]), created_at_text_to_timestamp(s["created_at"])
    )
    return parsed.where(is_status()).select(
        s["user"]["id"].alias("user_id"),
        s["id"].alias("id"),
        s["text"].alias("text"),
        location_from_coordinates(s["coordinates"]["coordinates"]).alias("location"),
        has_media_flag(s["entities"]["media"]).alias("has_media"),
        created.alias("created_at"),
    )


def read_landed_text(spark: SparkSession, path: str) -> DataFrame:
    """Landed ``.jsonl`` files as ``(path, value)`` lines, for replays of a landing zone."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), "value")


def stream_landed_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed ``.jsonl`` files as a stream of ``(path, value)`` lines; each new file is read once."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(F.col("_metadata.file_path").alias("path"), "value")
