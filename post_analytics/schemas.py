"""Declared schemas. Nothing is inferred at read time."""

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
    ]
)

MEDIA_ENTITY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("media_url", T.StringType()),
    ]
)

COORDINATES = T.StructType(
    [
        T.StructField("type", T.StringType()),
        # Order is longitude, latitude, as in GeoJSON.
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)

ENTITIES = T.StructType([T.StructField("media", T.ArrayType(MEDIA_ENTITY))])

# Raw statuses as the stream client delivers them (the ``statuses`` table).
STATUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user", USER),
        T.StructField("text", T.StringType()),
        T.StructField("coordinates", COORDINATES),
        T.StructField("entities", ENTITIES),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# One landed JSON line. ``timestamp_ms`` is declared as text: the JSON reader
# keeps a number's literal text for a string field, so both spellings parse.
STATUS_JSON = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", USER),
        T.StructField("coordinates", COORDINATES),
        T.StructField("entities", ENTITIES),
        T.StructField("timestamp_ms", T.StringType()),
    ]
)

# Landed lines as stored: file, 1-based line number, raw text.
STATUS_LINE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

LOCATION = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# The post record all analysis works on.
POST = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("location", LOCATION),
        T.StructField("has_media", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# The legacy archive: one directory per window, camel-case names, no time.
LEGACY_WINDOW = T.StructType(
    [
        T.StructField("window_ms", T.LongType()),
        T.StructField("user", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("location", LOCATION),
        T.StructField("hasMedia", T.BooleanType()),
    ]
)

LEGACY_POST = T.StructType([f for f in LEGACY_WINDOW.fields if f.name != "window_ms"])

MEDIA_SCORE = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("probability", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "statuses": STATUS,
    "status_lines": STATUS_LINE,
    "archive_windows": LEGACY_WINDOW,
    "media_scores": MEDIA_SCORE,
}
