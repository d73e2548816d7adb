"""Expressions that read the fields of a raw status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_from_coordinates(coordinates: Column | str) -> Column:
    """``struct(latitude, longitude)`` from a GeoJSON ``[longitude, latitude]`` array.

    Null unless the array's first two elements exist and are non-null. Values
    are not range-checked here; the geohash does that.
    """
    arr = _col(coordinates)
    lon = F.get(arr, 0)
    lat = F.get(arr, 1)
    return F.when(
        lat.isNotNull() & lon.isNotNull(),
        F.struct(lat.alias("latitude"), lon.alias("longitude")),
    )


def is_located(coordinates: Column | str) -> Column:
    """True when the coordinate array yields a location (see above)."""
    arr = _col(coordinates)
    return F.coalesce(F.get(arr, 0).isNotNull() & F.get(arr, 1).isNotNull(), F.lit(False))


def has_media_flag(media: Column | str) -> Column:
    """True exactly when the media list is non-null and non-empty."""
    return F.coalesce(F.size(_col(media)) > 0, F.lit(False))


def epoch_ms_text_to_timestamp(text: Column | str) -> Column:
    """Timestamp from epoch milliseconds written as text; null if not a whole number or outside the years 1 to 9999."""
    ms = _col(text).try_cast("bigint")
    return F.timestamp_millis(F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), ms))


def created_at_from(timestamp_ms: Column | str, fallback: Column | str | None = None) -> Column:
    """Creation time: ``timestamp_ms`` as epoch milliseconds, else ``fallback``."""
    ts = epoch_ms_text_to_timestamp(timestamp_ms)
    return ts if fallback is None else F.coalesce(ts, _col(fallback))


def created_at_text_to_timestamp(text: Column | str) -> Column:
    """Parse the status ``created_at`` text, e.g. ``Mon Mar 02 00:29:16 +0000 2026``.

    The weekday is redundant and is dropped before parsing (second precision).
    """
    return F.try_to_timestamp(F.substring(_col(text), 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy"))
