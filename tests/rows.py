"""Small made-up inputs shared by the tests."""

from __future__ import annotations

import datetime as dt

from post_analytics.schemas import STATUS

T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)


def status(
    id,
    user=7,
    text="hello world",
    coords=(10.0, 20.0),
    media=None,
    ts_ms=None,
    received=T0,
):
    """One status row; ``coords`` is the GeoJSON [longitude, latitude] array or None."""
    coordinates = None if coords is None else ("Point", list(coords) if coords is not ... else None)
    entities = None if media is ... else (None if media is None else [(m, "photo", "u") for m in media],)
    return (id, (user, "name"), text, coordinates, entities, ts_ms, received)


def statuses(spark, rows):
    return spark.createDataFrame(rows, STATUS)
