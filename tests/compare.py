"""Comparing a Spark result with DuckDB's answer to reference SQL, as multisets."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("statuses", "status_lines", "archive_windows", "media_scores")


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def multiset(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(expected)
    assert len(got) == len(want)
    if got != want:
        missing = [r for r in want if r not in set(got)][:3]
        extra = [r for r in got if r not in set(want)][:3]
        raise AssertionError(f"results differ; missing {missing}; unexpected {extra}")
