"""Test helpers: table folders, DuckDB views over the tables, result comparison."""

from __future__ import annotations

import math
import os
import tempfile
import time
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["page_creations", "topic_records", "feed_lines"]


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sf: str = "sf0.01") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(
            f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root(sf)}/{t}.parquet')"
        )
    return con


def _norm(v):
    if v is None:
        return ("null", "")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, Decimal):
        return ("f", round(float(v), 9))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return ("m", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("i", v)
    return ("o", v)


def normalized(rows) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, sql: str, sf: str = "sf0.01"):
    """The Spark result equals the DuckDB result of ``sql`` as a multiset."""
    con = duck(sf)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a, b = normalized(got), normalized(expected)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
