"""Order-insensitive comparison of a Spark result with a DuckDB query that states the expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "pings", "ping_lines", "census", "samples", "dialect_posts", "word_vectors", "corpus_lines", "intents", "intent_rules",
    "chat_sessions", "route_edges", "bn_cpt", "bn_evidence",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data, t + '.parquet')}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same(spark_df, con, sql, places=6):
    got = rows_of_spark(spark_df, places)
    want = rows_of_duck(con, sql, places)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"\n got {a}\nwant {b}"
