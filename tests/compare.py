"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("accounts", "follow_edges", "posts", "post_likes", "topics", "goal_log",
          "wearable_records", "login_log", "chat_messages", "social_log", "flag_list",
          "app_log_lines", "published_recs", "position_log")


def data_dir(sf: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    res = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res), key=repr)


def assert_same(df, con, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql, df.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
