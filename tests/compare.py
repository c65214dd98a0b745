"""Comparing Spark results with SQL statements run on DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta, timezone

import duckdb
import pandas as pd

TABLES = [
    "leagues",
    "accounts",
    "champion_mastery",
    "general_match",
    "players_match",
    "teams_match",
    "player_challenges_match",
    "match_payloads",
    "ladder_payloads", "summoner_payloads", "mastery_payloads", "history_payloads",
    "champion_info",
    "item_info",
    "rune_info", "catalog_payloads",
]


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
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, pd.Timedelta):
        return v.to_pytimedelta()
    if isinstance(v, timedelta):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _sortable(x):
    if isinstance(x, float):
        return float(f"{x:.6g}")
    return x


def _kind(x) -> str:
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return "number"
    return type(x).__name__


def _key(row: tuple) -> tuple:
    return tuple((x is not None, _kind(x), _sortable(x) if x is not None else 0) for x in row)


def _same(g, e) -> bool:
    if isinstance(g, float) or isinstance(e, float):
        if g is None or e is None:
            return g is e
        return math.isclose(float(g), float(e), rel_tol=1e-9, abs_tol=1e-9)
    return g == e


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The Spark result and the SQL statement hold the same multiset of rows."""
    cols, expected = rows_of_duck(con, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected), (len(got), len(expected))
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert len(g) == len(e) and all(_same(a, b) for a, b in zip(g, e)), (g, e)


def sorted_rows(df) -> list[tuple]:
    """The rows of a Spark result in a total order that tolerates NULLs."""
    return sorted(rows_of_spark(df), key=_key)
