"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("links", "vertices", "edge_lines", "state_lines", "topic_pages", "job_args", "saved_ranks")


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, 0) if v is None else (1, v) if isinstance(v, (int, float)) else (2, repr(v))
                 for v in row)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, abs_: float = 1e-12) -> str | None:
    """None when the multisets match (floats within tolerance), else a message."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    for a, b in zip(got, want):
        if len(a) != len(b):
            return f"width {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{a} != {b}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                    return f"{a} != {b}"
            elif x != y:
                return f"{a} != {b}"
    return None
