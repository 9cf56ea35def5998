"""Compare a Spark result with a DuckDB statement over the same landing tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("txn_landing", "catalog_landing", "landing_files", "lineitem", "orders", "part", "documents")


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_key(x) for x in v))
    if hasattr(v, "isoformat"):
        return (3, v.isoformat())
    return (4, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    g = sorted(got, key=lambda r: tuple(_key(x) for x in r))
    w = sorted(want, key=lambda r: tuple(_key(x) for x in r))
    return len(g) == len(w) and all(
        len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(g, w))
