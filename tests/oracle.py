"""Comparison of a Spark result with an independent DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["acceptance_report", "chargeback_report", "calendar"]


def duckdb_rows(tables_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.sql(f"SELECT {cols} FROM ({sql}) AS q").fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_rows_match(got: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9,
                      columns: list[str] | None = None) -> None:
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = []
    for rg, re_ in zip(g, e):
        if not all(_close(a, b, rel, abs_tol) for a, b in zip(rg, re_)):
            bad.append((rg, re_))
    assert not bad, f"{len(bad)} rows differ; columns {columns}; first: {bad[:3]}"


def assert_matches_sql(df, tables_dir: str, sql: str, columns: list[str] | None = None, **tol) -> None:
    columns = columns or df.columns
    got = [tuple(r) for r in df.select(*columns).collect()]
    expected = duckdb_rows(tables_dir, sql, columns)
    assert_rows_match(got, expected, columns=columns, **tol)
