"""Comparison helpers for tests: DuckDB views over Parquet tables, and row normalisation."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb


def duck(folder: str, names: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def as_multiset(rows) -> list[tuple]:
    return sorted(norm_rows(rows), key=sort_key)
