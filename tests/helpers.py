"""Shared test helpers: DuckDB views over an extract folder and row comparison."""

from __future__ import annotations

import math

import duckdb

from crashlens import schema as S


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in S.ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def as_bag(rows) -> list[tuple]:
    return sorted(normalise(rows), key=repr)


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    got = normalise(df.collect())
    rel = con.sql(sql)
    exp = normalise(rel.fetchall())
    assert df.columns == list(rel.columns)
    if ordered:
        assert got == exp
    else:
        assert as_bag(got) == as_bag(exp)
