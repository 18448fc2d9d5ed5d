"""Helpers shared by the tests: DuckDB views over a table folder and row comparison."""

from __future__ import annotations

import math

import duckdb

from lapforge.sources.tables import TABLE_NAMES


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def assert_matches_sql(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The DataFrame equals the SQL result as a bag of rows, with the same column names."""
    ref = con.sql(sql)
    assert df.columns == ref.columns
    expected = sorted((tuple(_norm(x) for x in r) for r in ref.fetchall()), key=repr)
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
