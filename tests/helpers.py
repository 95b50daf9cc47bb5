"""Shared test helpers: DuckDB over a dataset folder and row comparison."""

from __future__ import annotations

import collections
import glob
import os

import duckdb


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd dataset folders."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> collections.Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return collections.Counter(tuple(row[i] for i in idx) for row in rel.fetchall())


def assert_same_rows(expected: collections.Counter, actual: collections.Counter) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )
