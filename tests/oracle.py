"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    if data_dir not in _cache:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _cache[data_dir] = con
    return _cache[data_dir]


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (2, float(f"{value:.9g}"))
    if isinstance(value, decimal.Decimal):
        return (2, float(f"{float(value):.15g}")) if value == value.to_integral_value() and abs(value) > 10**15 else (3, value.normalize())
    if isinstance(value, int):
        return (3, decimal.Decimal(value))
    if isinstance(value, dt.datetime):
        return (4, value.replace(tzinfo=None))
    if isinstance(value, dt.date):
        return (5, value)
    if isinstance(value, (list, tuple)):
        return (6, tuple(_norm(v) for v in value))
    return (7, str(value))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(data_dir).execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_matches(df, data_dir: str, sql: str) -> int:
    """Assert equal column names and equal multisets of rows; returns the row count."""
    names, expected = duck_rows(data_dir, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = normalise(spark_rows(df))
    want = normalise(expected)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(want)}; missing {missing}; extra {extra}"
        )
    return len(got)
