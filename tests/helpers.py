"""Shared test helpers: DuckDB views over a data folder and order-insensitive result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = ("trip_records", "zone_lookup", "spark_event_log", "storage_files", "run_ledger")


def data_root() -> Path:
    """The folder holding the sf0.001, sf0.01 and sf0.1 data folders, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the test data folders")
    return Path(root)


def duck(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``data_dir``."""
    con = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan") if math.isnan(v) else (2, f"{v:.6g}"))
        elif isinstance(v, (int, bool)):
            key.append((2, f"{v:020d}" if v >= 0 else f"-{-v:020d}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            key.append((2, v.isoformat()))
        else:
            key.append((2, repr(v)))
    return key


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


_DUCK_TO_SPARK = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
    "VARCHAR[]": "array<string>",
}


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def duck_types(con, sql: str) -> list[str]:
    """Spark type names of the SQL result columns (DuckDB types outside the map are returned as is)."""
    rel = con.sql(sql)
    return [_DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    """Multiset equality of two row lists, floats compared with a relative tolerance."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{label}: row width {len(ra)} vs {len(re_)}"
        assert all(_close(x, y) for x, y in zip(ra, re_)), f"{label}: row {i} differs:\n {ra}\n {re_}"


def assert_matches_sql(df, con, sql: str, label: str = "") -> None:
    """The Spark result has the SQL result's column names and the same multiset of rows."""
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols, f"{label}: columns {df.columns} vs {cols}"
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert spark_types == duck_types(con, sql), f"{label}: types {spark_types} vs {duck_types(con, sql)}"
    assert_same_rows(rows_of_spark(df), expected, label)
