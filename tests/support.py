"""Helpers to compare query results row by row."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["txn_records", "wire_feed", "ledger_lines", "report_files"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _key(row):
    return tuple((v is None, "" if v is None else (str(v) if not isinstance(v, (int, float, Decimal)) else v))
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) and math.isnan(b):
            return True
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a == b
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, label: str = ""):
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"{label}: row {i} width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y), f"{label}: row {i} col {j}: {x!r} != {y!r}\n  got {a}\n  want {e}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]
