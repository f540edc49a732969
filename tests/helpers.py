"""Comparison helpers: run reference SQL in DuckDB and compare row multisets."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os

import duckdb

TABLES = ("purchases", "purchase_log", "network_blocks", "locations", "category_list", "product_list")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(tables_dir, name)}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6e}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return str(a) == str(b)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Equal as multisets; floats compared with a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)), f"{x} != {y}"


def assert_matches_sql(df, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    cols, expected = duck_rows(tables_dir, sql)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, rel)


def plan_text(df) -> str:
    """The physical plan as printed by ``explain``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
