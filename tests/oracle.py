"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, *folders: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every ``<name>.parquet`` in ``folders`` registered as view ``name``."""
    con = duckdb.connect()
    for path in sorted(p for folder in folders for p in glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return float(f"{f:.11g}")
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return str(v)


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else "") for x in row)


def assert_same_rows(df, sql: str, *folders: str, max_show: int = 10) -> None:
    """Assert the Spark DataFrame and the SQL return the same columns and bag of rows."""
    cols, expected = duckdb_rows(sql, *folders)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    if got != want:
        extra = sorted((got - want).elements(), key=_key)[:max_show]
        missing = sorted((want - got).elements(), key=_key)[:max_show]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"only in Spark: {extra}\nonly in SQL: {missing}"
        )
