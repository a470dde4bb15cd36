"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    return v


def normalized(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is not None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_matches(df, sql: str, source_dir: str, digits: int = 6) -> None:
    columns, expected = duckdb_rows(sql, source_dir)
    assert df.columns == columns, f"columns differ: {df.columns} vs {columns}"
    got = normalized(df.collect(), digits)
    want = normalized(expected, digits)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
