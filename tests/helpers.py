"""Comparison of Spark results with DuckDB check SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["trades", "trade_feed", "trade_lines", "anchor_tokens"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", Decimal(v).normalize())
    return ("v", v)


def _sort_key(row):
    return tuple((k, "" if v is None else str(v)) for k, v in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == "f" or b[0] == "f":
        x, y = float(a[1]), float(b[1])
        if math.isnan(x) and math.isnan(y):
            return True
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return False


def rows_of(records, columns):
    return sorted([tuple(_norm(r[c]) for c in columns) for r in records], key=_sort_key)


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None, limit_report: int = 5):
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want = rows_of([dict(zip(names, r)) for r in rel.fetchall()], columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit_report]}"
