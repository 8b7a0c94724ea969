"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("products", "stock_batches", "production_orders", "customer_orders")


def duck_connection(folder: str, tables=TABLES + ("part", "lineitem")):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def run_sql(con, sql: str):
    """Run statements separated by ';' and return the rows of the last one."""
    statements = [s for s in sql.split(";") if s.strip() and not _only_comments(s)]
    for stmt in statements[:-1]:
        con.execute(stmt)
    return con.execute(statements[-1]).fetchall()


def _only_comments(stmt: str) -> bool:
    return all(line.strip().startswith("--") or not line.strip() for line in stmt.splitlines())


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    return value


def as_multiset(rows):
    return Counter(tuple(norm(v) for v in row) for row in rows)


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(r))
    return out


def assert_same_rows(spark_df, expected_rows, limit: int = 10):
    got = as_multiset(spark_rows(spark_df))
    want = as_multiset(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:limit]}; extra e.g. {list(extra)[:limit]}")
