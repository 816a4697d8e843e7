"""Helpers to compare Spark results with DuckDB results as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

FEEDS = ("shop_orders", "shop_refunds", "marketplace_shipments", "ad_insights", "ads", "ad_creatives", "sku_costs",
         "marketplace_settlements", "marketplace_sku_costs", "ad_spend_plan")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def norm(v, float_digits: int = 9):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, float_digits)
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v).normalize()
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly sql ({sum((b - a).values())}): {only_b}"
