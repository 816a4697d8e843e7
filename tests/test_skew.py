"""Hot keys: one key holding a third of all rows is combined map-side, and results stay exact.

The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marginflow.operators import dedup, marketplace


def hot_orders(spark, rows: int = 30_000):
    base = dt.datetime(2024, 1, 1)
    df = spark.range(rows).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).alias("id"),
        (F.lit(base) + F.make_dt_interval(secs=F.col("id").cast("decimal(18,6)"))).cast("timestamp_ntz").alias("updated_at"),
        F.concat(F.lit("v"), F.col("id").cast("string")).alias("financial_status"),
    )
    return df.repartition(8)


def test_latest_version_of_a_hot_key_is_exact_and_partial(spark):
    orders = hot_orders(spark)
    latest = dedup.latest_per_key(orders, ["id"], "updated_at")
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan
    rows = {r["id"]: r for r in latest.collect()}
    expected_hot = orders.filter("id = 1").agg(F.max("updated_at")).first()[0]
    assert rows[1]["updated_at"] == expected_hot
    assert len(rows) == 20_000


def test_frequent_sku_counts_with_a_hot_sku(spark):
    shipments = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("s"), (F.col("id") % 500).cast("string"))).alias("sku")
    ).repartition(8)
    got = {r["sku"]: r["lines_estimate"] for r in marketplace.approx_top_skus(shipments).collect()}
    assert got["HOT"] == 10_000
    assert all(v >= 300 for v in got.values())
