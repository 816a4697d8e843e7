"""Marketplace order, state and approximate reports from the shipment report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.config import DEFAULT_UTC_OFFSET_HOURS
from marginflow.functions.expressions import local_date, month_start, ratio, week_start, z
from marginflow.schemas import MONEY, MONEY_SUM
from marginflow.session import materialize


def marketplace_orders(shipments: DataFrame, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """Orders rolled up from de-duplicated shipment lines (pass ``shipments_dedup`` output)."""
    return (
        shipments.filter(F.col("amazon_order_id").isNotNull())
        .groupBy(F.col("amazon_order_id").alias("order_id"))
        .agg(
            F.min(local_date("purchase_date", utc_offset_hours)).alias("order_date"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity_shipped").cast(T.LongType()).alias("units"),
            F.sum(z("item_price", MONEY)).cast(MONEY_SUM).alias("gross_revenue"),
            F.sum(z("item_promotion_discount", MONEY)).cast(MONEY_SUM).alias("discounts"),
        )
    )


def marketplace_aov_monthly(orders: DataFrame) -> DataFrame:
    """Orders, lines, revenue and AOV per month, measured per order rather than per line."""
    sums = (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("lines").cast(T.LongType()).alias("lines"),
            F.sum("gross_revenue").cast(MONEY_SUM).alias("gross_revenue"),
            F.sum("discounts").cast(MONEY_SUM).alias("discounts"),
        )
    )
    net = (F.col("gross_revenue") - F.col("discounts")).cast(MONEY_SUM)
    return sums.select(
        "month", "orders", "lines", "gross_revenue", "discounts",
        net.alias("net_revenue"), ratio(net, F.col("orders")).alias("aov"),
    )


def marketplace_sales_by_state(shipments: DataFrame, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """Lines, units, gross revenue and distinct orders per (month, destination state)."""
    rows = shipments.filter(F.col("amazon_order_id").isNotNull() & F.col("purchase_date").isNotNull())
    return rows.groupBy(
        month_start(local_date("purchase_date", utc_offset_hours)).alias("month"), "ship_state"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity_shipped").cast(T.LongType()).alias("units"),
        F.sum(z("item_price", MONEY)).cast(MONEY_SUM).alias("gross_revenue"),
        F.count_distinct("amazon_order_id").alias("orders"),
    )


def approx_distinct_orders_daily(
    shipments: DataFrame, rsd: float = 0.01, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS
) -> DataFrame:
    """Exact line count and HyperLogLog++ estimate of distinct orders per business day.

    ``rsd`` is the relative standard deviation of the sketch; at 0.01 an error
    over 5% is a five-sigma event. Sketches merge map-side, so the shuffle
    carries one small register array per (day, partition), never the order ids.
    """
    rows = shipments.filter(F.col("amazon_order_id").isNotNull())
    return rows.groupBy(local_date("purchase_date", utc_offset_hours).alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("amazon_order_id", rsd).alias("orders_estimate"),
    )


def approx_top_skus(shipments: DataFrame, share: float = 0.01) -> DataFrame:
    """SKUs holding at least ``share`` of all shipped lines, with their line counts.

    Counts are combined map-side per SKU, so the shuffle carries one row per
    (SKU, partition) whatever the skew. The per-SKU counts (one row per SKU)
    are stored once in the checkpoint folder and the total is a scalar
    subquery over them, so the shipments are scanned once.
    """
    counts = materialize(shipments.groupBy("sku").agg(F.count(F.lit(1)).alias("lines_estimate")))
    total = counts.select(F.sum("lines_estimate")).scalar()
    return counts.filter(F.col("lines_estimate") >= F.lit(share) * total).select("sku", "lines_estimate")


def approx_order_value_quantiles_monthly(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Order count and approximate median, p90 and p99 of gross revenue per month.

    ``percentile_approx`` keeps a mergeable quantile summary per group with a
    rank error of about 1/accuracy of the group's size.
    """
    q = F.percentile_approx("gross_revenue", [0.5, 0.9, 0.99], accuracy)
    sums = (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    )
    return sums.select(
        "month",
        "orders",
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
        F.col("q")[2].cast(MONEY).alias("p99"),
    )


# Registers of the stored sketches as a power of two: a standard error of 0.8%, in 16 KB at most.
SKETCH_SIZE = 14


def shipped_order_summaries(shipments: DataFrame, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """One row per ship day: the number of lines, and a sketch of the orders that can be merged with other days'."""
    rows = shipments.filter(F.col("amazon_order_id").isNotNull())
    return rows.groupBy(local_date("shipment_date", utc_offset_hours).alias("ship_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("amazon_order_id", F.lit(SKETCH_SIZE)).alias("orders")
    )


def approx_orders_shipped_by_period(summaries: DataFrame) -> DataFrame:
    """Exact lines and estimated distinct orders per week and month, from daily summaries alone.

    An order shipped on several days of a period counts once. An error over 5% is a six-sigma event.
    """
    day = F.col("ship_day")
    periods = F.array(
        F.struct(F.lit("week").alias("period"), week_start(day).alias("period_start")),
        F.struct(F.lit("month").alias("period"), month_start(day).alias("period_start")),
    )
    return summaries.select(F.explode(periods).alias("p"), "lines", "orders").groupBy("p.period", "p.period_start").agg(
        F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders_estimate")
    )
