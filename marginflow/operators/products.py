"""Storefront product (SKU) reports built on the costed order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.functions.expressions import month_start, ratio, z
from marginflow.operators import dedup, staging
from marginflow.schemas import MONEY_SUM


def _line_revenue() -> F.Column:
    return (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM)


def sku_daily_sales(lines: DataFrame) -> DataFrame:
    """Units, line revenue and cost of goods per (business day, SKU); NULL groups kept."""
    return lines.groupBy("order_date", "sku").agg(
        z(F.sum("quantity"), T.LongType()).alias("units"),
        z(F.sum(_line_revenue()), MONEY_SUM).alias("revenue"),
        z(F.sum("line_cogs"), MONEY_SUM).alias("cogs"),
    )


def top_skus_monthly(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` SKUs with the highest line revenue in each month (ties by SKU code point).

    Lines are first reduced to one row per (month, SKU) with a partial
    aggregate; the ranking window then sorts only a month's distinct SKUs.
    """
    per_sku = (
        lines.filter(F.col("order_date").isNotNull() & F.col("sku").isNotNull())
        .groupBy(month_start("order_date").alias("month"), "sku")
        .agg(
            z(F.sum(_line_revenue()), MONEY_SUM).alias("revenue"),
            z(F.sum("quantity"), T.LongType()).alias("units"),
        )
    )
    w = Window.partitionBy("month").orderBy(F.desc("revenue"), F.col("sku").cast("binary"))
    ranked = per_sku.withColumn("sku_rank", F.row_number().over(w).cast(T.IntegerType()))
    return ranked.filter(F.col("sku_rank") <= k).select("month", "sku_rank", "sku", "revenue", "units")


def sku_margin_monthly(lines: DataFrame) -> DataFrame:
    """Revenue, cost of goods, gross margin and margin percent per (month, SKU)."""
    sums = (
        lines.filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"), "sku")
        .agg(
            z(F.sum(_line_revenue()), MONEY_SUM).alias("revenue"),
            z(F.sum("line_cogs"), MONEY_SUM).alias("cogs"),
        )
    )
    margin = (F.col("revenue") - F.col("cogs")).cast(MONEY_SUM)
    return sums.select(
        "month",
        "sku",
        "revenue",
        "cogs",
        margin.alias("gross_margin"),
        ratio(margin * 100, F.col("revenue")).alias("margin_pct"),
    )


def sku_cost_coverage(lines: DataFrame, sku_costs: DataFrame) -> DataFrame:
    """Sold SKUs with line and unit counts, flagged by whether the price list costs them."""
    sold = lines.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"),
        z(F.sum("quantity"), T.LongType()).alias("units"),
    )
    known = sku_costs.select(F.col("sku").alias("cost_sku")).distinct()
    joined = sold.join(known, sold["sku"] == known["cost_sku"], "left")
    return joined.select("sku", "lines", "units", F.col("cost_sku").isNotNull().alias("has_cost"))


def sku_pair_affinity(shop_orders: DataFrame) -> DataFrame:
    """Pairs of storefront SKUs bought together, and how much more often than by chance.

    Baskets are the current, paid orders. Equal baskets are counted first, so pairs are formed
    once per distinct set of SKUs rather than once per order.
    """
    used = ("cancelled_at", "financial_status", "line_items")
    items = F.transform(staging.parsed_line_items(), lambda item: item["sku"])
    skus = F.array_sort(F.array_distinct(F.filter(items, lambda sku: sku.isNotNull() & (sku != ""))))
    baskets = (
        staging.paid_orders(dedup.orders_latest_version(shop_orders, used))
        .select(skus.alias("skus"))
        .filter(F.size("skus") > 0)
        .groupBy("skus")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    single = baskets.select(F.explode("skus").alias("sku"), "n").groupBy("sku").agg(F.sum("n").alias("baskets"))
    # The first SKU of a pair, then each one behind it: no row ever holds all pairs of a basket.
    firsts = baskets.select("skus", "n", F.posexplode("skus").alias("at", "sku_a"))
    later = F.slice("skus", F.col("at") + 2, F.size("skus"))
    both = firsts.select("sku_a", F.explode(later).alias("sku_b"), "n").groupBy("sku_a", "sku_b").agg(F.sum("n").alias("baskets_both"))
    total = baskets.agg(F.sum("n").alias("total"))
    lift = F.col("baskets_both") * F.col("total") / (F.col("baskets_a") * F.col("baskets_b"))
    return (
        both.join(single.select(F.col("sku").alias("sku_a"), F.col("baskets").alias("baskets_a")), "sku_a")
        .join(single.select(F.col("sku").alias("sku_b"), F.col("baskets").alias("baskets_b")), "sku_b")
        .withColumn("total", total.scalar())
        .select("sku_a", "sku_b", "baskets_both", "baskets_a", "baskets_b", lift.cast("double").alias("lift"))
    )
