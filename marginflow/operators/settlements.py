"""Marketplace payouts: what was settled against what was shipped, profit per SKU and per day."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.config import DEFAULT_TAX_RATE, DEFAULT_UTC_OFFSET_HOURS, PLATFORM_AMAZON
from marginflow.functions.expressions import local_date, month_start, split_tax, z
from marginflow.operators.dedup import shipments_dedup
from marginflow.operators.finance import with_tax_split
from marginflow.schemas import MONEY, MONEY_SUM


def settlement_lines(marketplace_settlements: DataFrame) -> DataFrame:
    """Each payout line once; reports that load twice repeat their lines exactly."""
    return marketplace_settlements.dropDuplicates(["settlement_id", "line_no"])


def settlement_reconciliation(marketplace_shipments: DataFrame, marketplace_settlements: DataFrame) -> DataFrame:
    """Marketplace orders whose settled sales differ from what was shipped.

    Both sides are summed per order before they meet. Refunds, fees and promotions do not
    count. Orders that balance give no row.
    """
    shipped = (
        shipments_dedup(marketplace_shipments.select("shipment_item_id", "amazon_order_id", "item_price", "shipment_date"))
        .filter(F.col("amazon_order_id").isNotNull())
        .groupBy("amazon_order_id")
        .agg(z(F.sum("item_price"), MONEY_SUM).alias("shipped"), F.max("shipment_date").alias("last_shipment"))
    )
    principal = (
        (F.col("transaction_type") == "Order")
        & (F.col("amount_type") == "ItemPrice")
        & (F.col("amount_description") == "Principal")
    )
    settled = (
        settlement_lines(marketplace_settlements.filter(principal & F.col("amazon_order_id").isNotNull()))
        .groupBy("amazon_order_id")
        .agg(z(F.sum("amount"), MONEY_SUM).alias("settled"))
    )
    status = (
        F.when(F.col("settled").isNull(), "not_settled")
        .when(F.col("shipped").isNull(), "not_shipped")
        .when(F.col("shipped") != F.col("settled"), "amount_differs")
    )
    return (
        shipped.join(settled, "amazon_order_id", "full")
        .withColumn("status", status)
        .filter(F.col("status").isNotNull())
        .select(
            "amazon_order_id",
            "status",
            z("shipped", MONEY_SUM).alias("shipped"),
            z("settled", MONEY_SUM).alias("settled"),
            (z("settled", MONEY_SUM) - z("shipped", MONEY_SUM)).cast(MONEY_SUM).alias("difference"),
            "last_shipment",
        )
    )


def marketplace_sku_profit_monthly(
    marketplace_settlements: DataFrame,
    marketplace_sku_costs: DataFrame,
    tax_rate: Decimal = DEFAULT_TAX_RATE,
    utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Monthly profit per marketplace SKU after refunds, promotions, fees and product cost.

    Fees charged to the account rather than a SKU are the row without one. Refunded units keep
    their cost of goods. A SKU without a cost row costs 0.
    """
    kind, amount = F.col("amount_type"), F.col("amount")
    order, refund = F.col("transaction_type") == "Order", F.col("transaction_type") == "Refund"

    def total(condition: Column, sign: int = 1) -> Column:
        return (z(F.sum(F.when(condition, amount)), MONEY_SUM) * sign).cast(MONEY_SUM)

    sums = (
        settlement_lines(marketplace_settlements)
        .groupBy(month_start(local_date("posted_at", utc_offset_hours)).alias("month"), "sku")
        .agg(
            z(F.sum(F.when(order & (kind == "ItemPrice"), F.col("quantity_purchased"))), T.LongType()).alias("units"),
            total(order & (kind == "ItemPrice")).alias("sales"),
            total(refund & (kind == "ItemPrice"), -1).alias("returns"),
            total(kind == "Promotion", -1).alias("promotions"),
            total(kind.isin("ItemFees", "AccountFees"), -1).alias("fees"),
        )
    )
    costs = marketplace_sku_costs.select(F.col("sku").alias("_sku"), F.col("cost_per_unit").cast(MONEY).alias("_cost"))
    joined = sums.join(costs, F.col("sku") == F.col("_sku"), "left").withColumn(
        "cogs", (F.col("units") * z("_cost", MONEY)).cast(MONEY_SUM)
    )
    ex_tax, _ = split_tax(F.col("sales") - F.col("returns") - F.col("promotions"), tax_rate)
    return joined.select(
        "month", "sku", "units", "sales", "returns", "promotions", "fees", "cogs",
        (ex_tax - F.col("fees") - F.col("cogs")).cast(MONEY_SUM).alias("profit"),
    )


PROFIT_PARTS = ("gross_revenue", "discounts", "returns", "orders", "cogs", "fees", "meta_ad_spend")


def daily_profit(
    daily: DataFrame,
    marketplace_shipments: DataFrame,
    marketplace_settlements: DataFrame,
    marketplace_sku_costs: DataFrame,
    tax_rate: Decimal = DEFAULT_TAX_RATE,
    utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Daily profit per platform: the daily P&L with the marketplace's returns, fees and product cost.

    ``daily`` must count each shipment line once, as this does. Returns and fees belong to the day
    on which they were paid out, so a day with payouts but no sale gets a marketplace row too. All
    parts are added up per day in one aggregation, without joins between the days.
    """

    def part(rows: DataFrame, **values: Column) -> DataFrame:
        kinds = {m: T.LongType() if m == "orders" else MONEY_SUM for m in PROFIT_PARTS}
        return rows.select("date", "platform", *[values.get(m, F.lit(0)).cast(k).alias(m) for m, k in kinds.items()])

    def dated(rows: DataFrame, time: str) -> DataFrame:
        return rows.withColumn("date", local_date(time, utc_offset_hours)).withColumn("platform", F.lit(PLATFORM_AMAZON))

    kind, amount = F.col("amount_type"), F.col("amount")
    refunded = (F.col("transaction_type") == "Refund") & (kind == "ItemPrice")
    payouts = marketplace_settlements.select("settlement_id", "line_no", "posted_at", "transaction_type", "amount_type", "amount")
    lines = marketplace_shipments.select("shipment_item_id", "amazon_order_id", "purchase_date", "sku", "quantity_shipped")
    costs = marketplace_sku_costs.select("sku", F.col("cost_per_unit").cast(MONEY).alias("_cost"))
    parts = [
        part(daily, **{m: F.col(m) for m in PROFIT_PARTS if m != "fees"}),
        part(
            dated(settlement_lines(payouts), "posted_at"),
            returns=F.when(refunded, -amount),
            fees=F.when(kind.isin("ItemFees", "AccountFees"), -amount),
        ),
        part(
            dated(shipments_dedup(lines).filter("amazon_order_id is not null").join(costs, "sku"), "purchase_date"),
            cogs=F.col("quantity_shipped") * F.col("_cost"),
        ),
    ]
    sums = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("date", "platform").agg(
        *[z(F.sum(m), T.LongType() if m == "orders" else MONEY_SUM).alias(m) for m in PROFIT_PARTS]
    )
    profit = F.col("revenue_ex_iva") - F.col("cogs") - F.col("fees") - F.col("meta_ad_spend")
    return with_tax_split(sums, tax_rate).select(
        "date", "platform", "gross_revenue", "discounts", "returns", "net_revenue", "revenue_ex_iva", "iva_collected",
        "orders", "cogs", "fees", "meta_ad_spend", profit.cast(MONEY_SUM).alias("profit"),
    )
