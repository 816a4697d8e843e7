"""Profit-and-loss reports built from the cleaned sales, refund and ad views.

Every input is aggregated to one row per day *before* it is joined, which keeps
the joins tiny (one row per calendar day) and prevents double counting. The
daily aggregates use partial (map-side) aggregation, so a hot day or a repeated
row never concentrates raw rows in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.config import (
    ALL_PLATFORMS,
    DEFAULT_TAX_RATE,
    DEFAULT_UTC_OFFSET_HOURS,
    PLATFORM_AMAZON,
    PLATFORM_SHOPIFY,
)
from marginflow.functions.expressions import local_date, month_start, ratio, split_tax, week_start, z
from marginflow.operators import staging
from marginflow.schemas import MONEY, MONEY_SUM

PNL_MEASURES = (
    "gross_revenue",
    "discounts",
    "returns",
    "net_revenue",
    "revenue_ex_iva",
    "iva_collected",
    "orders",
    "cogs",
    "meta_ad_spend",
)
DAILY_COLUMNS = ("date", "platform", *PNL_MEASURES)


def _money_sum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY_SUM)


def daily_sales(sales: DataFrame) -> DataFrame:
    """Gross revenue, discounts and row count per order date (NULL date is its own row)."""
    return sales.groupBy(F.col("order_date").alias("date")).agg(
        _money_sum("gross_revenue").alias("gross_revenue"),
        _money_sum("discounts").alias("discounts"),
        F.count(F.lit(1)).alias("orders"),
    )


def daily_total(df: DataFrame, date_col: str, measure: str, alias: str) -> DataFrame:
    """Sum of one measure per date, NULL dates dropped (they can never match a sales day)."""
    return (
        df.filter(F.col(date_col).isNotNull())
        .groupBy(F.col(date_col).alias("date"))
        .agg(_money_sum(measure).alias(alias))
    )


def with_tax_split(df: DataFrame, tax_rate: Decimal) -> DataFrame:
    """Add net revenue (gross less discounts and returns) and its split into revenue and VAT."""
    net = (F.col("gross_revenue") - F.col("discounts") - F.col("returns")).cast(MONEY_SUM)
    df = df.withColumn("net_revenue", net)
    ex_tax, tax = split_tax(F.col("net_revenue"), tax_rate)
    return df.withColumn("revenue_ex_iva", ex_tax).withColumn("iva_collected", tax)


def daily_pnl(
    orders: DataFrame,
    lines: DataFrame,
    refunds: DataFrame,
    shipments: DataFrame,
    insights: DataFrame,
    tax_rate: Decimal = DEFAULT_TAX_RATE,
) -> DataFrame:
    """P&L per (date, platform) that had a sale.

    Storefront days get cost of goods, refunds (by refund date) and ad spend;
    marketplace days carry zeros for all three. Refunds and spend on a day
    without a storefront sale are not attributed anywhere (see the
    ``unattributed_amounts`` audit). Net revenue includes VAT; the VAT split
    rounds each part to cents separately.
    """
    shop = (
        daily_sales(orders)
        .join(daily_total(lines, "order_date", "line_cogs", "cogs"), "date", "left")
        .join(daily_total(refunds, "refund_date", "refund_amount", "returns"), "date", "left")
        .join(daily_total(insights, "insight_date", "spend", "meta_ad_spend"), "date", "left")
        .select(
            "date",
            F.lit(PLATFORM_SHOPIFY).alias("platform"),
            "gross_revenue",
            "discounts",
            z("returns", MONEY_SUM).alias("returns"),
            "orders",
            z("cogs", MONEY_SUM).alias("cogs"),
            z("meta_ad_spend", MONEY_SUM).alias("meta_ad_spend"),
        )
    )
    zero = F.lit(0).cast(MONEY_SUM)
    market = daily_sales(shipments).select(
        "date",
        F.lit(PLATFORM_AMAZON).alias("platform"),
        "gross_revenue",
        "discounts",
        zero.alias("returns"),
        "orders",
        zero.alias("cogs"),
        zero.alias("meta_ad_spend"),
    )
    both = with_tax_split(shop.unionByName(market), tax_rate)
    return both.select(*DAILY_COLUMNS)


COMPONENTS = (
    "shop_gross",
    "shop_discounts",
    "shop_orders",
    "cogs",
    "returns",
    "spend",
    "market_gross",
    "market_discounts",
    "market_orders",
)


def pnl_contributions(
    shop_orders: DataFrame,
    shop_refunds: DataFrame,
    marketplace_shipments: DataFrame,
    ad_insights: DataFrame,
    sku_costs: DataFrame,
    utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Every raw feed row as additive contributions to its business date's P&L components.

    Each feed is scanned once: an order row is exploded into its lines (or one
    row when it has none), with the order-level amounts carried on the first
    line only, so revenue and cost of goods come from the same scan. Works on
    batch and streaming frames alike.
    """
    zero, none = F.lit(0).cast(MONEY_SUM), F.lit(0).cast(T.LongType())

    def shape(df: DataFrame, **values: F.Column) -> DataFrame:
        cols = [F.col("date")]
        for c in COMPONENTS:
            is_count = c.endswith("orders")
            value = values.get(c, none if is_count else zero)
            cols.append(value.cast(T.LongType() if is_count else MONEY_SUM).alias(c))
        return df.select(*cols)

    gross, discounts, _ = staging.order_amounts()
    per_line = staging.paid_orders(shop_orders).select(
        local_date("created_at", utc_offset_hours).alias("date"),
        gross.alias("gross"),
        discounts.alias("disc"),
        F.posexplode_outer(staging.parsed_line_items()).alias("pos", "item"),
    )
    costs = sku_costs.select(F.col("sku").alias("_sku"), F.col("cost_per_unit").cast(MONEY).alias("_cost"))
    per_line = per_line.join(costs, F.col("item.sku") == F.col("_sku"), "left")
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    dated = F.col("date").isNotNull()
    order_part = shape(
        per_line,
        shop_gross=F.when(first, F.col("gross")),
        shop_discounts=F.when(first, F.col("disc")),
        shop_orders=F.when(first, F.lit(1)).otherwise(F.lit(0)),
        cogs=F.when(dated & F.col("item").isNotNull(), F.col("item.quantity").cast(T.IntegerType()) * z("_cost", MONEY)),
    )
    refunds = staging.refund_lines(shop_refunds, utc_offset_hours).withColumnRenamed("refund_date", "date")
    refund_part = shape(refunds, returns=F.col("refund_subtotal"))
    market = staging.clean_shipments(marketplace_shipments, utc_offset_hours).withColumnRenamed("order_date", "date")
    market_part = shape(
        market, market_gross=F.col("gross_revenue"), market_discounts=F.col("discounts"), market_orders=F.lit(1)
    )
    spend = ad_insights.filter(F.col("spend").isNotNull()).withColumn("date", F.col("date_start"))
    spend_part = shape(spend, spend=F.col("spend"))
    return order_part.unionByName(refund_part).unionByName(market_part).unionByName(spend_part)


def daily_components(contributions: DataFrame) -> DataFrame:
    """Per-date totals of the P&L components (one shuffle by date, combined map-side)."""
    return contributions.groupBy("date").agg(*[F.sum(c).alias(c) for c in COMPONENTS])


def pnl_from_components(components: DataFrame, tax_rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    """Daily P&L rows from per-date component totals.

    A storefront row exists for a date with storefront orders, a marketplace row
    for a date with marketplace lines. Returns and ad spend only attach to dated
    storefront rows; a NULL date matches nothing. Both platform rows come from
    one pass over the components (an explode of two structs), so the feeds
    behind them are scanned once.
    """
    zero = F.lit(0).cast(MONEY_SUM)
    dated = F.col("date").isNotNull()

    def extra(c: str) -> F.Column:
        return F.coalesce(F.when(dated, F.col(c)), zero).cast(MONEY_SUM)

    def row(platform: str, gross: str, disc: str, orders: str, returns, cogs, spend) -> F.Column:
        return F.struct(
            F.lit(platform).alias("platform"),
            F.col(gross).cast(MONEY_SUM).alias("gross_revenue"),
            F.col(disc).cast(MONEY_SUM).alias("discounts"),
            returns.alias("returns"),
            F.col(orders).cast(T.LongType()).alias("orders"),
            cogs.alias("cogs"),
            spend.alias("meta_ad_spend"),
        )

    shop = row(PLATFORM_SHOPIFY, "shop_gross", "shop_discounts", "shop_orders", extra("returns"), extra("cogs"), extra("spend"))
    market = row(PLATFORM_AMAZON, "market_gross", "market_discounts", "market_orders", zero, zero, zero)
    rows = components.select("date", F.explode(F.array(shop, market)).alias("r")).select("date", "r.*")
    return with_tax_split(rows.filter(F.col("orders") > 0), tax_rate).select(*DAILY_COLUMNS)


def daily_pnl_from_feeds(
    shop_orders: DataFrame,
    shop_refunds: DataFrame,
    marketplace_shipments: DataFrame,
    ad_insights: DataFrame,
    sku_costs: DataFrame,
    tax_rate: Decimal = DEFAULT_TAX_RATE,
    utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
) -> DataFrame:
    """The daily P&L straight from the raw feeds in one pass per feed.

    Gives the same rows as ``daily_pnl`` over the cleaned views, with one scan
    of each feed and a single shuffle by date instead of five aggregations
    and three joins.
    """
    contributions = pnl_contributions(
        shop_orders, shop_refunds, marketplace_shipments, ad_insights, sku_costs, utc_offset_hours
    )
    return pnl_from_components(daily_components(contributions), tax_rate)


def sort_daily(daily: DataFrame) -> DataFrame:
    """Newest day first, then platform (NULL dates first, as the report lists them)."""
    return daily.orderBy(F.desc_nulls_first("date"), F.asc_nulls_last("platform"))


def _measure_sums() -> list[F.Column]:
    out = [F.sum(m).cast(MONEY_SUM).alias(m) for m in PNL_MEASURES if m != "orders"]
    out.insert(PNL_MEASURES.index("orders"), F.sum("orders").cast(T.LongType()).alias("orders"))
    return out


def monthly_pnl(daily: DataFrame) -> DataFrame:
    """Monthly totals per platform plus an ``all_platforms`` subtotal per month.

    One grouping-sets aggregate (Catalyst's Expand) reads the daily rows once
    for both levels; there is no grand total across months. AOV is recomputed
    from each row's own sums.
    """
    sums = (
        daily.withColumn("month", month_start("date"))
        .groupingSets([["month", "platform"], ["month"]], "month", "platform")
        .agg(F.grouping("platform").alias("_subtotal"), *_measure_sums())
    )
    platform = F.when(F.col("_subtotal") == 1, F.lit(ALL_PLATFORMS)).otherwise(F.col("platform"))
    return sums.select(
        "month",
        platform.alias("platform"),
        *PNL_MEASURES,
        ratio("net_revenue", "orders").alias("aov"),
    )


def sort_monthly(monthly: DataFrame) -> DataFrame:
    return monthly.orderBy(F.desc_nulls_first("month"), F.asc_nulls_last("platform"))


def weekly_pnl(daily: DataFrame) -> DataFrame:
    """Weekly (Monday-start) totals per platform with AOV; no all-platforms rows."""
    return (
        daily.filter(F.col("date").isNotNull())
        .groupBy(week_start("date").alias("week"), "platform")
        .agg(*_measure_sums())
        .withColumn("aov", ratio("net_revenue", "orders"))
    )


def pnl_trailing_7d(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day net revenue, orders and ad spend per (date, platform).

    Each daily row is copied to the ``days`` dates whose window contains it and
    the copies are summed per target date, keeping only targets that are real
    rows (those that received their own copy): one pass and one shuffle by
    date, instead of sorting a whole platform's history in one window task.
    """
    spread = daily.filter(F.col("date").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"),
        "date",
        "platform",
        "net_revenue",
        "orders",
        "meta_ad_spend",
    ).withColumn("target", F.date_add("date", F.col("offset")))
    sums = spread.groupBy("target", "platform").agg(
        F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue_7d"),
        F.sum("orders").cast(T.LongType()).alias("orders_7d"),
        F.sum("meta_ad_spend").cast(MONEY_SUM).alias("meta_ad_spend_7d"),
        F.count(F.lit(1)).cast(T.IntegerType()).alias("days_present"),
        F.max(F.col("offset") == 0).alias("_is_row"),
    )
    return sums.filter("_is_row").select(
        F.col("target").alias("date"), "platform", "net_revenue_7d", "orders_7d", "meta_ad_spend_7d", "days_present"
    )


def contribution_margin_daily(daily: DataFrame) -> DataFrame:
    """Revenue without VAT minus cost of goods and ad spend, per daily P&L row."""
    return daily.select(
        "date",
        "platform",
        "revenue_ex_iva",
        "cogs",
        "meta_ad_spend",
        (F.col("revenue_ex_iva") - F.col("cogs") - F.col("meta_ad_spend")).cast(MONEY_SUM).alias("contribution"),
    )


def contribution_margin_monthly(daily: DataFrame) -> DataFrame:
    """Monthly revenue without VAT, cost of goods, ad spend and contribution per platform,
    plus an ``all_platforms`` subtotal per month (one grouping-sets aggregate)."""
    measures = ("revenue_ex_iva", "cogs", "meta_ad_spend")
    sums = (
        daily.withColumn("month", month_start("date"))
        .groupingSets([["month", "platform"], ["month"]], "month", "platform")
        .agg(F.grouping("platform").alias("_subtotal"), *[F.sum(m).cast(MONEY_SUM).alias(m) for m in measures])
    )
    platform = F.when(F.col("_subtotal") == 1, F.lit(ALL_PLATFORMS)).otherwise(F.col("platform"))
    contribution = (F.col("revenue_ex_iva") - F.col("cogs") - F.col("meta_ad_spend")).cast(MONEY_SUM)
    return sums.select(
        "month",
        platform.alias("platform"),
        *measures,
        contribution.alias("contribution"),
        ratio(contribution * 100, F.col("revenue_ex_iva")).alias("contribution_pct"),
    )


def vat_reconciliation_monthly(
    daily: DataFrame,
    latest_orders: DataFrame,
    refunds: DataFrame,
    shipments: DataFrame,
    utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
) -> DataFrame:
    """VAT derived by the P&L against the tax recorded on orders, refunds and shipments, per month and platform.

    ``shipments`` are raw lines without repeats. Every input row becomes an amount of its month and
    platform, so one shuffle adds them all up. Rows without a date are left out.
    """
    zero = F.lit(0).cast(MONEY_SUM)

    def amounts(df: DataFrame, date: F.Column, platform: F.Column, derived: F.Column, recorded: F.Column) -> DataFrame:
        rows = df.select(month_start(date).alias("month"), platform.alias("platform"), z(derived, MONEY_SUM).alias("derived_vat"), z(recorded, MONEY_SUM).alias("recorded_vat"))
        return rows.filter(F.col("month").isNotNull())

    shop, market = F.lit(PLATFORM_SHOPIFY), F.lit(PLATFORM_AMAZON)
    parts = [
        amounts(daily, F.col("date"), F.col("platform"), F.col("iva_collected"), zero),
        amounts(staging.paid_orders(latest_orders), local_date("created_at", utc_offset_hours), shop, zero, F.col("total_tax")),
        amounts(refunds, F.col("refund_date"), shop, zero, -F.col("refund_tax")),
        amounts(shipments.filter(F.col("amazon_order_id").isNotNull()), local_date("purchase_date", utc_offset_hours), market, zero, F.col("item_tax")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    sums = rows.groupBy("month", "platform").agg(_money_sum("derived_vat").alias("derived_vat"), _money_sum("recorded_vat").alias("recorded_vat"))
    return sums.withColumn("difference", (F.col("derived_vat") - F.col("recorded_vat")).cast(MONEY_SUM))
