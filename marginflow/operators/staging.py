"""Cleaned views over the raw feeds.

One function per view. Each keeps every qualifying raw row (repeats included,
exactly as loaded) and reshapes it into the common sales or ad-metrics shape.
Filters sit before JSON parsing and explodes, so Catalyst pushes them into the
Parquet scan and only the needed columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.config import (
    DEFAULT_ACTION_TYPE,
    DEFAULT_UTC_OFFSET_HOURS,
    PAID_STATUSES,
    PLATFORM_AMAZON,
    PLATFORM_SHOPIFY,
)
from marginflow.functions.expressions import (
    action_sum,
    local_date,
    strict_json_array,
    strict_json_object,
    z,
)
from marginflow.schemas import (
    ACTIONS_JSON,
    CREATIVE_REF_JSON,
    LINE_ITEMS_JSON,
    MONEY,
    MONEY_SUM,
    RATE,
    REFUND_LINES_JSON,
    SHIPPING_SET_JSON,
)


def paid_orders(shop_orders: DataFrame) -> DataFrame:
    """Order rows that count as revenue: not cancelled, status paid or partially refunded."""
    return shop_orders.filter(
        F.col("cancelled_at").isNull() & F.col("financial_status").isin(*PAID_STATUSES)
    )


def order_amounts() -> tuple[F.Column, F.Column, F.Column]:
    """(gross_revenue, discounts, shipping) of a raw order row.

    gross_revenue = subtotal + discounts + shipping: discounts are added back to
    the discounted subtotal, then shipping.
    """
    shipping_set = strict_json_object("total_shipping_price_set", SHIPPING_SET_JSON, "total_shipping_price_set")
    discounts = z("total_discounts", MONEY)
    shipping = z(shipping_set["shop_money"]["amount"], MONEY)
    return (z("subtotal_price", MONEY) + discounts + shipping).cast(MONEY), discounts, shipping


def parsed_line_items() -> F.Column:
    return strict_json_array("line_items", LINE_ITEMS_JSON, "line_items")


def clean_orders(shop_orders: DataFrame, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """Paid storefront orders with gross revenue on their local business date."""
    gross, discounts, shipping = order_amounts()
    return paid_orders(shop_orders).select(
        F.col("id").alias("order_id"),
        F.col("order_number"),
        local_date("created_at", utc_offset_hours).alias("order_date"),
        F.col("financial_status").alias("status"),
        gross.alias("gross_revenue"),
        discounts.alias("discounts"),
        shipping.alias("shipping"),
        F.lit(PLATFORM_SHOPIFY).alias("platform"),
        F.concat(F.lit(f"{PLATFORM_SHOPIFY}:"), F.col("id").cast("string")).alias("source_row_id"),
    )


def order_lines(shop_orders: DataFrame, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """One row per line item of each paid order row (empty or NULL arrays give none)."""
    items = parsed_line_items()
    exploded = paid_orders(shop_orders).select(
        F.col("id").alias("order_id"),
        local_date("created_at", utc_offset_hours).alias("order_date"),
        F.explode(items).alias("item"),
    )
    return exploded.select(
        "order_id",
        "order_date",
        F.col("item.title").alias("product_title"),
        F.col("item.sku").alias("sku"),
        F.col("item.quantity").cast(T.IntegerType()).alias("quantity"),
        F.col("item.price").cast(MONEY).alias("unit_price"),
    )


def order_line_costs(
    shop_orders: DataFrame,
    sku_costs: DataFrame,
    utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Order lines with unit cost (exact, case-sensitive SKU match; unknown costs 0).

    sku_costs is a price list keyed by SKU; the planner broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    costs = sku_costs.select(F.col("sku").alias("cost_sku"), F.col("cost_per_unit").cast(MONEY))
    lines = order_lines(shop_orders, utc_offset_hours)
    joined = lines.join(costs, lines["sku"] == costs["cost_sku"], "left")
    cost = z("cost_per_unit", MONEY)
    return joined.select(
        "order_id",
        "order_date",
        "product_title",
        "sku",
        "quantity",
        "unit_price",
        cost.alias("cost_per_unit"),
        (F.col("quantity") * cost).cast(MONEY_SUM).alias("line_cogs"),
        F.lit(PLATFORM_SHOPIFY).alias("platform"),
    )


def refund_lines(shop_refunds: DataFrame, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """One row per element of each refund's line array, dated by the refund's local date."""
    items = strict_json_array("refund_line_items", REFUND_LINES_JSON, "refund_line_items")
    exploded = shop_refunds.select(
        F.col("id").alias("refund_id"),
        F.col("order_id"),
        local_date("created_at", utc_offset_hours).alias("refund_date"),
        F.explode(items).alias("item"),
    )
    return exploded.select(
        "refund_id",
        "order_id",
        "refund_date",
        F.col("item.line_item_id").cast(T.LongType()).alias("line_item_id"),
        F.col("item.subtotal").cast(MONEY).alias("refund_subtotal"),
        F.col("item.total_tax").cast(MONEY).alias("refund_tax"),
        F.col("item.quantity").cast(T.IntegerType()).alias("quantity"),
        F.col("item.restock_type").alias("restock_type"),
    )


def refund_totals(shop_refunds: DataFrame, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """Refunded amount, tax and units per refund; amounts stay positive.

    Lines are folded back with a partial (map-side) aggregate, so a refund with
    many lines or a repeated raw row never lands whole in one task before the
    shuffle.
    """
    lines = refund_lines(shop_refunds, utc_offset_hours)
    return lines.groupBy("refund_id", "order_id", "refund_date").agg(
        F.sum("refund_subtotal").cast(MONEY_SUM).alias("refund_amount"),
        F.sum("refund_tax").cast(MONEY_SUM).alias("refund_tax"),
        F.sum("quantity").cast(T.LongType()).alias("units_refunded"),
        F.lit(PLATFORM_SHOPIFY).alias("platform"),
    )


def clean_shipments(
    marketplace_shipments: DataFrame, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS
) -> DataFrame:
    """Marketplace shipment lines in the common sales shape.

    The line price is already a line total; shipping is not added and the
    promotion discount keeps its stored sign.
    """
    return marketplace_shipments.filter(F.col("amazon_order_id").isNotNull()).select(
        F.col("amazon_order_id").alias("order_id"),
        local_date("purchase_date", utc_offset_hours).alias("order_date"),
        F.lit("Shipped").alias("status"),
        z("item_price", MONEY).alias("gross_revenue"),
        z("item_promotion_discount", MONEY).alias("discounts"),
        F.lit(PLATFORM_AMAZON).alias("platform"),
        F.concat(
            F.lit(f"{PLATFORM_AMAZON}:"),
            F.col("amazon_order_id"),
            F.lit(":"),
            F.coalesce(F.col("amazon_order_item_id"), F.lit("")),
        ).alias("source_row_id"),
    )


def parsed_actions(column: str) -> F.Column:
    return strict_json_array(column, ACTIONS_JSON, column)


def clean_ad_insights(ad_insights: DataFrame, action_type: str = DEFAULT_ACTION_TYPE) -> DataFrame:
    """Daily ad metrics with purchase conversions and value from the action arrays.

    Conversions are summed inside each row's own array with higher-order
    functions, so no explode, join or shuffle is needed.
    """
    return ad_insights.filter(F.col("spend").isNotNull()).select(
        F.col("ad_id"),
        F.col("date_start").cast(T.DateType()).alias("insight_date"),
        z("spend", MONEY).alias("spend"),
        z("impressions", T.IntegerType()).alias("impressions"),
        z("clicks", T.IntegerType()).alias("clicks"),
        z("reach", T.IntegerType()).alias("reach"),
        z("cpm", RATE).alias("cpm"),
        z("cpc", RATE).alias("cpc"),
        z("ctr", RATE).alias("ctr"),
        action_sum(parsed_actions("actions"), action_type).cast(RATE).alias("conversions"),
        action_sum(parsed_actions("action_values"), action_type).cast(RATE).alias("conversion_value"),
    )


def clean_creatives(ad_creatives: DataFrame) -> DataFrame:
    """Creative dimension with readable column names, values unchanged."""
    return ad_creatives.select(
        F.col("id").alias("creative_id"),
        F.col("name").alias("creative_name"),
        F.col("thumbnail_url"),
        F.col("object_type").alias("creative_type"),
        F.col("body").alias("creative_body"),
        F.col("title").alias("creative_title"),
        F.col("call_to_action_type").alias("cta_type"),
        F.col("_airbyte_extracted_at").cast(T.TimestampType()).alias("synced_at"),
    )


def ad_creative_bridge(ads: DataFrame) -> DataFrame:
    """Ad to creative mapping from the ads dimension (ads without a creative are left out)."""
    creative = strict_json_object("creative", CREATIVE_REF_JSON, "creative")
    return ads.filter(F.col("creative").isNotNull()).select(
        F.col("id").alias("ad_id"),
        creative["id"].alias("creative_id"),
    )


def checked_actions(ad_insights: DataFrame) -> DataFrame:
    """All rows of the ad feed; reading one whose action arrays are malformed JSON is an error.

    For jobs that use the spend only and would not notice.
    """
    # Always true: the size of a NULL array is NULL, or -1 without ANSI mode.
    parsed = [F.coalesce(F.size(parsed_actions(c)) >= -1, F.lit(True)) for c in ("actions", "action_values")]
    return ad_insights.filter(parsed[0] & parsed[1])
