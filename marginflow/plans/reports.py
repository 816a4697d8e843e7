"""Runnable reports: each function reads the raw feeds under ``root`` and returns one report.

These are the entry points a scheduler or notebook calls. Each takes the
session and the folder holding the raw feeds (``{root}/{feed}.parquet``) and
returns a lazy DataFrame; the caller decides whether to show, collect or write
it. The creative report's as-of date is today and the halo report's calculation
time is now, unless given.
"""

from __future__ import annotations

from collections import ChainMap
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.config import DEFAULT_HALO_LAGS, DEFAULT_TAX_RATE, DEFAULT_UTC_OFFSET_HOURS
from marginflow.functions.expressions import local_date
from marginflow.operators import audits, dedup, finance, forecast, halo, marketing, marketplace, month_close, order_history, products
from marginflow.operators import refunds, settlements, spend_response, staging, unusual_days
from marginflow.plans.pipeline import (
    clean_views,
    daily_pnl_from_raw,
    PNL_INSIGHT_COLUMNS,
    PNL_ORDER_COLUMNS,
    deduplicated_feeds,
    load_feeds,
)
from marginflow.schemas import SKU_COSTS
from marginflow.session import materialize

# --- cleaned views ---------------------------------------------------------------


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return staging.clean_orders(load_feeds(spark, root)["shop_orders"])


def order_line_costs(spark: SparkSession, root: str) -> DataFrame:
    raw = load_feeds(spark, root)
    return staging.order_line_costs(raw["shop_orders"], raw["sku_costs"])


def refund_lines(spark: SparkSession, root: str) -> DataFrame:
    return staging.refund_lines(load_feeds(spark, root)["shop_refunds"])


def refund_totals(spark: SparkSession, root: str) -> DataFrame:
    return staging.refund_totals(load_feeds(spark, root)["shop_refunds"])


def clean_shipments(spark: SparkSession, root: str) -> DataFrame:
    return staging.clean_shipments(load_feeds(spark, root)["marketplace_shipments"])


def clean_ad_insights(spark: SparkSession, root: str) -> DataFrame:
    return staging.clean_ad_insights(load_feeds(spark, root)["ad_insights"])


def clean_creatives(spark: SparkSession, root: str) -> DataFrame:
    return staging.clean_creatives(load_feeds(spark, root)["ad_creatives"])


def ad_creative_bridge(spark: SparkSession, root: str) -> DataFrame:
    return staging.ad_creative_bridge(load_feeds(spark, root)["ads"])


# --- de-duplication --------------------------------------------------------------


def orders_latest_version(spark: SparkSession, root: str) -> DataFrame:
    return dedup.orders_latest_version(load_feeds(spark, root)["shop_orders"])


def insights_latest_restatement(spark: SparkSession, root: str) -> DataFrame:
    return dedup.insights_latest_restatement(load_feeds(spark, root)["ad_insights"])


def shipments_dedup(spark: SparkSession, root: str) -> DataFrame:
    return dedup.shipments_dedup(load_feeds(spark, root)["marketplace_shipments"])


# --- finance ---------------------------------------------------------------------


def daily_pnl(spark: SparkSession, root: str, tax_rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    return daily_pnl_from_raw(load_feeds(spark, root), tax_rate)


def daily_pnl_deduped(spark: SparkSession, root: str, tax_rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    raw = deduplicated_feeds(load_feeds(spark, root), PNL_ORDER_COLUMNS, PNL_INSIGHT_COLUMNS)
    return daily_pnl_from_raw(raw, tax_rate)


def monthly_pnl(spark: SparkSession, root: str, tax_rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    return finance.monthly_pnl(daily_pnl(spark, root, tax_rate))


def weekly_pnl(spark: SparkSession, root: str, tax_rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    return finance.weekly_pnl(daily_pnl(spark, root, tax_rate))


def pnl_trailing_7d(spark: SparkSession, root: str, tax_rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    return finance.pnl_trailing_7d(daily_pnl(spark, root, tax_rate))


def contribution_margin_daily(spark: SparkSession, root: str, tax_rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    return finance.contribution_margin_daily(daily_pnl(spark, root, tax_rate))


def contribution_margin_monthly(spark: SparkSession, root: str, tax_rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    return finance.contribution_margin_monthly(daily_pnl(spark, root, tax_rate))


def month_close_drift(spark: SparkSession, root: str, close_days: int = month_close.DEFAULT_CLOSE_DAYS) -> DataFrame:
    """How far each month's P&L has moved since its close, by late rows, new order versions and restated ads."""
    raw = load_feeds(spark, root)
    # No measure here needs the cost of goods, so order lines stay unread.
    orders = raw["shop_orders"].withColumn("line_items", F.lit(None).cast("string"))
    feeds = ChainMap({"shop_orders": orders, "sku_costs": spark.createDataFrame([], SKU_COSTS)}, raw)

    def closed(name: str, time: str) -> DataFrame:
        return month_close.loaded_by_close(raw[name], local_date(time, DEFAULT_UTC_OFFSET_HOURS), close_days)

    early = {
        "shop_orders": month_close.orders_at_close(orders, PNL_ORDER_COLUMNS, close_days),
        "shop_refunds": closed("shop_refunds", "created_at"),
        "marketplace_shipments": dedup.shipments_dedup(closed("marketplace_shipments", "purchase_date")),
        "ad_insights": dedup.insights_latest_restatement(
            month_close.loaded_by_close(raw["ad_insights"], F.col("date_start"), close_days), PNL_INSIGHT_COLUMNS
        ),
    }
    at_close = daily_pnl_from_raw(ChainMap(early, feeds))
    return month_close.month_close_drift(at_close, daily_pnl_from_raw(deduplicated_feeds(feeds, PNL_ORDER_COLUMNS, PNL_INSIGHT_COLUMNS)))


# --- marketing -------------------------------------------------------------------


def creative_performance(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    raw = load_feeds(spark, root)
    views = clean_views(raw)
    return marketing.creative_performance(
        views.creatives, views.bridge, views.insights, as_of
    )


def creative_performance_deduped(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    raw = load_feeds(spark, root)
    latest = dedup.insights_latest_restatement(
        raw["ad_insights"], ["spend", "impressions", "clicks", "reach", "cpm", "cpc", "ctr", "actions", "action_values"]
    )
    return marketing.creative_performance(
        staging.clean_creatives(raw["ad_creatives"]),
        staging.ad_creative_bridge(raw["ads"]),
        staging.clean_ad_insights(latest),
        as_of,
    )


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    raw = load_feeds(spark, root)
    latest = dedup.insights_latest_restatement(
        raw["ad_insights"], ["campaign_id", "spend", "impressions", "clicks", "actions", "action_values"]
    )
    return marketing.campaign_performance(latest)


def ad_action_totals(spark: SparkSession, root: str) -> DataFrame:
    return marketing.ad_action_totals(load_feeds(spark, root)["ad_insights"])


def creative_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    raw = load_feeds(spark, root)
    return marketing.creative_weekly_trend(
        staging.ad_creative_bridge(raw["ads"]), staging.clean_ad_insights(raw["ad_insights"])
    )


def ad_cumulative_spend(spark: SparkSession, root: str) -> DataFrame:
    return marketing.ad_cumulative_spend(staging.clean_ad_insights(load_feeds(spark, root)["ad_insights"]))


# --- halo ------------------------------------------------------------------------


def _spend_and_market(spark: SparkSession, root: str):
    raw = load_feeds(spark, root)
    x = halo.daily_spend(staging.clean_ad_insights(raw["ad_insights"]))
    y = halo.daily_revenue(staging.clean_shipments(raw["marketplace_shipments"]))
    return raw, x, y


def halo_correlations(spark: SparkSession, root: str, lags=DEFAULT_HALO_LAGS, calculated_at=None) -> DataFrame:
    raw, x, y = _spend_and_market(spark, root)
    return halo.halo_report(x, y, lags, calculated_at, "meta_ads", "amazon")


def halo_storefront_correlations(
    spark: SparkSession, root: str, lags=DEFAULT_HALO_LAGS, calculated_at=None
) -> DataFrame:
    raw = load_feeds(spark, root)
    x = halo.daily_spend(staging.clean_ad_insights(raw["ad_insights"]))
    y = halo.daily_revenue(staging.clean_orders(raw["shop_orders"]))
    return halo.halo_report(x, y, lags, calculated_at, "meta_ads", "shopify")


def halo_lag_scan(spark: SparkSession, root: str, lags=range(0, 31)) -> DataFrame:
    _, x, y = _spend_and_market(spark, root)
    return halo.halo_lag_scan(x, y, lags)


def halo_monthly_correlation(spark: SparkSession, root: str, lags=DEFAULT_HALO_LAGS) -> DataFrame:
    _, x, y = _spend_and_market(spark, root)
    return halo.halo_monthly_correlation(x, y, lags)


def halo_rolling_correlation(spark: SparkSession, root: str, lags=DEFAULT_HALO_LAGS) -> DataFrame:
    _, x, y = _spend_and_market(spark, root)
    return halo.halo_rolling_correlation(x, y, lags)


def gap_filled_daily_series(spark: SparkSession, root: str) -> DataFrame:
    raw = load_feeds(spark, root)
    return halo.gap_filled_daily_series(
        staging.clean_ad_insights(raw["ad_insights"]),
        staging.clean_orders(raw["shop_orders"]),
        staging.clean_shipments(raw["marketplace_shipments"]),
    )


def adstock_halo_scan(spark: SparkSession, root: str) -> DataFrame:
    _, x, y = _spend_and_market(spark, root)
    return halo.adstock_halo_scan(x, y)


def distributed_lag_halo_model(spark: SparkSession, root: str, max_lag: int = 14) -> DataFrame:
    _, x, y = _spend_and_market(spark, root)
    terms, coef, count = halo.distributed_lag_halo_model(x, y, max_lag)
    schema = "term string, coefficient double, observations bigint"
    return spark.createDataFrame([(t, float(c), int(count)) for t, c in zip(terms, coef)], schema)


# --- products and marketplace ----------------------------------------------------


def _lines(spark: SparkSession, root: str) -> DataFrame:
    raw = load_feeds(spark, root)
    return staging.order_line_costs(raw["shop_orders"], raw["sku_costs"])


def sku_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return products.sku_daily_sales(_lines(spark, root))


def top_skus_monthly(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return products.top_skus_monthly(_lines(spark, root), k)


def sku_margin_monthly(spark: SparkSession, root: str) -> DataFrame:
    return products.sku_margin_monthly(_lines(spark, root))


def sku_cost_coverage(spark: SparkSession, root: str) -> DataFrame:
    raw = load_feeds(spark, root)
    return products.sku_cost_coverage(staging.order_line_costs(raw["shop_orders"], raw["sku_costs"]), raw["sku_costs"])


def marketplace_orders(spark: SparkSession, root: str) -> DataFrame:
    raw = load_feeds(spark, root)
    return marketplace.marketplace_orders(dedup.shipments_dedup(raw["marketplace_shipments"]))


def marketplace_aov_monthly(spark: SparkSession, root: str) -> DataFrame:
    return marketplace.marketplace_aov_monthly(marketplace_orders(spark, root))


def marketplace_sales_by_state(spark: SparkSession, root: str) -> DataFrame:
    raw = load_feeds(spark, root)
    return marketplace.marketplace_sales_by_state(dedup.shipments_dedup(raw["marketplace_shipments"]))


def approx_distinct_marketplace_orders_daily(spark: SparkSession, root: str) -> DataFrame:
    return marketplace.approx_distinct_orders_daily(load_feeds(spark, root)["marketplace_shipments"])


def approx_top_market_skus(spark: SparkSession, root: str) -> DataFrame:
    return marketplace.approx_top_skus(load_feeds(spark, root)["marketplace_shipments"])


def approx_order_value_quantiles_monthly(spark: SparkSession, root: str) -> DataFrame:
    return marketplace.approx_order_value_quantiles_monthly(clean_orders(spark, root))


# --- audits ----------------------------------------------------------------------


def duplicate_source_rows(spark: SparkSession, root: str) -> DataFrame:
    raw = load_feeds(spark, root)
    return audits.duplicate_source_rows(
        staging.clean_orders(raw["shop_orders"]), staging.clean_shipments(raw["marketplace_shipments"])
    )


def refunds_without_revenue(spark: SparkSession, root: str) -> DataFrame:
    raw = load_feeds(spark, root)
    return audits.refunds_without_revenue(staging.refund_totals(raw["shop_refunds"]), raw["shop_orders"])


def unattributed_amounts(spark: SparkSession, root: str) -> DataFrame:
    raw = load_feeds(spark, root)
    return audits.unattributed_amounts(
        staging.refund_totals(raw["shop_refunds"]),
        staging.clean_ad_insights(raw["ad_insights"]),
        staging.clean_orders(raw["shop_orders"]),
    )


def late_rows_by_feed(spark: SparkSession, root: str) -> DataFrame:
    raw = load_feeds(spark, root)
    return audits.late_rows_by_feed(
        raw["shop_orders"], raw["shop_refunds"], raw["marketplace_shipments"], raw["ad_insights"]
    )


def insights_restatement_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.insights_restatement_report(load_feeds(spark, root)["ad_insights"])


def raw_json_validation(spark: SparkSession, root: str) -> DataFrame:
    return audits.raw_json_validation(load_feeds(spark, root))


def refund_delay_distribution(spark: SparkSession, root: str) -> DataFrame:
    raw = load_feeds(spark, root)
    return audits.refund_delay_distribution(
        staging.refund_totals(raw["shop_refunds"]), dedup.orders_latest_version(raw["shop_orders"], ["created_at"])
    )


def cancellation_rate_monthly(spark: SparkSession, root: str) -> DataFrame:
    latest = dedup.orders_latest_version(
        load_feeds(spark, root)["shop_orders"], ["created_at", "cancelled_at", "financial_status"]
    )
    return audits.cancellation_rate_monthly(latest)



# --- marketplace payouts and baskets -----------------------------------------------


def settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Marketplace orders that are unpaid, unknown or paid at another amount."""
    raw = load_feeds(spark, root)
    return settlements.settlement_reconciliation(raw["marketplace_shipments"], raw["marketplace_settlements"])


def marketplace_sku_profit_monthly(spark: SparkSession, root: str, tax_rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    """Monthly profit per marketplace SKU, from the payout reports."""
    raw = load_feeds(spark, root)
    return settlements.marketplace_sku_profit_monthly(raw["marketplace_settlements"], raw["marketplace_sku_costs"], tax_rate)


def sku_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Storefront SKUs bought together more, or less, often than by chance."""
    return products.sku_pair_affinity(load_feeds(spark, root)["shop_orders"])


# --- forecast --------------------------------------------------------------------


def revenue_forecast(spark: SparkSession, root: str, horizon_days: int = 28) -> DataFrame:
    """Daily storefront and marketplace revenue forecast for the days after the last ad spend.

    Uses the planned spend of the feed ``ad_spend_plan``; days without a plan take the recent average.
    """
    raw = load_feeds(spark, root)
    x = halo.daily_spend(staging.clean_ad_insights(raw["ad_insights"]))
    channels = {
        "shopify": halo.daily_revenue(staging.clean_orders(raw["shop_orders"])),
        "amazon": halo.daily_revenue(staging.clean_shipments(raw["marketplace_shipments"])),
    }
    plan = raw["ad_spend_plan"].groupBy(F.col("plan_date").alias("date")).agg(F.sum("planned_spend").alias("x"))
    return forecast.revenue_forecast(x, channels, horizon_days, plan)


# --- order history, VAT, spend response and unusual days ---------------------------


def refund_order_state(spark: SparkSession, root: str) -> DataFrame:
    raw = load_feeds(spark, root)
    return refunds.refund_order_state(raw["shop_refunds"], raw["shop_orders"])


def payment_state_durations(spark: SparkSession, root: str) -> DataFrame:
    return order_history.payment_state_durations(load_feeds(spark, root)["shop_orders"])


def ad_spend_response(spark: SparkSession, root: str) -> DataFrame:
    insights = load_feeds(spark, root)["ad_insights"]
    return spend_response.ad_spend_response(dedup.insights_latest_restatement(insights, ("campaign_id", "spend", "action_values")))


def pnl_unusual_days(spark: SparkSession, root: str) -> DataFrame:
    return unusual_days.pnl_unusual_days(materialize(daily_pnl_deduped(spark, root)))


def vat_reconciliation_monthly(spark: SparkSession, root: str, tax_rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    raw = load_feeds(spark, root)
    return finance.vat_reconciliation_monthly(
        daily_pnl_deduped(spark, root, tax_rate),
        dedup.orders_latest_version(raw["shop_orders"], ("created_at", "cancelled_at", "financial_status", "total_tax")),
        staging.refund_totals(raw["shop_refunds"]),
        dedup.shipments_dedup(raw["marketplace_shipments"]),
    )
