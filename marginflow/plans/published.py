"""Reports as a team publishes them: cleaned views in the session catalog, tables in storage.

The functions of ``reports`` return lazy DataFrames. These register the six cleaned
views under their names, and write the shared tables, replacing what the last run
stored, so that later jobs and tools read one agreed copy.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marginflow.config import DEFAULT_HALO_LAGS, DEFAULT_TAX_RATE
from marginflow.operators import dedup, marketplace, order_history, refunds, staging
from marginflow.plans import jobs, reports
from marginflow.plans.pipeline import clean_views, load_feeds, valid_feeds
from marginflow.session import output_dir
from marginflow.sources.sinks import publish_table, publish_view


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(reports.clean_orders(spark, root), "clean_orders")


def order_line_costs(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(reports.order_line_costs(spark, root), "order_line_costs")


def refund_totals(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(reports.refund_totals(spark, root), "refund_totals")


def clean_shipments(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(reports.clean_shipments(spark, root), "clean_shipments")


def clean_ad_insights(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(reports.clean_ad_insights(spark, root), "clean_ad_insights")


def clean_creatives(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(reports.clean_creatives(spark, root), "clean_creatives")


def _out(spark: SparkSession, name: str, root: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else output_dir(spark, name, root)


def _table(spark: SparkSession, name: str, root: str, out_dir: str | None, report: DataFrame) -> DataFrame:
    """Replace the table ``name`` and return what is stored."""
    return publish_table(report, f"{_out(spark, name, root, out_dir)}/{name}")


def orders_latest_version(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _table(spark, "orders_latest_version", root, out_dir, reports.orders_latest_version(spark, root))


def insights_latest_restatement(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _table(spark, "insights_latest_restatement", root, out_dir, reports.insights_latest_restatement(spark, root))


def shipments_dedup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _table(spark, "shipments_dedup", root, out_dir, reports.shipments_dedup(spark, root))


def daily_pnl(spark: SparkSession, root: str, out_dir: str | None = None, tax_rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    return _table(spark, "daily_pnl", root, out_dir, reports.daily_pnl(spark, root, tax_rate))


def daily_pnl_deduped(spark: SparkSession, root: str, out_dir: str | None = None, tax_rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    return _table(spark, "daily_pnl_deduped", root, out_dir, reports.daily_pnl_deduped(spark, root, tax_rate))


def monthly_pnl(spark: SparkSession, root: str, out_dir: str | None = None, tax_rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    """Monthly P&L from the stored daily table, which is refreshed first."""
    out = out_dir.rstrip("/") if out_dir else output_dir(spark, "monthly_pnl", root)
    return jobs.build_daily_and_monthly(reports.daily_pnl(spark, root, tax_rate), out)[1]


def creative_performance(spark: SparkSession, root: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    return _table(spark, "creative_performance", root, out_dir, reports.creative_performance(spark, root, as_of))


def creative_performance_deduped(spark: SparkSession, root: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    return _table(spark, "creative_performance_deduped", root, out_dir, reports.creative_performance_deduped(spark, root, as_of))


def halo_correlations(
    spark: SparkSession, root: str, out_dir: str | None = None, lags=DEFAULT_HALO_LAGS, calculated_at=None
) -> DataFrame:
    return _table(spark, "halo_correlations", root, out_dir, reports.halo_correlations(spark, root, lags, calculated_at))


def raw_json_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine table: which raw rows hold JSON text that the cleaning jobs would reject.

    Registers the cleaned views over all other rows, so that jobs reading the views never meet a bad one.
    """
    clean_views(valid_feeds(load_feeds(spark, root))).publish()
    return _table(spark, "raw_json_quarantine", root, out_dir, reports.raw_json_validation(spark, root))


def sku_margin_after_refunds(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Storefront margin per month and SKU, each refund shared out over its order's lines (stored as ``refund_shares``)."""
    raw = load_feeds(spark, root)
    orders = dedup.orders_latest_version(raw["shop_orders"], ("created_at", "cancelled_at", "financial_status", "line_items"))
    shares = _table(spark, "refund_shares", root, out_dir, refunds.refund_shares(orders, staging.refund_totals(raw["shop_refunds"])))
    return refunds.sku_margin_after_refunds(staging.order_line_costs(orders, raw["sku_costs"]), shares)


UTC = dt.timezone.utc


def paid_orders_changes(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    first: dt.datetime = dt.datetime(2024, 12, 1, tzinfo=UTC),
    second: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Orders inserted, changed or deleted between the paid-orders tables as published at two instants; both are stored."""
    out, orders = _out(spark, "paid_orders_changes", root, out_dir), load_feeds(spark, root)["shop_orders"]
    paths = [f"{out}/{name}" for name in ("first", "second")]
    for path, instant in zip(paths, (first, second)):
        snapshot = order_history.paid_orders_at(orders, instant)
        order_history.store_snapshot(snapshot, path)
    return order_history.snapshot_changes(spark, *paths, snapshot.schema)


def approx_orders_shipped_by_period(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct marketplace orders shipped per week and month, from one stored summary per ship day."""
    daily = marketplace.shipped_order_summaries(load_feeds(spark, root)["marketplace_shipments"])
    return marketplace.approx_orders_shipped_by_period(_table(spark, "shipped_order_summaries", root, out_dir, daily))
