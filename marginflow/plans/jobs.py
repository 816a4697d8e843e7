"""Whole jobs that write stored tables: the finance build, the marketing build, the
nightly refresh with its data tests, and the raw-orders landing copy.

Every stored table is replaced in full (Parquet overwrite), so a rerun, also
after a stop part-way, leaves exactly one copy of each table. Tables live under
``out_dir``; by default a folder below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), keyed by the input location.
"""

from __future__ import annotations

from collections import ChainMap
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marginflow.config import DEFAULT_HALO_LAGS, DEFAULT_TAX_RATE
from marginflow.operators import audits, finance, halo, marketing, quality, settlements, staging
from marginflow.plans.pipeline import (
    PNL_INSIGHT_COLUMNS,
    PNL_ORDER_COLUMNS,
    CleanViews,
    clean_views,
    daily_pnl_from,
    daily_pnl_from_raw,
    deduplicated_feeds,
    load_feeds,
    valid_feeds,
)
from marginflow.schemas import SHOP_ORDERS
from marginflow.session import output_dir
from marginflow.sources.raw import conform, read_source
from marginflow.sources.sinks import publish_table, publish_view


class DataTestFailure(RuntimeError):
    """Raised when any data test reports offending rows."""


def _out(spark: SparkSession, job: str, root: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else output_dir(spark, job, root)


def build_daily_and_monthly(daily_pnl: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the daily P&L, then the monthly P&L from the stored daily table."""
    daily = publish_table(finance.sort_daily(daily_pnl), f"{out}/daily_pnl")
    monthly = publish_table(finance.sort_monthly(finance.monthly_pnl(daily)), f"{out}/monthly_pnl")
    return daily, monthly


def build_creatives(views: CleanViews, out: str, as_of) -> DataFrame:
    report = marketing.creative_performance(views.creatives, views.bridge, views.insights, as_of)
    return publish_table(marketing.sort_creatives(report), f"{out}/creative_performance")


def build_halo(views: CleanViews, out: str, lags, calculated_at) -> DataFrame:
    report = halo.halo_report(
        halo.daily_spend(views.insights), halo.daily_revenue(views.shipments), lags, calculated_at
    )
    return publish_table(report, f"{out}/halo_correlations")


def pnl_build(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    tax_rate: Decimal = DEFAULT_TAX_RATE,
    skip_invalid_json: bool = False,
) -> DataFrame:
    """Raw storefront, marketplace and ad feeds to stored daily and monthly P&L tables.

    Publishes the five cleaned views it uses and returns the stored monthly table.
    Malformed JSON in a row it uses stops the job. With ``skip_invalid_json`` such rows are
    left out instead and listed in the table ``raw_json_quarantine``.
    """
    out = _out(spark, "pnl_build", root, out_dir)
    raw = load_feeds(spark, root)
    if skip_invalid_json:
        publish_table(audits.raw_json_validation(raw), f"{out}/raw_json_quarantine")
        raw = valid_feeds(raw)
    else:
        raw = ChainMap({"ad_insights": staging.checked_actions(raw["ad_insights"])}, raw)
    clean_views(raw).publish()
    _, monthly = build_daily_and_monthly(daily_pnl_from_raw(raw, tax_rate), out)
    return monthly


def profit_build(
    spark: SparkSession, root: str, out_dir: str | None = None, tax_rate: Decimal = DEFAULT_TAX_RATE
) -> DataFrame:
    """Raw feeds of both platforms to a stored daily profit table.

    Counts each order, shipment line, payout line and ad-day once. Malformed JSON in a row it uses
    stops the job. Returns the stored table.
    """
    raw = load_feeds(spark, root)
    checked = ChainMap({"ad_insights": staging.checked_actions(raw["ad_insights"])}, raw)
    feeds = deduplicated_feeds(checked, PNL_ORDER_COLUMNS, PNL_INSIGHT_COLUMNS)
    profit = settlements.daily_profit(
        daily_pnl_from_raw(feeds, tax_rate),
        raw["marketplace_shipments"],
        raw["marketplace_settlements"],
        raw["marketplace_sku_costs"],
        tax_rate,
    )
    return publish_table(finance.sort_daily(profit), f"{_out(spark, 'profit_build', root, out_dir)}/daily_profit")


def marketing_build(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    as_of=None,
    calculated_at=None,
    lags=DEFAULT_HALO_LAGS,
) -> DataFrame:
    """Raw ad feeds and shipments to stored creative performance and halo tables.

    The two reports are independent and are written concurrently. Returns the
    stored creative performance table.
    """
    out = _out(spark, "marketing_build", root, out_dir)
    raw = load_feeds(spark, root)
    views = clean_views(raw).publish()
    with ThreadPoolExecutor(max_workers=2) as pool:
        creatives = pool.submit(build_creatives, views, out, as_of)
        pool.submit(build_halo, views, out, lags, calculated_at).result()
        return creatives.result()


def materialize_views(views: CleanViews, out: str) -> CleanViews:
    """Write the cleaned views once and publish them over the stored copies.

    The nightly job reads each view several times (reports and row counts);
    parsing the raw JSON once and reading Parquet afterwards is cheaper than
    recomputing the view for every reader.
    """
    stored = {}
    for attr, view in CleanViews.VIEW_NAMES.items():
        stored[attr] = publish_view(publish_table(getattr(views, attr), f"{out}/views/{view}"), view)
    return CleanViews(bridge=views.bridge, **stored)


def run_report_tests(views: CleanViews, daily: DataFrame, monthly: DataFrame, halo_df: DataFrame, creatives: DataFrame) -> DataFrame:
    return quality.report_tests(views.orders, daily, monthly, halo_df, creatives)


def report_tests(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    tax_rate: Decimal = DEFAULT_TAX_RATE,
    as_of=None,
    calculated_at=None,
) -> DataFrame:
    """Build the tested relations, then run the eight data tests; one row per test."""
    out = _out(spark, "report_tests", root, out_dir)
    raw = load_feeds(spark, root)
    views = clean_views(raw).publish()
    daily, monthly = build_daily_and_monthly(daily_pnl_from_raw(raw, tax_rate), out)
    creatives = build_creatives(views, out, as_of)
    halo_df = build_halo(
        views, out, DEFAULT_HALO_LAGS,
        calculated_at,
    )
    return publish_table(run_report_tests(views, daily, monthly, halo_df, creatives), f"{out}/report_tests")


def pnl_reconciliation(
    spark: SparkSession, root: str, out_dir: str | None = None, tax_rate: Decimal = DEFAULT_TAX_RATE
) -> DataFrame:
    """Build the stored daily and monthly P&L tables, then reconcile them; empty when they agree."""
    out = _out(spark, "pnl_reconciliation", root, out_dir)
    daily, monthly = build_daily_and_monthly(daily_pnl_from_raw(load_feeds(spark, root), tax_rate), out)
    return quality.pnl_reconciliation(daily, monthly)


def report_tests_results(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The test results stored by the last ``nightly_refresh`` of ``root``."""
    return spark.read.parquet(f"{_out(spark, 'nightly_refresh', root, out_dir)}/report_tests")


def assert_tests_pass(results: DataFrame) -> None:
    """Raise ``DataTestFailure`` listing the failed tests, if any."""
    failed = results.filter("status = 'fail'").select("test_name", "failures").collect()
    if failed:
        detail = ", ".join(f"{r.test_name}={r.failures}" for r in failed)
        raise DataTestFailure(f"data tests failed: {detail}")


NIGHTLY_RELATIONS = (
    "clean_orders",
    "order_line_costs",
    "refund_totals",
    "clean_shipments",
    "clean_ad_insights",
    "clean_creatives",
    "daily_pnl",
    "monthly_pnl",
    "creative_performance",
    "halo_correlations",
)


def nightly_refresh(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    tax_rate: Decimal = DEFAULT_TAX_RATE,
    as_of=None,
    calculated_at=None,
) -> DataFrame:
    """Rebuild every cleaned view and report table from the raw feeds, then run the tests.

    Views are materialized once, the three independent report chains (daily
    then monthly P&L, creatives, halo) are written concurrently, and the eight
    data tests run over the stored results. Returns one row per built relation
    with its row count; the test results are stored next to the tables.
    """
    out = _out(spark, "nightly_refresh", root, out_dir)
    raw = load_feeds(spark, root)
    views = materialize_views(clean_views(raw), out)
    with ThreadPoolExecutor(max_workers=3) as pool:
        pnl = pool.submit(build_daily_and_monthly, daily_pnl_from(views, tax_rate), out)
        creatives_f = pool.submit(build_creatives, views, out, as_of)
        halo_f = pool.submit(build_halo, views, out, DEFAULT_HALO_LAGS, calculated_at)
        daily, monthly = pnl.result()
        creatives, halo_df = creatives_f.result(), halo_f.result()
    publish_table(run_report_tests(views, daily, monthly, halo_df, creatives), f"{out}/report_tests")
    built = {
        "clean_orders": views.orders,
        "order_line_costs": views.lines,
        "refund_totals": views.refunds,
        "clean_shipments": views.shipments,
        "clean_ad_insights": views.insights,
        "clean_creatives": views.creatives,
        "daily_pnl": daily,
        "monthly_pnl": monthly,
        "creative_performance": creatives,
        "halo_correlations": halo_df,
    }
    counts = [(name, built[name].count()) for name in NIGHTLY_RELATIONS]
    return spark.createDataFrame(counts, "relation string, row_count bigint")


def land_table(source: DataFrame, target: str) -> DataFrame:
    """Copy a source table into the lake unchanged (every row once) and return the stored copy."""
    return publish_table(source, target)


def land_raw_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw storefront orders with their declared schema, replacing the previous copy.

    The source here is the exported feed under ``root``; Spark reads it in
    parallel splits. For a live database use ``marginflow.sources.read_jdbc``
    (parallel ranges of ``id``) and pass the result to ``land_table``.
    """
    out = _out(spark, "land_raw_orders", root, out_dir)
    source = conform(read_source(spark, "shop_orders", f"{root.rstrip('/')}/shop_orders.parquet"), SHOP_ORDERS)
    return land_table(source, f"{out}/shop_orders")
