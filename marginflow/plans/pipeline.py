"""Wiring of the pipelines: raw feeds -> cleaned views -> reports.

``CleanViews`` holds the six cleaned views (plus the ad-to-creative bridge) as
lazy DataFrames. Nothing is computed until a report is written or collected,
so Catalyst optimizes each report end to end, from the Parquet scan up.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marginflow.config import DEFAULT_ACTION_TYPE, DEFAULT_TAX_RATE, DEFAULT_UTC_OFFSET_HOURS
from marginflow.operators import audits, dedup, finance, staging
from marginflow.sources.raw import FEEDS, Feeds
from marginflow.sources.sinks import publish_view


class RawFeeds(Mapping):
    """The raw feeds under a root; each is opened with its declared schema on first use.

    A report touches only the feeds it reads, so unused feeds are never listed.
    """

    def __init__(self, spark: SparkSession, root: str, pattern: str = "{root}/{name}.parquet"):
        self._spark = spark
        self._feeds = Feeds(root, pattern)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in FEEDS:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = self._feeds.read(self._spark, name)
        return self._opened[name]

    def __iter__(self):
        return iter(FEEDS)

    def __len__(self) -> int:
        return len(FEEDS)


def load_feeds(spark: SparkSession, root: str, pattern: str = "{root}/{name}.parquet") -> RawFeeds:
    """All raw feeds under ``root`` with their declared schemas (opened on first use)."""
    return RawFeeds(spark, root, pattern)


def valid_feeds(raw: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """The raw feeds without the rows whose JSON columns are malformed or of the wrong shape."""
    checked = dict.fromkeys(feed for feed, _, _ in audits.JSON_CHECKS)
    return ChainMap({name: audits.valid_json_rows(raw[name], name) for name in checked}, raw)


@dataclass(frozen=True)
class CleanViews:
    orders: DataFrame
    lines: DataFrame
    refunds: DataFrame
    shipments: DataFrame
    insights: DataFrame
    creatives: DataFrame
    bridge: DataFrame

    VIEW_NAMES = {
        "orders": "clean_orders",
        "lines": "order_line_costs",
        "refunds": "refund_totals",
        "shipments": "clean_shipments",
        "insights": "clean_ad_insights",
        "creatives": "clean_creatives",
    }

    def publish(self) -> CleanViews:
        """Register the six cleaned views in the session catalog."""
        for attr, view in self.VIEW_NAMES.items():
            publish_view(getattr(self, attr), view)
        return self


def clean_views(
    raw: Mapping[str, DataFrame],
    utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
    action_type: str = DEFAULT_ACTION_TYPE,
) -> CleanViews:
    return CleanViews(
        orders=staging.clean_orders(raw["shop_orders"], utc_offset_hours),
        lines=staging.order_line_costs(raw["shop_orders"], raw["sku_costs"], utc_offset_hours),
        refunds=staging.refund_totals(raw["shop_refunds"], utc_offset_hours),
        shipments=staging.clean_shipments(raw["marketplace_shipments"], utc_offset_hours),
        insights=staging.clean_ad_insights(raw["ad_insights"], action_type),
        creatives=staging.clean_creatives(raw["ad_creatives"]),
        bridge=staging.ad_creative_bridge(raw["ads"]),
    )


# Raw columns the P&L reads from the feeds that get de-duplicated.
PNL_ORDER_COLUMNS = (
    "created_at", "cancelled_at", "financial_status", "subtotal_price", "total_discounts",
    "total_shipping_price_set", "line_items",
)
PNL_INSIGHT_COLUMNS = ("spend",)


def deduplicated_feeds(
    raw: Mapping[str, DataFrame],
    order_columns: tuple[str, ...] | None = None,
    insight_columns: tuple[str, ...] | None = None,
) -> Mapping[str, DataFrame]:
    """Raw feeds with order versions, restated ad-days and repeated shipment lines collapsed.

    ``order_columns`` and ``insight_columns`` limit the de-duplicated feeds to
    the columns a report uses (all columns by default).
    """
    replaced = {
        "shop_orders": dedup.orders_latest_version(raw["shop_orders"], order_columns),
        "marketplace_shipments": dedup.shipments_dedup(raw["marketplace_shipments"]),
        "ad_insights": dedup.insights_latest_restatement(raw["ad_insights"], insight_columns),
    }
    return ChainMap(replaced, raw)


def daily_pnl_from(views: CleanViews, tax_rate: Decimal = DEFAULT_TAX_RATE) -> DataFrame:
    """Daily P&L from (possibly stored) cleaned views."""
    return finance.daily_pnl(views.orders, views.lines, views.refunds, views.shipments, views.insights, tax_rate)


def daily_pnl_from_raw(
    raw: Mapping[str, DataFrame],
    tax_rate: Decimal = DEFAULT_TAX_RATE,
    utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Daily P&L straight from the raw feeds, one scan per feed and one shuffle by date."""
    return finance.daily_pnl_from_feeds(
        raw["shop_orders"], raw["shop_refunds"], raw["marketplace_shipments"], raw["ad_insights"], raw["sku_costs"],
        tax_rate, utc_offset_hours,
    )
