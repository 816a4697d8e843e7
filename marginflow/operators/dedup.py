"""Current-state and de-duplicated versions of the append-only raw feeds.

The feeds are loaded by append-only syncs: an order appears once per captured
version, the ad network restates recent days, and overlapping report downloads
repeat shipment lines. These functions pick the one row that counts.

All of them are aggregates (``max_by`` or first-per-key), not ranking windows:
each map task reduces a key to one row before the shuffle, so a key holding a large
share of the rows does not end up in one task. Spark sorts within tasks for this, as
the rows carried along do not fit its hash aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """The row with the greatest ``order_by`` for each key, all columns unchanged.

    Rows that tie on (keys, order_by) must be identical, so the choice among them
    does not matter. The ordering column must never be NULL (the feeds promise
    this for their version and load timestamps). Pass ``columns`` to keep only
    the columns a caller needs: Catalyst cannot prune fields inside the
    aggregated struct, so unused columns would otherwise be read and shuffled.
    """
    if columns is not None:
        df = df.select(*dict.fromkeys([*keys, order_by, *columns]))
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order_by)).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def orders_latest_version(shop_orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current state of each storefront order: its version with the greatest ``updated_at``."""
    return latest_per_key(shop_orders, ["id"], "updated_at", columns)


def insights_latest_restatement(ad_insights: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Final metrics per (ad, day): the most recently loaded restatement."""
    return latest_per_key(ad_insights, ["ad_id", "date_start"], "_airbyte_extracted_at", columns)


def shipments_dedup(marketplace_shipments: DataFrame) -> DataFrame:
    """One row per shipment line id; copies from overlapping downloads are identical."""
    return marketplace_shipments.dropDuplicates(["shipment_item_id"])
