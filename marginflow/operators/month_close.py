"""Closed months: the feeds as they stood at a month's close, and how far its P&L has moved since."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.config import DEFAULT_UTC_OFFSET_HOURS
from marginflow.functions.expressions import local_date, month_start, utc_instant, z
from marginflow.operators.dedup import latest_per_key
from marginflow.schemas import MONEY_SUM

# Days after the first of the next month at which a month closes, at 00:00 UTC.
DEFAULT_CLOSE_DAYS = 5
LOADED = "_airbyte_extracted_at"


def close_time(month: Column, close_days: int) -> Column:
    """The instant at which the month starting on the date ``month`` closes."""
    return utc_instant(F.date_add(F.add_months(month, 1), close_days))


def loaded_by_close(feed: DataFrame, date: Column, close_days: int = DEFAULT_CLOSE_DAYS) -> DataFrame:
    """Rows of a feed that were loaded before the month of their own ``date`` closed."""
    return feed.filter(F.col(LOADED) < close_time(month_start(date), close_days))


def orders_at_close(
    shop_orders: DataFrame,
    columns: Sequence[str],
    close_days: int = DEFAULT_CLOSE_DAYS,
    utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
) -> DataFrame:
    """Each order in the version that was the latest when its month closed.

    Versions of an order may disagree about its creation time, and so about its month. Such
    orders are looked at on the close of every month they name; the few of them are found first.
    """
    month = month_start(local_date("created_at", utc_offset_hours))
    versions = shop_orders.select("id", "updated_at", LOADED, *columns).withColumn("_month", month)
    months = F.collect_set("_month")
    moved = (
        versions.groupBy("id")
        .agg(months.alias("_months"), F.max(F.col("_month").isNull().cast("int")).alias("_undated"))
        .filter(F.size("_months") + F.col("_undated") > 1)
        .select("id", "_months")
    )
    closing = versions.join(moved, "id", "left").withColumn("_closing", F.explode(F.coalesce("_months", F.array("_month"))))
    known = closing.filter(F.col(LOADED) < close_time(F.col("_closing"), close_days))
    latest = latest_per_key(known, ["id", "_closing"], "updated_at", [*columns, "_month"])
    return latest.filter("_month = _closing").drop("_month", "_closing")


def month_close_drift(at_close: DataFrame, now: DataFrame) -> DataFrame:
    """Monthly orders, net revenue and ad spend at the close and now, from two daily P&Ls."""
    both = at_close.withColumn("closed", F.lit(True)).unionByName(now.withColumn("closed", F.lit(False)))

    def total(measure: str, closed: bool) -> Column:
        kind = T.LongType() if measure == "orders" else MONEY_SUM
        return z(F.sum(F.when(F.col("closed") == closed, F.col(measure))), kind)

    measures = ("orders", "net_revenue", "meta_ad_spend")
    names = [(f"{m}_{when}", total(m, when == "at_close")) for m in measures for when in ("at_close", "now")]
    sums = both.filter("date is not null").groupBy(month_start("date").alias("month"), "platform")
    change = F.col("net_revenue_now") - F.col("net_revenue_at_close")
    return sums.agg(*[value.alias(name) for name, value in names]).withColumn("net_change", change.cast(MONEY_SUM))
