"""Audits of the raw feeds and of what the P&L attributes or loses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.config import DEFAULT_UTC_OFFSET_HOURS, PAID_STATUSES
from marginflow.functions.expressions import listed_json, local_date, month_start, utc_wall_time, z
from marginflow.schemas import MONEY_SUM


def duplicate_source_rows(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Sales source row ids that occur more than once (they count twice in the P&L)."""
    rows = orders.select("source_row_id", "platform").unionByName(shipments.select("source_row_id", "platform"))
    return (
        rows.groupBy("source_row_id", "platform")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def refunds_without_revenue(refunds: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Refunds subtracted in the P&L although their order adds no revenue.

    One aggregate over the raw orders tells, per order id, whether any of its
    rows passes the paid, uncancelled filter; refunds are then matched to it.
    """
    counted = (F.col("cancelled_at").isNull() & F.col("financial_status").isin(*PAID_STATUSES)).cast("int")
    status = shop_orders.groupBy(F.col("id").alias("order_id")).agg(F.max(F.coalesce(counted, F.lit(0))).alias("_counted"))
    joined = refunds.join(status, "order_id", "left").filter(F.coalesce(F.col("_counted"), F.lit(0)) == 0)
    return joined.select(
        "refund_id",
        "order_id",
        "refund_date",
        "refund_amount",
        F.when(F.col("_counted").isNotNull(), F.lit("order_not_counted")).otherwise(F.lit("order_not_found")).alias("reason"),
    )


def unattributed_amounts(refunds: DataFrame, insights: DataFrame, orders: DataFrame) -> DataFrame:
    """Days whose storefront refunds or ad spend vanish from the P&L (no storefront sale that day)."""
    zero = F.lit(0).cast(MONEY_SUM)
    returns = refunds.groupBy(F.col("refund_date").alias("date")).agg(F.sum("refund_amount").alias("r"), zero.alias("s"))
    spend = insights.groupBy(F.col("insight_date").alias("date")).agg(zero.alias("r"), F.sum(F.col("spend").cast(MONEY_SUM)).alias("s"))
    sale_days = orders.groupBy(F.col("order_date").alias("date")).agg(F.lit(1).alias("sold"))
    # One short row per date and feed meets here, never a raw row.
    totals = (
        returns.unionByName(spend)
        .filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(z(F.sum("r"), MONEY_SUM).alias("lost_returns"), z(F.sum("s"), MONEY_SUM).alias("lost_ad_spend"))
        .join(sale_days, "date", "left_anti")
    )
    return totals.select("date", "lost_returns", "lost_ad_spend")


def late_rows_by_feed(
    shop_orders: DataFrame,
    shop_refunds: DataFrame,
    marketplace_shipments: DataFrame,
    ad_insights: DataFrame,
    late_hours: int = 168,
) -> DataFrame:
    """Row count, late rows and maximum load delay per (feed, UTC load month).

    Event times are UTC wall times; an ad-day's event time is the midnight that
    ends it. A row is late when it loads more than ``late_hours`` after its event.
    """

    def feed(df: DataFrame, name: str, event: F.Column) -> DataFrame:
        return df.select(
            F.lit(name).alias("feed"),
            event.cast(T.TimestampNTZType()).alias("event_at"),
            F.col("_airbyte_extracted_at").cast(T.TimestampType()).alias("loaded_at"),
        )

    rows = (
        feed(shop_orders, "shop_orders", F.col("updated_at"))
        .unionByName(feed(shop_refunds, "shop_refunds", F.col("created_at")))
        .unionByName(feed(marketplace_shipments, "marketplace_shipments", F.col("shipment_date")))
        .unionByName(feed(ad_insights, "ad_insights", F.date_add("date_start", 1).cast(T.TimestampNTZType())))
    )
    loaded_utc = utc_wall_time("loaded_at")
    delay_micros = F.timestamp_diff("MICROSECOND", F.col("event_at"), loaded_utc)
    hours = F.floor(delay_micros / F.lit(3_600_000_000)).cast(T.LongType())
    return rows.groupBy("feed", F.trunc(loaded_utc.cast(T.DateType()), "month").alias("load_month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(delay_micros > F.lit(late_hours * 3_600_000_000), 1)).alias("late_rows"),
        F.max(hours).alias("max_delay_hours"),
    )


def insights_restatement_report(ad_insights: DataFrame) -> DataFrame:
    """Ad-days loaded more than once, with the first and last loaded spend."""
    loaded = F.col("_airbyte_extracted_at")
    groups = ad_insights.groupBy("ad_id", "date_start").agg(
        F.count_distinct(loaded).alias("loads"),
        F.min_by("spend", loaded).alias("first_spend"),
        F.max_by("spend", loaded).alias("last_spend"),
    )
    return groups.filter(F.col("loads") >= 2).select(
        "ad_id",
        "date_start",
        "loads",
        "first_spend",
        "last_spend",
        (F.col("last_spend") - F.col("first_spend")).cast(T.DecimalType(18, 2)).alias("spend_change"),
    )


JSON_CHECKS = (
    ("shop_orders", "total_shipping_price_set", "object"),
    ("shop_orders", "line_items", "array"),
    ("shop_refunds", "refund_line_items", "array"),
    ("ad_insights", "actions", "array"),
    ("ad_insights", "action_values", "array"),
    ("ads", "creative", "object"),
)


def _is_object(v: F.Column) -> F.Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def json_problem(c: F.Column, shape: str) -> F.Column:
    """'malformed', 'wrong_shape' or NULL (valid, or SQL NULL) for a JSON text column.

    The text is parsed once into a variant; its kind is tested with typed
    ``try_variant_get`` casts (an object reads as a map, an array as an array
    of variants), which avoids building a schema for the whole document.
    """
    def judged(v: F.Column) -> F.Column:
        if shape == "object":
            ok = F.try_variant_get(v, "$[0]", "map<string,variant>").isNotNull()
        else:
            elements = F.try_variant_get(v, "$[0]", "array<variant>")
            ok = elements.isNotNull() & F.forall(elements, _is_object)
        complete = F.size(F.try_variant_get(v, "$", "array<variant>")) == 2
        return F.when(~F.coalesce(complete, F.lit(False)), F.lit("malformed")).when(
            ~F.coalesce(ok, F.lit(False)), F.lit("wrong_shape")
        )

    parsed = F.array(F.try_parse_json(listed_json(c, shape)))
    return F.when(c.isNotNull(), F.get(F.transform(parsed, judged), F.lit(0)))


def _row_ref(feed: str) -> F.Column:
    if feed == "ad_insights":
        return F.concat(F.col("ad_id"), F.lit(":"), F.date_format("date_start", "yyyy-MM-dd"))
    if feed == "marketplace_shipments":
        return F.col("shipment_item_id")
    return F.col("id").cast("string")


def raw_json_validation(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (raw row, JSON column) whose text is malformed or of the wrong shape.

    Each feed is scanned once; its checked columns are classified together and
    exploded into (column, problem) pairs, keeping only failures.
    """
    parts = []
    for feed_name in dict.fromkeys(f for f, _, _ in JSON_CHECKS):
        checks = [(c, s) for f, c, s in JSON_CHECKS if f == feed_name]
        problems = F.array(
            *[F.struct(F.lit(c).alias("column_name"), json_problem(F.col(c), s).alias("problem")) for c, s in checks]
        )
        part = (
            feeds[feed_name]
            .select(_row_ref(feed_name).alias("row_ref"), F.explode(problems).alias("p"))
            .filter(F.col("p.problem").isNotNull())
            .select(
                F.lit(feed_name).alias("feed"),
                F.col("p.column_name").alias("column_name"),
                "row_ref",
                F.col("p.problem").alias("problem"),
            )
        )
        parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def valid_json_rows(feed: DataFrame, feed_name: str) -> DataFrame:
    """Rows of a raw feed whose checked JSON columns are all valid (quarantine complement)."""
    checks = [(c, s) for f, c, s in JSON_CHECKS if f == feed_name]
    cond = F.lit(True)
    for c, s in checks:
        cond = cond & json_problem(F.col(c), s).isNull()
    return feed.filter(cond)


# Columns without which a row can't be given a business date.
NEEDED_DATES = {"shop_orders": "created_at", "marketplace_shipments": "purchase_date"}
CHECKED_FEEDS = tuple(dict.fromkeys([*(feed for feed, _, _ in JSON_CHECKS), *NEEDED_DATES]))


def row_problems(feed_name: str) -> F.Column:
    """What makes a raw row unusable, as ``column: problem`` texts; an empty array for a usable row."""
    found = [F.concat(F.lit(f"{c}: "), json_problem(F.col(c), shape)) for feed, c, shape in JSON_CHECKS if feed == feed_name]
    if feed_name in NEEDED_DATES:
        date = NEEDED_DATES[feed_name]
        found.append(F.when(F.col(date).isNull(), F.lit(f"{date}: missing")))
    return F.array_compact(F.array(*found))


def unusable_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """``(feed, row_ref, reasons)`` of every raw row with bad JSON or without its date; repeated rows repeat."""
    parts = [
        feeds[name].select(F.lit(name).alias("feed"), _row_ref(name).alias("row_ref"), row_problems(name).alias("reasons"))
        for name in CHECKED_FEEDS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.filter(F.size("reasons") > 0)


def usable_rows(feed: DataFrame, feed_name: str) -> DataFrame:
    """The other rows of a checked feed."""
    return feed.filter(F.size(row_problems(feed_name)) == 0)


def refund_delay_distribution(
    refunds: DataFrame, latest_orders: DataFrame, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS
) -> DataFrame:
    """Refund count and amount per whole-day delay between order and refund."""
    orders = latest_orders.select(
        F.col("id").alias("order_id"), local_date("created_at", utc_offset_hours).alias("order_day")
    )
    joined = refunds.join(orders, "order_id", "left")
    delay = F.datediff("refund_date", "order_day").cast(T.IntegerType())
    return joined.groupBy(delay.alias("delay_days")).agg(
        F.count(F.lit(1)).alias("refunds"),
        z(F.sum("refund_amount"), MONEY_SUM).alias("refund_amount"),
    )


def cancellation_rate_monthly(latest_orders: DataFrame, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """Monthly order count with cancelled, refunded and unpaid counts, on each order's latest version."""
    status = F.col("financial_status")
    rows = latest_orders.filter(F.col("created_at").isNotNull())
    sums = rows.groupBy(month_start(local_date("created_at", utc_offset_hours)).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("cancelled_at").isNotNull(), 1)).alias("cancelled"),
        F.count(F.when(status.isin("refunded", "partially_refunded"), 1)).alias("refunded"),
        F.count(F.when(status.isin("pending", "authorized", "partially_paid") | status.isNull(), 1)).alias("unpaid"),
    )
    rate = F.round(F.col("cancelled").cast(T.DecimalType(20, 0)) * 100 / F.col("orders"), 2)
    return sums.select("month", "orders", "cancelled", "refunded", "unpaid", rate.cast(T.DecimalType(10, 2)).alias("cancel_rate"))
