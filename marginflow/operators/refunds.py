"""Refunds set against what was sold: shares per order line, and the order's state at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.config import DEFAULT_UTC_OFFSET_HOURS
from marginflow.functions.expressions import local_date, month_start, z
from marginflow.operators import staging
from marginflow.schemas import MONEY, MONEY_SUM

# Whole cents and their products.
CENTS = T.DecimalType(38, 0)


def refund_shares(latest_orders: DataFrame, refunds: DataFrame, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """Each refund shared out over the lines of its order, in proportion to their value, to the cent.

    Every line gets its exact share rounded down; the cents left over go one each to the lines that
    lost most by rounding, earlier lines first. Lines share equally if their values add up to 0. Refunds
    of orders that are not paid, or have no lines, have no rows. ``line_no`` counts from 0.

    All lines of an order come from one JSON text, so they are ranked inside the row.
    """
    priced = F.transform(
        staging.parsed_line_items(),
        lambda item, i: F.struct(
            i.alias("line_no"),
            item["sku"].alias("sku"),
            (z(item["quantity"].cast(T.IntegerType()) * item["price"].cast(MONEY), MONEY_SUM) * 100).cast(CENTS).alias("value"),
        ),
    )
    orders = (
        staging.paid_orders(latest_orders)
        .select(F.col("id").alias("order_id"), local_date("created_at", utc_offset_hours).alias("order_date"), priced.alias("lines"))
        .filter(F.size("lines") > 0)
        .withColumn("total", F.aggregate("lines", F.lit(0).cast(CENTS), lambda total, line: (total + line["value"]).cast(CENTS)))
    )
    cents = (z("refund_amount", MONEY_SUM) * 100).cast(CENTS)
    joined = refunds.select("refund_id", "order_id", cents.alias("cents")).join(orders, "order_id")

    even = F.col("total") == 0
    whole = F.when(even, F.size("lines")).otherwise(F.abs("total")).cast(CENTS)

    def share(line: F.Column) -> F.Column:
        exact = F.col("cents") * F.when(even, F.lit(1)).otherwise(line["value"] * F.signum("total").cast(T.IntegerType())).cast(CENTS)
        lost = F.pmod(exact.cast(CENTS), F.col("whole"))
        down = ((exact.cast(CENTS) - lost) / F.col("whole")).cast(T.LongType())
        return F.struct((-lost).alias("lost"), line["line_no"].alias("line_no"), line["sku"].alias("sku"), down.alias("down"))

    ranked = joined.withColumn("whole", whole).withColumn("shares", F.array_sort(F.transform("lines", share)))
    given = F.aggregate("shares", F.lit(0).cast("long"), lambda total, s: total + s["down"])
    per_line = ranked.select(
        "refund_id", "order_id", "order_date", (F.col("cents") - given).alias("left_over"), F.posexplode("shares").alias("place", "share")
    )
    full = F.col("share.down") + (F.col("place") < F.col("left_over")).cast("long")
    return per_line.select(
        "refund_id", "order_id", "order_date", "share.line_no", "share.sku", (full.cast(T.DecimalType(26, 0)) * F.expr("0.01BD")).cast(MONEY_SUM).alias("refund_share")
    )


def sku_margin_after_refunds(lines: DataFrame, shares: DataFrame) -> DataFrame:
    """Revenue, refunds, cost of goods and margin per (month, SKU) of costed order lines and refund shares; NULL groups kept."""
    zero = F.lit(0).cast(MONEY_SUM)
    value = z(F.col("quantity") * F.col("unit_price"), MONEY_SUM)
    month = month_start("order_date").alias("month")
    sold = lines.select(month, "sku", value.alias("revenue"), zero.alias("refunds"), z("line_cogs", MONEY_SUM).alias("cogs"))
    returned = shares.select(month, "sku", zero.alias("revenue"), F.col("refund_share").alias("refunds"), zero.alias("cogs"))
    sums = sold.unionByName(returned).groupBy("month", "sku").agg(*[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("revenue", "refunds", "cogs")])
    return sums.withColumn("margin", (F.col("revenue") - F.col("refunds") - F.col("cogs")).cast(MONEY_SUM))


def refund_order_state(shop_refunds: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Each refund with the version of its order in force when it was made.

    Refunds and versions are put in one time line per order and day, where each refund sees the last
    version before it. The last version of earlier days comes from one short row per order and day, so
    an order with very many refunds or versions is spread over its days.
    """
    version = F.struct(F.col("updated_at").alias("version_at"), "financial_status", "cancelled_at", "total_price")
    versions = shop_orders.groupBy("id", "updated_at").agg(*[F.first(c).alias(c) for c in ("financial_status", "cancelled_at", "total_price")])
    refund_type = "struct<refund_id:bigint>"
    events = versions.select(
        F.col("id").alias("order_id"), F.col("updated_at").alias("at"), version.alias("version"), F.lit(None).cast(refund_type).alias("refund")
    ).unionByName(
        shop_refunds.select(
            "order_id",
            F.col("created_at").alias("at"),
            F.lit(None).cast(versions.select(version.alias("v")).schema["v"].dataType).alias("version"),
            F.struct(F.col("id").alias("refund_id")).alias("refund"),
        )
    )
    events = events.withColumn("day", F.col("at").cast("date"))

    order = Window.partitionBy("order_id").orderBy("day")
    days = events.groupBy("order_id", "day").agg(F.max("version").alias("last"))
    days = days.select(
        "order_id",
        "day",
        F.last("last", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.max(F.col("last").isNotNull()).over(Window.partitionBy("order_id")).alias("known"),
    )
    # Versions sort before refunds of the same time.
    within = Window.partitionBy("order_id", "day").orderBy("at", F.col("refund").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = events.withColumn("version", F.last("version", ignorenulls=True).over(within)).filter(F.col("refund").isNotNull())
    found = F.when(F.col("in_force").isNotNull(), "in_force").when(F.col("known"), "only_later").otherwise("no_order")
    return (
        seen.join(days, ["order_id", "day"])
        .withColumn("in_force", F.coalesce("version", "earlier"))
        .select("refund.refund_id", "order_id", F.col("at").alias("refunded_at"), found.alias("found"), "in_force.*")
    )
