"""What the captured versions of storefront orders tell about time: payment states, and changes between snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.config import DEFAULT_UTC_OFFSET_HOURS
from marginflow.functions.expressions import local_date, month_start
from marginflow.operators import dedup, staging

SECONDS_A_DAY = 86_400
# Width of the order id ranges whose checksums are compared. Ids grow with time, so old ranges rarely change.
ORDER_ID_RANGE = 100_000


def payment_state_durations(shop_orders: DataFrame, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """Number and length of the stays in each payment state, per month in which they began.

    A stay joins neighbouring versions with the same status. Repeated deliveries of a version are
    removed before the shuffle, so an order's window holds its distinct versions only.
    """
    versions = shop_orders.groupBy("id", "updated_at").agg(F.first("financial_status").alias("financial_status"))
    along = Window.partitionBy("id").orderBy("updated_at")
    before = F.lag(F.struct("financial_status")).over(along)
    starts = versions.withColumn("before", before).filter(
        F.col("before").isNull() | ~F.col("before.financial_status").eqNullSafe(F.col("financial_status"))
    )
    stays = starts.withColumn("length", (F.lead("updated_at").over(along) - F.col("updated_at")).cast("interval second").cast("decimal(20,6)"))
    month = month_start(local_date("updated_at", utc_offset_hours)).alias("month")
    ended = F.count("length")
    return stays.groupBy(month, "financial_status").agg(
        F.count(F.lit(1)).alias("stays"),
        ended.alias("ended"),
        F.when(ended > 0, F.sum("length").cast("double") / F.nullif(ended, F.lit(0)) / SECONDS_A_DAY).alias("mean_days"),
        (F.max("length").cast("double") / SECONDS_A_DAY).alias("max_days"),
    )


def paid_orders_at(shop_orders: DataFrame, instant: dt.datetime, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """The cleaned paid orders as known at ``instant``: latest versions among the rows loaded before it."""
    loaded = shop_orders.filter(F.col("_airbyte_extracted_at") < F.lit(instant))
    return staging.clean_orders(dedup.orders_latest_version(loaded), utc_offset_hours)


def store_snapshot(orders: DataFrame, path: str, id_range: int = ORDER_ID_RANGE) -> None:
    """Store a version of the paid-orders table in ranges of the order id, with a checksum for each range."""
    ranged = orders.withColumn("id_range", F.floor(F.col("order_id") / id_range))
    ranged.hint("rebalance", "id_range").write.mode("overwrite").partitionBy("id_range").parquet(f"{path}/orders")
    stored = read_snapshot(orders.sparkSession, path, orders.schema)
    sums = stored.groupBy("id_range").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*orders.columns)).alias("checksum"))
    sums.write.mode("overwrite").parquet(f"{path}/checksums")


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("id_range", T.LongType())])).parquet(f"{path}/orders")


def snapshot_changes(spark: SparkSession, first: str, second: str, schema: T.StructType) -> DataFrame:
    """Orders inserted, changed or deleted between two stored snapshots.

    Ranges with equal checksums are not read.
    """
    sums = [spark.read.parquet(f"{path}/checksums").select("id_range", F.struct("n", "checksum").alias(name)) for path, name in ((first, "a"), (second, "b"))]
    differing = sums[0].join(sums[1], "id_range", "full_outer").filter(~F.col("a").eqNullSafe(F.col("b"))).select("id_range")
    # One number per range of ids.
    ranges = [r.id_range for r in differing.collect()]
    before, after = (
        read_snapshot(spark, path, schema).filter(F.col("id_range").isin(ranges)).select("order_id", F.struct(*schema.fieldNames()).alias(name))
        for path, name in ((first, "before"), (second, "after"))
    )
    change = F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "deleted").otherwise("changed")
    return (
        before.join(after, "order_id", "full_outer")
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .select(
            "order_id",
            change.alias("change"),
            F.col("before.status").alias("status_before"),
            F.col("after.status").alias("status_after"),
            F.col("before.gross_revenue").alias("gross_before"),
            F.col("after.gross_revenue").alias("gross_after"),
        )
    )
