"""Lagged correlation between ad spend and marketplace revenue, kept current from two streams."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marginflow.config import DEFAULT_HALO_LAGS, DEFAULT_UTC_OFFSET_HOURS
from marginflow.functions.expressions import local_date, strength, z
from marginflow.operators.halo import lagged_pairs
from marginflow.plans.incremental import KeyedTable, VersionedTable
from marginflow.schemas import MONEY, MONEY_SUM
from marginflow.session import materialize, output_dir
from marginflow.streaming.jobs import _once_per_epoch, _run, _start, read_stream

SPEND, REVENUE = "spend", "revenue"
SQUARE = T.DecimalType(38, 4)
# Sums over the pairs of a lag. In whole decimals, so that a pair can be taken out again exactly.
MOMENTS = {
    "pairs": lambda x, y: F.lit(1),
    "sx": lambda x, y: x,
    "sy": lambda x, y: y,
    "sxx": lambda x, y: x * x,
    "syy": lambda x, y: y * y,
    "sxy": lambda x, y: x * y,
}


def _moments(series: DataFrame, lags: Iterable[int], starts: DataFrame, sign: int) -> DataFrame:
    """Signed sums per lag over the pairs ``(lag_days, date)`` in ``starts``."""
    x, y = (series.filter(F.col(c).isNotNull()).select("date", c) for c in ("x", "y"))
    pairs = lagged_pairs(x, y, lags).join(starts, ["lag_days", "date"], "left_semi")
    return pairs.groupBy("lag_days").agg(*[F.sum((sign * f(F.col("x"), F.col("y"))).cast(SQUARE)).cast(SQUARE).alias(m) for m, f in MOMENTS.items()])


def _rows(spark: SparkSession, state: DataFrame | None, columns: str) -> DataFrame:
    """The series (``date, x, y``) or the moments out of the stored state, which holds both."""
    empty = spark.createDataFrame([], columns)
    return empty if state is None else state.filter(F.col(empty.columns[0]).isNotNull()).select(*empty.columns)


SERIES = "date date, x decimal(28,2), y decimal(28,2)"
SUMS = "lag_days int, " + ", ".join(f"{m} decimal(38,4)" for m in MOMENTS)


def start_halo_correlations(
    spark: SparkSession,
    insights_path: str,
    shipments_path: str,
    target: str,
    checkpoint: str,
    lags: Iterable[int] = DEFAULT_HALO_LAGS,
    utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS,
    **kw,
) -> StreamingQuery:
    """Maintain the sums behind the lagged correlations as ad and shipment rows arrive.

    The rows that count, the latest restatement of each ad-day and one copy of each shipment line, are
    kept in monthly partitions. A batch merges into the months it touches, which gives their new daily
    sums. For days that changed, the pairs they take part in are taken out of the stored moments with
    their old values and added with the new ones. Series and moments are replaced in one commit.
    """
    lags = tuple(lags)
    ads = read_stream(spark, "ad_insights", insights_path).select(
        F.lit(SPEND).alias("feed"), F.col("ad_id").alias("key"), F.col("date_start").alias("date"), F.col("spend").alias("amount"), "_airbyte_extracted_at"
    )
    lines = read_stream(spark, "marketplace_shipments", shipments_path).filter(F.col("amazon_order_id").isNotNull()).select(
        F.lit(REVENUE).alias("feed"),
        F.col("shipment_item_id").alias("key"),
        local_date("purchase_date", utc_offset_hours).alias("date"),
        z("item_price", MONEY).alias("amount"),
        "_airbyte_extracted_at",
    )
    counted = KeyedTable(spark, f"{target}/rows", ["feed", "key", "date"], "_airbyte_extracted_at", F.trunc("date", "month"))
    state = VersionedTable(spark, f"{target}/state")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.filter(F.col("date").isNotNull())
        if not _once_per_epoch(state, epoch_id) or batch.isEmpty():
            return
        months = counted.merge(batch)

        def total(feed: str) -> F.Column:
            return F.sum(F.when(F.col("feed") == feed, F.col("amount"))).cast(MONEY_SUM)

        fresh = materialize(months.groupBy("date").agg(total(SPEND).alias("x"), total(REVENUE).alias("y")))
        stored = state.current()
        before, sums = _rows(spark, stored, SERIES), _rows(spark, stored, SUMS)
        untouched = before.join(fresh.select("date"), "date", "left_anti")
        after = untouched.unionByName(fresh)
        changed = fresh.join(before.select("date", F.struct("x", "y").alias("old")), "date", "left").filter(
            ~F.struct("x", "y").eqNullSafe(F.col("old"))
        )
        # A day takes part in a pair of each lag as the day of the spend, and as the day of the revenue.
        lag = F.explode(F.array(*[F.lit(v) for v in lags])).alias("lag_days")
        starts = changed.select("date", lag).select("lag_days", F.explode(F.array("date", F.date_sub("date", F.col("lag_days")))).alias("date")).distinct()
        moved = sums.unionByName(_moments(before, lags, starts, -1)).unionByName(_moments(after, lags, starts, 1))
        moments = moved.groupBy("lag_days").agg(*[F.sum(m).cast(SQUARE).alias(m) for m in MOMENTS])
        state.commit(after.unionByName(moments, allowMissingColumns=True), epoch=epoch_id)

    return _start(ads.unionByName(lines), handle, checkpoint, **kw)


def read_halo_correlations(spark: SparkSession, target: str) -> DataFrame:
    """Correlation and slope per lag, from the stored moments alone; undefined lags are left out."""
    sums = _rows(spark, VersionedTable(spark, f"{target}/state").current(), SUMS)

    def spread(ab: str, a: str, b: str) -> F.Column:
        return (F.col("pairs") * F.col(ab)).cast(SQUARE) - (F.col(a) * F.col(b)).cast(SQUARE)

    parts = sums.select("lag_days", "pairs", spread("sxx", "sx", "sx").alias("xx"), spread("syy", "sy", "sy").alias("yy"), spread("sxy", "sx", "sy").alias("xy"))
    xx, yy, xy = (F.col(c).cast("double") for c in ("xx", "yy", "xy"))
    return (
        parts.filter((F.col("pairs") >= 2) & (F.col("xx") > 0) & (F.col("yy") > 0))
        .select("lag_days", F.col("pairs").cast("long").alias("pairs"), (xy / F.sqrt(xx) / F.sqrt(yy)).alias("correlation"), (xy / xx).alias("dollar_impact"))
        .withColumn("strength", strength("correlation"))
    )


def streaming_halo_correlations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    base, feeds = out_dir.rstrip("/") if out_dir else output_dir(spark, "streaming_halo_correlations", root), root.rstrip("/")
    _run(start_halo_correlations(spark, f"{feeds}/ad_insights.parquet", f"{feeds}/marketplace_shipments.parquet", f"{base}/table", f"{base}/checkpoint"))
    return read_halo_correlations(spark, f"{base}/table")
