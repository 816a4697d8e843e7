"""Cross-channel "halo" analytics: how ad spend relates to later sales.

Inputs are reduced to daily series first (one row per calendar day with data,
via partial aggregation), so everything here works on a few thousand rows no
matter how large the raw feeds are. Lagged pairs are built with an equi-join on
``date + lag`` after exploding the lag list, which reads each series once for
all lags; ``F.lag`` would be wrong across missing days. Correlations are
grouped aggregates, so lags, months and windows are computed in parallel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.config import DEFAULT_HALO_LAGS
from marginflow.functions import kernels
from marginflow.functions.expressions import guarded_corr, guarded_slope, month_start, strength
from marginflow.schemas import MONEY_SUM
from marginflow.session import materialize


def daily_spend(insights: DataFrame) -> DataFrame:
    """x(d): cleaned ad spend per insight date (NULL dates dropped)."""
    return (
        insights.filter(F.col("insight_date").isNotNull())
        .groupBy(F.col("insight_date").alias("date"))
        .agg(F.sum("spend").cast(MONEY_SUM).alias("x"))
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """y(d): gross revenue per order date of a cleaned sales view (NULL dates dropped)."""
    return (
        sales.filter(F.col("order_date").isNotNull())
        .groupBy(F.col("order_date").alias("date"))
        .agg(F.sum("gross_revenue").cast(MONEY_SUM).alias("y"))
    )


def lagged_pairs(x: DataFrame, y: DataFrame, lags: Iterable[int]) -> DataFrame:
    """(lag_days, date, x, y) pairs of x on day d and y on day d + lag, for x(d) > 0.

    Days missing from either series are left out, not filled with zero.
    """
    lag_list = [int(v) for v in lags]
    spread = x.filter(F.col("x") > 0).select(
        F.explode(F.array(*[F.lit(v) for v in lag_list])).alias("lag_days"),
        "date",
        "x",
    )
    spread = spread.withColumn("target", F.date_add("date", F.col("lag_days")))
    later = y.select(F.col("date").alias("target"), "y")
    return spread.join(later, "target", "inner").select(
        F.col("lag_days").cast(T.IntegerType()).alias("lag_days"), "date", "x", "y"
    )


def _correlation_stats(pairs: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pairs"),
        guarded_corr("x", "y").alias("correlation"),
        guarded_slope("y", "x").alias("dollar_impact"),
    )


def _round_double(c: Column, dtype: T.DecimalType) -> Column:
    return F.round(c.cast(T.DecimalType(38, 18)), 2).cast(dtype)


def halo_report(
    x: DataFrame,
    y: DataFrame,
    lags: Iterable[int] = DEFAULT_HALO_LAGS,
    calculated_at: dt.datetime | str | Column | None = None,
    source_channel: str = "meta_ads",
    target_channel: str = "amazon",
) -> DataFrame:
    """Correlation, slope and strength per lag, rounded to 2 places; undefined lags dropped.

    Strength and order use the unrounded correlation.
    """
    stats = _correlation_stats(lagged_pairs(x, y, lags), ["lag_days"]).filter(
        F.col("correlation").isNotNull()
    )
    if isinstance(calculated_at, Column):
        when = calculated_at.cast(T.TimestampType())
    elif calculated_at is None:
        when = F.current_timestamp()
    else:
        when = F.lit(calculated_at).cast(T.TimestampType())
    return stats.orderBy(F.abs("correlation").desc()).select(
        F.lit(source_channel).alias("source_channel"),
        F.lit(target_channel).alias("target_channel"),
        "lag_days",
        _round_double(F.col("correlation"), T.DecimalType(10, 2)).alias("correlation"),
        _round_double(F.coalesce("dollar_impact", F.lit(0.0)), MONEY_SUM).alias("dollar_impact"),
        strength("correlation").alias("strength"),
        when.alias("calculated_at"),
    )


def halo_correlations(
    insights: DataFrame,
    shipments: DataFrame,
    lags: Iterable[int] = DEFAULT_HALO_LAGS,
    calculated_at: dt.datetime | str | Column | None = None,
) -> DataFrame:
    """Ad spend against later marketplace gross revenue, per lag."""
    return halo_report(daily_spend(insights), daily_revenue(shipments), lags, calculated_at, "meta_ads", "amazon")


def halo_storefront_correlations(
    insights: DataFrame,
    orders: DataFrame,
    lags: Iterable[int] = DEFAULT_HALO_LAGS,
    calculated_at: dt.datetime | str | Column | None = None,
) -> DataFrame:
    """Ad spend against later storefront gross revenue, in the halo report's shape."""
    return halo_report(daily_spend(insights), daily_revenue(orders), lags, calculated_at, "meta_ads", "shopify")


def halo_lag_scan(x: DataFrame, y: DataFrame, lags: Iterable[int] = range(0, 31)) -> DataFrame:
    """Unrounded correlation and slope for every lag in a range, to find the strongest delay."""
    stats = _correlation_stats(lagged_pairs(x, y, lags), ["lag_days"])
    return stats.filter(F.col("correlation").isNotNull()).select(
        "lag_days",
        "pairs",
        "correlation",
        "dollar_impact",
        strength("correlation").alias("strength"),
    )


def halo_monthly_correlation(x: DataFrame, y: DataFrame, lags: Iterable[int] = DEFAULT_HALO_LAGS) -> DataFrame:
    """Correlation per (month of d, lag), to see whether the relation drifts."""
    pairs = lagged_pairs(x, y, lags).withColumn("month", month_start("date"))
    stats = _correlation_stats(pairs, ["month", "lag_days"])
    return stats.filter(F.col("correlation").isNotNull()).select("month", "lag_days", "pairs", "correlation")


def halo_rolling_correlation(
    x: DataFrame, y: DataFrame, lags: Iterable[int] = DEFAULT_HALO_LAGS, window_days: int = 90
) -> DataFrame:
    """Trailing ``window_days`` correlation at each month end, per lag.

    Each pair is copied to the (at most four) month ends whose window holds it,
    then grouped: a bounded fan-out instead of one sorted window per lag.
    """
    pairs = lagged_pairs(x, y, lags)
    max_months = window_days // 28 + 2
    ends = pairs.select(
        "lag_days",
        "date",
        "x",
        "y",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(max_months - 1)),
                lambda k: F.last_day(F.add_months(F.col("date"), k)),
            )
        ).alias("window_end"),
    ).filter(F.col("window_end") <= F.date_add("date", window_days - 1))
    stats = ends.groupBy("window_end", "lag_days").agg(
        F.count(F.lit(1)).alias("pairs"),
        guarded_corr("x", "y").alias("correlation"),
        F.max("date").alias("_last_day"),
    )
    # Only month ends of months that contain a pair day, of any lag: since every
    # pair day is <= its window end, that is a pair day on or after the month start.
    last_day = F.max("_last_day").over(Window.partitionBy("window_end"))
    return (
        stats.withColumn("_last_day", last_day)
        .filter(F.col("correlation").isNotNull() & (F.col("_last_day") >= F.trunc("window_end", "month")))
        .select("window_end", "lag_days", "pairs", "correlation")
    )


def _calendar(bounds: DataFrame) -> DataFrame:
    """One row per date between ``lo`` and ``hi`` of a one-row bounds frame."""
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))


def gap_filled_daily_series(insights: DataFrame, orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Continuous daily calendar of ad spend, storefront gross and marketplace gross, zero-filled."""
    spend = daily_spend(insights).withColumnRenamed("x", "ad_spend")
    shop = daily_revenue(orders).withColumnRenamed("y", "storefront_gross")
    market = daily_revenue(shipments).withColumnRenamed("y", "marketplace_gross")
    zero = F.lit(0).cast(MONEY_SUM)
    names = ("ad_spend", "storefront_gross", "marketplace_gross")

    def part(df: DataFrame, name: str) -> DataFrame:
        return df.select("date", *[(F.col(name) if n == name else zero).alias(n) for n in names])

    daily = materialize(
        part(spend, "ad_spend")
        .unionByName(part(shop, "storefront_gross"))
        .unionByName(part(market, "marketplace_gross"))
        .groupBy("date")
        .agg(*[F.sum(n).cast(MONEY_SUM).alias(n) for n in names])
    )
    calendar = _calendar(daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi")))
    return calendar.join(daily, "date", "left").select(
        "date", *[F.coalesce(n, zero).alias(n) for n in names]
    )


def spend_calendar(x: DataFrame) -> DataFrame:
    """x on every calendar day from the first to the last spend date, 0 where absent."""
    x = materialize(x)
    calendar = _calendar(x.agg(F.min("date").alias("lo"), F.max("date").alias("hi")))
    return calendar.join(x, "date", "left").select("date", F.coalesce(F.col("x").cast("double"), F.lit(0.0)).alias("x"))


_ADSTOCK_SCHEMA = "decay double, date date, x double"


def adstock(x: DataFrame, decays: Sequence[float]) -> DataFrame:
    """Carried-over spend a(d) = x(d) + decay * a(d - 1) on the spend calendar, per decay.

    The recursion runs per decay in a grouped pandas function over the daily
    calendar; each group holds one row per calendar day of the spend history
    (bounded by the date range, not by the raw data volume), and the decays run
    in parallel.
    """
    cal = spend_calendar(x)
    grid = cal.select(F.explode(F.array(*[F.lit(float(d)) for d in decays])).alias("decay"), "date", "x")
    return grid.groupBy("decay").applyInPandas(kernels.adstock_recursion, _ADSTOCK_SCHEMA)


def adstock_halo_scan(
    x: DataFrame,
    y: DataFrame,
    decays: Sequence[float] = tuple(round(0.1 * i, 1) for i in range(10)),
    lags: Iterable[int] = DEFAULT_HALO_LAGS,
) -> DataFrame:
    """Correlation of adstocked spend with later revenue over a (decay, lag) grid."""
    stocked = adstock(x, decays)
    lag_list = [int(v) for v in lags]
    spread = stocked.filter(F.col("x") > 0).select(
        "decay",
        F.explode(F.array(*[F.lit(v) for v in lag_list])).alias("lag_days"),
        "date",
        "x",
    )
    spread = spread.withColumn("target", F.date_add("date", F.col("lag_days")))
    pairs = spread.join(y.select(F.col("date").alias("target"), "y"), "target", "inner")
    stats = pairs.groupBy("decay", F.col("lag_days").cast(T.IntegerType()).alias("lag_days")).agg(
        F.count(F.lit(1)).alias("pairs"), guarded_corr("x", "y").alias("correlation")
    )
    return stats.filter(F.col("correlation").isNotNull()).select("decay", "lag_days", "pairs", "correlation")


def least_squares(design: DataFrame, features: Sequence[str], target: str) -> tuple[np.ndarray, int]:
    """Ordinary least squares of ``target`` on ``features`` by distributed TSQR.

    Every partition reduces its rows to a small R factor with numpy; only those
    factors (at most features + 1 rows per partition) reach the driver, where
    one more QR and an SVD-based solve give the minimum-norm solution.
    Returns the coefficients and the number of observations.
    """
    columns = [*features, target]
    schema = T.StructType(
        [T.StructField(c, T.DoubleType()) for c in columns] + [T.StructField("_rows", T.LongType())]
    )
    blocks = design.select([F.col(c).cast("double") for c in columns]).mapInPandas(kernels.qr_blocks(columns), schema)
    collected = blocks.collect()
    if not collected:
        return np.full(len(features), np.nan), 0
    stacked = np.array([[row[c] for c in columns] for row in collected], dtype="float64")
    count = int(sum(row["_rows"] for row in collected))
    r = np.linalg.qr(stacked, mode="r")
    k = len(features)
    coef, *_ = np.linalg.lstsq(r[:k, :k], r[:k, k], rcond=None)
    return coef, count


def distributed_lag_design(x: DataFrame, y: DataFrame, max_lag: int = 14) -> DataFrame:
    """One row per observation date d with y(d) and x(d - L) for L = 0..max_lag (0 when absent).

    Observations are dates with revenue whose whole lag window starts on or
    after the first spend date. Each spend day is copied to the max_lag + 1
    dates it explains and pivoted back per date: a shuffle by date.
    """
    x = materialize(x)
    first_day = x.select(F.min("date")).scalar()
    spread = x.select(
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"),
        "date",
        F.col("x").cast("double").alias("x"),
    ).select(F.date_add("date", F.col("lag")).alias("date"), "lag", "x")
    wide = spread.groupBy("date").pivot("lag", list(range(max_lag + 1))).agg(F.sum("x"))
    obs = y.filter(F.date_sub("date", max_lag) >= first_day)
    design = obs.join(wide, "date", "left").select(
        "date",
        F.lit(1.0).alias("intercept"),
        *[F.coalesce(F.col(str(lag)), F.lit(0.0)).alias(f"lag_{lag}") for lag in range(max_lag + 1)],
        F.col("y").cast("double").alias("y"),
    )
    return design


def distributed_lag_halo_model(x: DataFrame, y: DataFrame, max_lag: int = 14) -> tuple[list[str], np.ndarray, int]:
    """Fit y(d) = b0 + sum_L b_L x(d - L); returns (terms, coefficients, observations)."""
    design = distributed_lag_design(x, y, max_lag)
    terms = ["intercept", *[f"lag_{lag}" for lag in range(max_lag + 1)]]
    coef, count = least_squares(design, terms, "y")
    return terms, coef, count
