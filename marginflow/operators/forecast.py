"""Daily revenue forecast per sales channel from past sales and planned ad spend.

Model, per channel: revenue(d) = b0 + linear trend + month-of-year and weekday
effects + b1 * spend in the 7 days before d + b2 * spend 8 to 14 days before d
+ b3 * spend on d. It is fitted by
ordinary least squares over the history (the distributed TSQR solver in
``halo.least_squares``), then applied to the coming days, whose ad spend is a
plan: given per day, or by default the average daily spend of the last 28
days. Features are built with the same bounded fan-out as the lag analyses
(each spend day is copied to the 15 days it explains), so the history is never
sorted in one task; only the fitted coefficients (a dozen numbers per channel)
reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.operators.halo import least_squares
from marginflow.schemas import MONEY_SUM
from marginflow.session import materialize

WEEKDAY_TERMS = [f"weekday_{d}" for d in range(2, 8)]
MONTH_TERMS = [f"month_{m}" for m in range(2, 13)]
FEATURES = ["intercept", "trend_years", *MONTH_TERMS, *WEEKDAY_TERMS, "spend_prev_7", "spend_prev_8_14", "spend_same_day"]


def spend_features(spend: DataFrame, dates: DataFrame, origin) -> DataFrame:
    """Model features for each date of ``dates`` from a daily spend series (date, x).

    ``origin`` is the date the trend is measured from.
    """
    spread = spend.select(
        F.explode(F.sequence(F.lit(0), F.lit(14))).alias("k"), "date", F.col("x").cast("double").alias("x")
    ).select(F.date_add("date", F.col("k")).alias("date"), "k", "x")
    sums = spread.groupBy("date").agg(
        F.sum(F.when(F.col("k") == 0, F.col("x"))).alias("spend_same_day"),
        F.sum(F.when(F.col("k").between(1, 7), F.col("x"))).alias("spend_prev_7"),
        F.sum(F.when(F.col("k").between(8, 14), F.col("x"))).alias("spend_prev_8_14"),
    )
    weekday, month = F.dayofweek("date"), F.month("date")
    return dates.join(sums, "date", "left").select(
        "date",
        F.lit(1.0).alias("intercept"),
        (F.datediff("date", F.lit(origin)) / F.lit(365.25)).alias("trend_years"),
        *[F.when(month == int(t.split("_")[1]), 1.0).otherwise(0.0).alias(t) for t in MONTH_TERMS],
        *[F.when(weekday == int(t.split("_")[1]), 1.0).otherwise(0.0).alias(t) for t in WEEKDAY_TERMS],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("spend_prev_7", "spend_prev_8_14", "spend_same_day")],
    )


def planned_spend(spend: DataFrame, horizon_days: int, plan: DataFrame | None = None, trailing_days: int = 28) -> DataFrame:
    """Daily spend for the ``horizon_days`` after the last spend date.

    ``plan`` (date, x) gives planned spend per day; days it does not cover, or
    all days without a plan, use the average daily spend of the last
    ``trailing_days`` days of history.
    """
    last = spend.select(F.max("date")).scalar()
    recent = spend.filter(F.col("date") > F.date_sub(F.lit(last), trailing_days))
    average = recent.select((F.sum("x") / F.lit(trailing_days)).cast("double")).scalar()
    bounds = spend.agg(F.max("date").alias("last"))
    days = bounds.select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon_days))).alias("date")
    )
    if plan is not None:
        days = days.join(plan.select("date", F.col("x").cast("double").alias("planned")), "date", "left")
    else:
        days = days.withColumn("planned", F.lit(None).cast("double"))
    return days.select("date", F.coalesce("planned", average).alias("x"))


def fit_channel(
    features: DataFrame, revenue: DataFrame, first_spend_day, last_day, history_days: int | None = None
) -> tuple[list[float], int]:
    """OLS coefficients (in ``FEATURES`` order) for one channel, and the number of days used.

    Days need a full 14-day spend history; ``history_days`` keeps only the most
    recent days before ``last_day`` (all days when None).
    """
    design = features.join(revenue, "date", "inner").filter(F.date_sub("date", 14) >= first_spend_day)
    if history_days is not None:
        design = design.filter(F.col("date") > F.date_sub(F.lit(last_day), history_days))
    coef, count = least_squares(design, FEATURES, "y")
    return [float(c) for c in coef], count


def revenue_forecast(
    spend: DataFrame,
    revenue_by_channel: Mapping[str, DataFrame],
    horizon_days: int = 28,
    plan: DataFrame | None = None,
    history_days: int | None = None,
) -> DataFrame:
    """Forecast daily revenue per channel for the ``horizon_days`` after the last spend date.

    ``spend`` is the daily ad spend series (date, x); each channel's history is
    a daily series (date, y). Returns (channel, date, planned_ad_spend,
    forecast_revenue, training_days).
    """
    spend = materialize(spend)
    revenue_by_channel = {k: materialize(v) for k, v in revenue_by_channel.items()}
    future_spend = materialize(planned_spend(spend, horizon_days, plan))
    all_spend = spend.select("date", F.col("x").cast("double").alias("x")).unionByName(future_spend)
    first_spend_day = spend.select(F.min("date")).scalar()
    last_spend_day = spend.select(F.max("date")).scalar()
    history_dates = None
    for series in revenue_by_channel.values():
        part = series.select("date")
        history_dates = part if history_dates is None else history_dates.unionByName(part)
    history = spend_features(all_spend, history_dates.distinct(), first_spend_day)
    future = spend_features(all_spend, future_spend.select("date"), first_spend_day).join(
        future_spend.withColumnRenamed("x", "planned_ad_spend"), "date"
    )
    out = None
    for channel, series in revenue_by_channel.items():
        revenue = series.select("date", F.col("y").cast("double").alias("y"))
        coef, count = fit_channel(history, revenue, first_spend_day, last_spend_day, history_days)
        prediction = sum((F.lit(c) * F.col(f) for c, f in zip(coef, FEATURES)), F.lit(0.0))
        part = future.select(
            F.lit(channel).alias("channel"),
            "date",
            F.col("planned_ad_spend").cast(MONEY_SUM).alias("planned_ad_spend"),
            F.round(F.greatest(prediction, F.lit(0.0)).cast(T.DecimalType(38, 6)), 2).cast(MONEY_SUM).alias("forecast_revenue"),
            F.lit(count).cast(T.LongType()).alias("training_days"),
        )
        out = part if out is None else out.unionByName(part)
    return out
