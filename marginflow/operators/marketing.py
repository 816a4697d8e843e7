"""Ad performance reports: creatives, campaigns, action totals and spend pacing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.config import DEFAULT_ACTION_TYPE, DEFAULT_ACTIVE_DAYS
from marginflow.functions.expressions import action_sum, ratio, z
from marginflow.operators.staging import parsed_actions
from marginflow.schemas import MONEY_SUM, RATE_SUM

def ad_lifetime_totals(insights: DataFrame) -> DataFrame:
    """Five sums plus first and last active date per ad, over cleaned insight rows."""
    return insights.groupBy("ad_id").agg(
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
        F.sum("impressions").cast(T.LongType()).alias("impressions"),
        F.sum("clicks").cast(T.LongType()).alias("clicks"),
        F.sum("conversions").cast(RATE_SUM).alias("conversions"),
        F.sum("conversion_value").cast(RATE_SUM).alias("revenue"),
        F.min("insight_date").alias("first_active"),
        F.max("insight_date").alias("last_active"),
    )


def _as_of_column(as_of: dt.date | str | Column | None) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast(T.DateType())
    return F.current_date() if as_of is None else F.lit(as_of).cast(T.DateType())


def activity_status(last_active: Column, as_of: Column, days: int) -> Column:
    """``active`` when the last delivery is on or after as_of − days (future dates count)."""
    return F.when(last_active >= F.date_sub(as_of, days), F.lit("active")).otherwise(F.lit("inactive"))


def creative_performance(
    creatives: DataFrame,
    bridge: DataFrame,
    insights: DataFrame,
    as_of: dt.date | str | Column | None = None,
    active_days: int = DEFAULT_ACTIVE_DAYS,
) -> DataFrame:
    """Lifetime results per (creative, ad), or one row for a creative without ads.

    Insights are totalled per ad before any join, so the joins see one row per
    ad. Creatives fan out to their ads, and spend of ads whose creative is
    unknown is not reported. ROAS, CPA and CTR are 0 when their denominator is
    not positive.
    """
    totals = ad_lifetime_totals(insights)
    base = creatives.filter(F.col("creative_id").isNotNull()).select(
        "creative_id", "creative_name", "thumbnail_url", "creative_type"
    )
    joined = base.join(bridge, "creative_id", "left").join(totals, "ad_id", "left")
    spend = z("spend", MONEY_SUM)
    impressions = z("impressions", T.LongType())
    clicks = z("clicks", T.LongType())
    conversions = z("conversions", RATE_SUM)
    revenue = z("revenue", RATE_SUM)
    as_of_col = _as_of_column(as_of)
    return joined.select(
        "creative_id",
        "creative_name",
        "thumbnail_url",
        "creative_type",
        spend.alias("spend"),
        impressions.alias("impressions"),
        clicks.alias("clicks"),
        conversions.alias("conversions"),
        revenue.alias("revenue"),
        ratio(revenue, spend).alias("roas"),
        ratio(spend, conversions).alias("cpa"),
        ratio(clicks * 100, impressions).alias("ctr"),
        "first_active",
        "last_active",
        activity_status(F.col("last_active"), as_of_col, active_days).alias("status"),
    )


def sort_creatives(report: DataFrame) -> DataFrame:
    """Highest spend first."""
    return report.orderBy(F.desc_nulls_first("spend"))


def campaign_performance(latest_insights: DataFrame, action_type: str = DEFAULT_ACTION_TYPE) -> DataFrame:
    """Lifetime results per campaign from the final restatement of each ad-day.

    Takes raw-shaped insight rows (one per ad-day, e.g. from
    ``insights_latest_restatement``); rows without spend are left out.
    """
    rows = latest_insights.filter(F.col("spend").isNotNull()).select(
        "campaign_id",
        "ad_id",
        "date_start",
        F.col("spend"),
        z("impressions", T.LongType()).alias("impressions"),
        z("clicks", T.LongType()).alias("clicks"),
        action_sum(parsed_actions("actions"), action_type).alias("conversions"),
        action_sum(parsed_actions("action_values"), action_type).alias("revenue"),
    )
    sums = rows.groupBy("campaign_id").agg(
        F.count_distinct("ad_id").alias("ads"),
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
        F.sum("impressions").cast(T.LongType()).alias("impressions"),
        F.sum("clicks").cast(T.LongType()).alias("clicks"),
        F.sum("conversions").cast(RATE_SUM).alias("conversions"),
        F.sum("revenue").cast(RATE_SUM).alias("revenue"),
        F.min("date_start").alias("first_day"),
        F.max("date_start").alias("last_day"),
    )
    return sums.select(
        "campaign_id",
        "ads",
        "spend",
        "impressions",
        "clicks",
        "conversions",
        "revenue",
        ratio("revenue", "spend").alias("roas"),
        ratio("spend", "conversions").alias("cpa"),
        ratio(F.col("clicks") * 100, "impressions").alias("ctr"),
        "first_day",
        "last_day",
    )


def ad_action_totals(ad_insights: DataFrame) -> DataFrame:
    """Summed counts and values per (ad, day, action type) from the action arrays.

    Each row's two arrays are tagged and concatenated before a single explode,
    so the raw rows are read and exploded once.
    """

    def tagged(column: str, is_value: bool) -> Column:
        return F.transform(
            F.coalesce(parsed_actions(column), F.array()),
            lambda a: F.struct(
                a["action_type"].alias("action_type"),
                F.lit(is_value).alias("is_value"),
                a["value"].cast(RATE_SUM).alias("value"),
            ),
        )

    elements = ad_insights.filter(F.col("spend").isNotNull()).select(
        "ad_id",
        F.col("date_start").alias("insight_date"),
        F.explode(F.concat(tagged("actions", False), tagged("action_values", True))).alias("e"),
    )
    return elements.groupBy("ad_id", "insight_date", F.col("e.action_type").alias("action_type")).agg(
        z(F.sum(F.when(~F.col("e.is_value"), F.col("e.value"))), RATE_SUM).cast(RATE_SUM).alias("action_count"),
        z(F.sum(F.when(F.col("e.is_value"), F.col("e.value"))), RATE_SUM).cast(RATE_SUM).alias("action_value"),
    ).select("ad_id", "insight_date", "action_type", "action_count", "action_value")


def ad_cumulative_spend(insights: DataFrame) -> DataFrame:
    """Running lifetime spend per ad by day, with the day's position among the ad's days.

    Rows are first reduced to one per (ad, day); the running window then sorts
    at most one row per calendar day for each ad.
    """
    days = insights.groupBy("ad_id", "insight_date").agg(F.sum("spend").cast(MONEY_SUM).alias("day_spend"))
    w = Window.partitionBy("ad_id").orderBy("insight_date")
    return days.select(
        "ad_id",
        "insight_date",
        F.row_number().over(w).cast(T.IntegerType()).alias("day_number"),
        "day_spend",
        F.sum("day_spend").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MONEY_SUM).alias("cumulative_spend"),
    )


def creative_weekly_trend(bridge: DataFrame, insights: DataFrame) -> DataFrame:
    """Weekly (Monday-start) delivery and results per creative, to spot creative fatigue.

    Insights are summed per (ad, week) first, then mapped to creatives through
    the ad-to-creative bridge; ads without a known creative are left out.
    """
    per_ad = insights.groupBy("ad_id", F.date_trunc("week", "insight_date").cast(T.DateType()).alias("week")).agg(
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
        F.sum("impressions").cast(T.LongType()).alias("impressions"),
        F.sum("clicks").cast(T.LongType()).alias("clicks"),
        F.sum("conversions").cast(RATE_SUM).alias("conversions"),
        F.sum("conversion_value").cast(RATE_SUM).alias("revenue"),
    )
    known = bridge.filter(F.col("creative_id").isNotNull())
    sums = per_ad.join(known, "ad_id", "inner").groupBy("creative_id", "week").agg(
        F.count_distinct("ad_id").alias("ads"),
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
        F.sum("impressions").cast(T.LongType()).alias("impressions"),
        F.sum("clicks").cast(T.LongType()).alias("clicks"),
        F.sum("conversions").cast(RATE_SUM).alias("conversions"),
        F.sum("revenue").cast(RATE_SUM).alias("revenue"),
    )
    return sums.select(
        "creative_id",
        "week",
        "ads",
        "spend",
        "impressions",
        "clicks",
        "conversions",
        "revenue",
        ratio("revenue", "spend").alias("roas"),
        ratio("spend", "conversions").alias("cpa"),
        ratio(F.col("clicks") * 100, "impressions").alias("ctr"),
    )
