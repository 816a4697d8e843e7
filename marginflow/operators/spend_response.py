"""How purchase revenue responds to the level of daily ad spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.config import DEFAULT_ACTION_TYPE
from marginflow.functions.expressions import action_sum
from marginflow.operators import staging
from marginflow.schemas import MONEY_SUM, RATE_SUM

POOLS = "array<struct<revenue: double, days: bigint, levels: int>>"


def rising_fit(levels: Column) -> Column:
    """Least-squares fit of a non-decreasing function to the mean revenue per level of spend, as an array.

    Takes the levels in order and pools neighbours for as long as a later pool has a lower mean.
    """

    def joined(state: Column, pool: Column) -> Column:
        last = state["last"]
        lower = ~state["done"] & (pool["revenue"] * last["days"] >= last["revenue"] * pool["days"])
        both = F.struct(*((pool[name] + last[name]).alias(name) for name in ("revenue", "days", "levels")))
        return F.struct(
            F.when(lower, both).otherwise(last).alias("last"),
            F.when(lower, state["kept"] - 1).otherwise(state["kept"]).alias("kept"),
            (~lower).alias("done"),
        )

    def add(pools: Column, level: Column) -> Column:
        single = F.struct(level["revenue"].alias("revenue"), level["days"].alias("days"), F.lit(1).alias("levels"))
        start = F.struct(single.alias("last"), F.size(pools).alias("kept"), F.lit(False).alias("done"))
        return F.aggregate(
            F.reverse(pools), start, joined, lambda state: F.struct(state["kept"].alias("kept"), state["last"].alias("last"))
        )

    def step(pools: Column, level: Column) -> Column:
        # A one-element array names the result, so that it is computed once.
        return F.transform(F.array(add(pools, level)), lambda new: F.concat(F.slice(pools, 1, new["kept"]), F.array(new["last"])))[0]

    pools = F.aggregate(levels, F.array().cast(POOLS), step)
    return F.flatten(F.transform(pools, lambda pool: F.array_repeat(pool["revenue"] / pool["days"], pool["levels"])))


def ad_spend_response(latest_insights: DataFrame, action_type: str = DEFAULT_ACTION_TYPE) -> DataFrame:
    """Expected revenue of each campaign at each observed level of daily spend, never falling as spend rises.

    ``expected_revenue`` is the non-decreasing function of spend with the least squared differences
    from the days' revenues. Ad rows are first summed per campaign and day, then per level of spend, so
    a task fits at most one value per day of a campaign.
    """
    revenue = action_sum(staging.parsed_actions("action_values"), action_type)
    days = (
        latest_insights.filter(F.col("spend").isNotNull())
        .groupBy("campaign_id", "date_start")
        .agg(F.sum("spend").cast(MONEY_SUM).alias("day_spend"), F.sum(revenue).cast(RATE_SUM).alias("revenue"))
    )
    levels = days.groupBy("campaign_id", "day_spend").agg(F.count(F.lit(1)).alias("days"), F.sum("revenue").cast("double").alias("revenue"))
    campaigns = levels.groupBy("campaign_id").agg(F.array_sort(F.collect_list(F.struct("day_spend", "days", "revenue"))).alias("levels"))
    fitted = campaigns.select("campaign_id", F.inline(F.arrays_zip("levels", rising_fit(F.col("levels")).alias("expected_revenue"))))
    return fitted.select(
        "campaign_id", "levels.day_spend", "levels.days", (F.col("levels.revenue") / F.col("levels.days")).alias("mean_revenue"), "expected_revenue"
    )
