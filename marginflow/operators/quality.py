"""Data-quality checks over built views and report tables.

Each check returns the offending rows as a DataFrame; a check passes when it
returns none. ``report_tests`` evaluates the standard suite with one aggregate
per checked relation instead of one job per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginflow.config import ALL_PLATFORMS, PLATFORM_AMAZON, PLATFORM_SHOPIFY
from marginflow.functions.expressions import month_start
from marginflow.operators.finance import PNL_MEASURES
from marginflow.schemas import MONEY_SUM


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its row count."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.isin(*values)).groupBy(column).count()


def check_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.between(low, high))


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column) < 0)


def _count_where(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, 1))


def relation_checks(relation: str) -> dict[str, F.Column]:
    """The standard tests of a view or report, as aggregates that count failures."""
    platform = F.col("platform")
    unknown = F.when(~platform.isin(PLATFORM_SHOPIFY, PLATFORM_AMAZON), platform)
    correlation = F.col("correlation")
    return {
        "clean_orders": {"orders_order_id_not_null": _count_where(F.col("order_id").isNull())},
        "daily_pnl": {
            "daily_date_not_null": _count_where(F.col("date").isNull()),
            "daily_platform_not_null": _count_where(platform.isNull()),
            "daily_platform_accepted": F.size(F.collect_set(unknown)),
        },
        "monthly_pnl": {
            "monthly_month_not_null": _count_where(F.col("month").isNull()),
            "monthly_platform_not_null": _count_where(platform.isNull()),
        },
        "halo_correlations": {"correlation_bounds": _count_where((correlation < -1) | (correlation > 1))},
        "creative_performance": {"roas_non_negative": _count_where(F.col("roas") < 0)},
    }[relation]


def report_tests(
    orders: DataFrame,
    daily: DataFrame,
    monthly: DataFrame,
    halo: DataFrame,
    creatives: DataFrame,
) -> DataFrame:
    """The eight standard data tests: one row per test with failures and pass/fail status."""
    relations = {
        "clean_orders": orders, "daily_pnl": daily, "monthly_pnl": monthly, "halo_correlations": halo, "creative_performance": creatives,
    }
    counts = [df.agg(*[c.alias(test) for test, c in relation_checks(name).items()]) for name, df in relations.items()]
    rows = None
    for agg in counts:
        names = agg.columns
        melted = agg.select(
            F.explode(
                F.array(*[F.struct(F.lit(n).alias("test_name"), F.col(n).cast(T.LongType()).alias("failures")) for n in names])
            ).alias("t")
        ).select("t.*")
        rows = melted if rows is None else rows.unionByName(melted)
    return rows.select(
        "test_name",
        "failures",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def _full_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on keys where NULL matches NULL (a NULL month is a real group)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
        *[c for c in left.columns if c not in keys],
        *[c for c in right.columns if c not in keys],
    )


def pnl_reconciliation(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Failures of the P&L reconciliation rules; empty when the stored tables agree.

    Checks that monthly rows equal the sum of their daily rows, that
    ``all_platforms`` subtotals equal the sum of the platforms, and that the
    daily key is unique. Measures are unpivoted so each failure is one row.
    """

    def long(df: DataFrame, key: str) -> DataFrame:
        return df.select(
            key,
            "platform",
            F.explode(
                F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(MONEY_SUM).alias("value")) for m in PNL_MEASURES])
            ).alias("kv"),
        ).select(key, "platform", "kv.measure", "kv.value")

    daily_sums = (
        long(daily.withColumn("month", month_start("date")), "month")
        .groupBy("month", "platform", "measure")
        .agg(F.sum("value").cast(MONEY_SUM).alias("expected"))
    )
    month_long = long(monthly, "month")
    platform_rows = month_long.filter(F.col("platform") != ALL_PLATFORMS).withColumnRenamed("value", "actual")
    equal_daily = (
        _full_join_null_safe(daily_sums, platform_rows, ["month", "platform", "measure"])
        .filter(~F.col("expected").eqNullSafe(F.col("actual")))
        .select(F.lit("monthly_equals_daily").alias("check_name"), "month", "platform", "measure", "expected", "actual")
    )
    platform_sums = platform_rows.groupBy("month", "measure").agg(F.sum("actual").cast(MONEY_SUM).alias("expected"))
    subtotals = month_long.filter(F.col("platform") == ALL_PLATFORMS).select(
        "month", "measure", F.col("value").alias("actual")
    )
    equal_subtotal = (
        _full_join_null_safe(platform_sums, subtotals, ["month", "measure"])
        .filter(~F.col("expected").eqNullSafe(F.col("actual")))
        .select(
            F.lit("subtotal_equals_platforms").alias("check_name"),
            "month",
            F.lit(ALL_PLATFORMS).alias("platform"),
            "measure",
            "expected",
            "actual",
        )
    )
    unique_daily = (
        daily.groupBy("date", "platform")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(
            F.lit("daily_key_unique").alias("check_name"),
            F.col("date").alias("month"),
            "platform",
            F.lit("rows").alias("measure"),
            F.lit(1).cast(MONEY_SUM).alias("expected"),
            F.col("n").cast(MONEY_SUM).alias("actual"),
        )
    )
    return equal_daily.unionByName(equal_subtotal).unionByName(unique_daily)
