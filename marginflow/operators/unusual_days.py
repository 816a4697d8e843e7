"""Days on which a platform's net revenue is far from what that weekday usually brings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Half a sum of two cent amounts, halved once more, still fits four digits.
EXACT = T.DecimalType(28, 4)


def median(sorted_values: F.Column) -> F.Column:
    """Exact median of a sorted array of decimals: the middle value or the mean of the middle two."""
    n = F.size(sorted_values)
    low, high = F.get(sorted_values, F.floor((n - 1) / 2).cast("int")), F.get(sorted_values, F.floor(n / 2).cast("int"))
    return ((low + high) * F.expr("0.5BD")).cast(EXACT)


def pnl_unusual_days(daily: DataFrame, weeks: int = 12, least_peers: int = 8, spreads: int = 6) -> DataFrame:
    """Rows of the daily P&L whose net revenue lies over ``spreads`` spreads from the expected value.

    Expected is the median of the same platform and weekday over the ``weeks`` before, the spread the
    median distance from it; days without a row are left out, and fewer than ``least_peers`` peers give
    no verdict. Medians keep earlier outliers from hiding later ones. ``daily`` is read twice, so pass a
    stored table. Each row meets at most ``weeks`` others.
    """
    rows = daily.filter(F.col("date").isNotNull()).select("date", "platform", "net_revenue")
    ahead = F.explode(F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda k: F.date_add(F.col("date"), k * 7)))
    peers = rows.select(ahead.alias("date"), "platform", F.col("net_revenue").alias("peer")).groupBy("date", "platform")
    usual = peers.agg(F.sort_array(F.collect_list("peer")).alias("peers")).filter(F.size("peers") >= least_peers)
    usual = usual.withColumn("expected", median(F.col("peers")))
    away = F.sort_array(F.transform("peers", lambda peer: F.abs(peer - F.col("expected")).cast(EXACT)))
    usual = usual.select("date", "platform", "expected", median(away).alias("spread"))
    far = F.abs(F.col("net_revenue") - F.col("expected")) > spreads * F.col("spread")
    return rows.join(usual, ["date", "platform"]).filter(far)
