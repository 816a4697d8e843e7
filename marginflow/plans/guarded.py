"""The nightly refresh for feeds with bad rows: quarantine them, and publish only reports that pass their tests."""

from __future__ import annotations

from collections import ChainMap
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marginflow.config import DEFAULT_HALO_LAGS, DEFAULT_TAX_RATE
from marginflow.functions.expressions import z
from marginflow.operators import audits, finance, halo, marketing, quality
from marginflow.plans.incremental import VersionedTable
from marginflow.plans.pipeline import clean_views, daily_pnl_from_raw, deduplicated_feeds, load_feeds
from marginflow.schemas import MONEY_SUM
from marginflow.session import output_dir
from marginflow.sources.sinks import publish_table

# The measure whose sum is reported for each relation.
CONTROL_TOTALS = {
    "daily_pnl": "net_revenue",
    "monthly_pnl": "net_revenue",
    "creative_performance": "spend",
    "halo_correlations": "dollar_impact",
}
OUTCOME = "relation string, row_count bigint, control_total decimal(28,2), failures bigint, published boolean"


def publish_if_sound(report: DataFrame, relation: str, path: str) -> tuple[DataFrame, tuple]:
    """Write a report next to the stored one, and let it take its place only if its tests pass.

    Rows, control total and failures are counted while the report is written, in its last stage, so it
    is not read again. Returns the new report and its row of the outcome.
    """
    table, seen = VersionedTable(report.sparkSession, path), Observation()
    measures = {
        "rows": F.count(F.lit(1)),
        "total": F.sum(z(CONTROL_TOTALS[relation], MONEY_SUM)).cast(MONEY_SUM),
        **quality.relation_checks(relation),
    }
    written = table.stage(report.observe(seen, *[c.alias(name) for name, c in measures.items()]))
    found = seen.get
    failures = sum(found[test] for test in quality.relation_checks(relation))
    if not failures:
        table.record()
    return written, (relation, found["rows"], found["total"] or Decimal(0), failures, not failures)


def read_published(spark: SparkSession, relation: str, root: str, out_dir: str | None = None) -> DataFrame | None:
    """The last sound version of a report, if there is one."""
    return VersionedTable(spark, f"{_out(spark, root, out_dir)}/{relation}").current()


def _out(spark: SparkSession, root: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else output_dir(spark, "guarded_refresh", root)


def guarded_refresh(
    spark: SparkSession, root: str, out_dir: str | None = None, tax_rate: Decimal = DEFAULT_TAX_RATE, as_of=None, calculated_at=None
) -> DataFrame:
    """Rebuild the four reports from the usable raw rows and publish each if its tests pass.

    Rows with bad JSON or without their date go to the table ``quarantine``, with reasons. They are taken
    out before versions are compared, so an order's older good version stands in. Returns one row
    per report, and one for the quarantine.
    """
    out, raw = _out(spark, root, out_dir), load_feeds(spark, root)
    bad = publish_table(audits.unusable_rows(raw), f"{out}/quarantine").count()
    usable = ChainMap({name: audits.usable_rows(raw[name], name) for name in audits.CHECKED_FEEDS}, raw)
    feeds = deduplicated_feeds(usable)
    views = clean_views(feeds)

    def publish(relation: str, report: DataFrame) -> tuple[DataFrame, tuple]:
        return publish_if_sound(report, relation, f"{out}/{relation}")

    def profit_and_loss() -> list[tuple]:
        daily, outcome = publish("daily_pnl", finance.sort_daily(daily_pnl_from_raw(feeds, tax_rate)))
        return [outcome, publish("monthly_pnl", finance.sort_monthly(finance.monthly_pnl(daily)))[1]]

    creatives = marketing.sort_creatives(marketing.creative_performance(views.creatives, views.bridge, views.insights, as_of))
    correlations = halo.halo_correlations(views.insights, views.shipments, DEFAULT_HALO_LAGS, calculated_at)
    with ThreadPoolExecutor(max_workers=3) as pool:
        pnl = pool.submit(profit_and_loss)
        others = [pool.submit(publish, name, df) for name, df in (("creative_performance", creatives), ("halo_correlations", correlations))]
        outcomes = [*pnl.result(), *[done.result()[1] for done in others], ("quarantine", bad, Decimal(0), 0, True)]
    return spark.createDataFrame(outcomes, OUTCOME)
