"""Physical-plan properties: pushdown, pruning, shuffles and where Python runs."""

from __future__ import annotations

import re

import pytest

from marginflow.plans import reports
from tests.conftest import data_dir

PANDAS_REPORTS = {"adstock_halo_scan", "distributed_lag_halo_model", "revenue_forecast"}
REPORTS = sorted(
    n for n in dir(reports)
    if not n.startswith("_") and callable(getattr(reports, n)) and getattr(reports, n).__module__ == reports.__name__
)


def plan_of(spark, name: str) -> str:
    df = getattr(reports, name)(spark, f"{data_dir()}/sf0.001")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_row_python_and_no_cartesian(spark, name):
    plan = plan_of(spark, name)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PANDAS_REPORTS:
        assert "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan


def test_action_sums_add_no_exchange(spark):
    plan = plan_of(spark, "clean_ad_insights")
    assert "Exchange" not in plan


def test_daily_pnl_scans_each_feed_once_and_shuffles_once(spark):
    plan = plan_of(spark, "daily_pnl")
    scans = re.findall(r"/([a-z_]+)\.parquet\]", plan)
    assert sorted(scans) == sorted(["shop_orders", "sku_costs", "shop_refunds", "marketplace_shipments", "ad_insights"])
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_paid_filter_is_pushed_and_columns_pruned(spark):
    plan = plan_of(spark, "clean_orders")
    assert re.search(r"PushedFilters: \[IsNull\(cancelled_at\), In\(financial_status", plan)
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "tags" not in scanned and "line_items" not in scanned and "subtotal_price" in scanned
