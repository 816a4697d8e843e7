"""JSON validation and quarantine. The malformed rows below are made up for the test."""

from __future__ import annotations

import datetime as dt

import duckdb
import pyspark.sql.functions as F
import pytest

from marginflow.operators import audits, staging
from marginflow.operators.reference_sql import RAW_JSON_VALIDATION_SQL
from marginflow.plans import jobs, published, reports
from marginflow.sources.raw import FEEDS, read_source
from tests.compare import rows_of_spark
from tests.conftest import data_dir
from tests.rows import frame, money


def test_raw_json_validation_classifies_rows(spark):
    orders = frame(spark, "shop_orders", [
        dict(id=1, total_shipping_price_set='{"shop_money": {"amount": "1"}}', line_items="[]"),
        dict(id=2, total_shipping_price_set='  {"a": 1}  ', line_items='[{"sku": "x"'),
        dict(id=3, total_shipping_price_set="[1]", line_items='{"sku": "x"}'),
        dict(id=4, total_shipping_price_set="null", line_items="[1, {}]"),
        dict(id=5, total_shipping_price_set=None, line_items="[null]"),
        dict(id=6, total_shipping_price_set='{"a": 1} junk', line_items="[]} junk"),
    ])
    refunds = frame(spark, "shop_refunds", [dict(id=9, refund_line_items="oops"), dict(id=9, refund_line_items="oops")])
    insights = frame(spark, "ad_insights", [
        dict(ad_id="a", date_start=dt.date(2024, 1, 2), actions='"text"', action_values="[]"),
    ])
    ads = frame(spark, "ads", [dict(id="ad", creative='{"id": "c"}'), dict(id="bad", creative="[]")])
    feeds = dict(shop_orders=orders, shop_refunds=refunds, ad_insights=insights, ads=ads)
    got = sorted(tuple(r) for r in audits.raw_json_validation(feeds).collect())
    assert got == sorted([
        ("shop_orders", "line_items", "2", "malformed"),
        ("shop_orders", "total_shipping_price_set", "3", "wrong_shape"),
        ("shop_orders", "line_items", "3", "wrong_shape"),
        ("shop_orders", "total_shipping_price_set", "4", "wrong_shape"),
        ("shop_orders", "line_items", "4", "wrong_shape"),
        ("shop_orders", "line_items", "5", "wrong_shape"),
        ("shop_orders", "total_shipping_price_set", "6", "malformed"),
        ("shop_orders", "line_items", "6", "malformed"),
        ("shop_refunds", "refund_line_items", "9", "malformed"),
        ("shop_refunds", "refund_line_items", "9", "malformed"),
        ("ad_insights", "actions", "a:2024-01-02", "wrong_shape"),
        ("ads", "creative", "bad", "wrong_shape"),
    ])
    clean = audits.valid_json_rows(orders, "shop_orders")
    assert sorted(r["id"] for r in clean.collect()) == [1]
    # The reference SQL classifies the same made-up rows identically.
    con = duckdb.connect()
    for name, df in feeds.items():
        con.register(f"{name}_rows", df.toPandas())
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_rows")
    assert sorted(tuple(r) for r in con.execute(RAW_JSON_VALIDATION_SQL).fetchall()) == got


@pytest.mark.parametrize("text", ['[{"sku": "x"}] junk', '[]} junk', "[", '{"sku": "x"}', "null"])
def test_line_items_that_are_not_one_array_stop_the_job(spark, text):
    orders = frame(spark, "shop_orders", [dict(id=1, financial_status="paid", line_items=text)])
    costs = frame(spark, "sku_costs", [])
    with pytest.raises(Exception, match="line_items|MALFORMED"):
        staging.order_line_costs(orders, costs).collect()


def copied_feeds(spark, scratch, **changed) -> str:
    for name in FEEDS:
        df = spark.read.parquet(f"{data_dir()}/sf0.001/{name}.parquet")
        changed.get(name, lambda x: x)(df).write.parquet(f"{scratch}/feeds/{name}.parquet")
    return f"{scratch}/feeds"


def test_bad_ad_actions_stop_the_finance_build_or_are_quarantined(spark, scratch):
    # One deliberately corrupted text, made up for this test.
    first = F.col("ad_id") == spark.read.parquet(f"{data_dir()}/sf0.001/ad_insights.parquet").filter("spend > 0").first()["ad_id"]
    root = copied_feeds(spark, scratch, ad_insights=lambda df: df.withColumn("actions", F.when(first, "not json").otherwise(F.col("actions"))))
    with pytest.raises(Exception, match="actions"):
        jobs.pnl_build(spark, root, f"{scratch}/strict")
    assert jobs.pnl_build(spark, root, f"{scratch}/lenient", skip_invalid_json=True).count() > 0
    bad = spark.read.parquet(f"{scratch}/lenient/raw_json_quarantine")
    assert bad.count() > 0 and bad.filter("column_name <> 'actions'").isEmpty()


def test_missing_or_retyped_columns_are_named(spark, scratch):
    orders = spark.read.parquet(f"{data_dir()}/sf0.001/shop_orders.parquet")
    orders.drop("subtotal_price").withColumn("id", F.col("id").cast("string")).write.parquet(f"{scratch}/o")
    with pytest.raises(ValueError, match=r"id \(string, expected bigint\).*subtotal_price \(missing"):
        read_source(spark, "shop_orders", f"{scratch}/o")


def test_published_reports_leave_one_copy(spark, scratch):
    root = f"{data_dir()}/sf0.001"
    first = rows_of_spark(published.monthly_pnl(spark, root, scratch))
    assert rows_of_spark(published.monthly_pnl(spark, root, scratch)) == first
    assert rows_of_spark(spark.read.parquet(f"{scratch}/daily_pnl")) == rows_of_spark(reports.daily_pnl(spark, root))
    published.clean_orders(spark, root)
    assert spark.table("clean_orders").count() == reports.clean_orders(spark, root).count()


def test_unattributed_amounts_by_hand(spark):
    refunds = spark.createDataFrame([(dt.date(2024, 1, 1), 5), (dt.date(2024, 1, 2), 7), (None, 1)], "refund_date date, refund_amount int")
    spend = spark.createDataFrame([(dt.date(2024, 1, 2), 3), (dt.date(2024, 1, 2), None), (dt.date(2024, 1, 3), 4)], "insight_date date, spend int")
    orders = spark.createDataFrame([(dt.date(2024, 1, 1),), (None,)], "order_date date")
    got = sorted((r[0].day, int(r[1]), int(r[2])) for r in audits.unattributed_amounts(refunds, spend, orders).collect())
    assert got == [(2, 7, 3), (3, 0, 4)]


# Text that goes on after its value, so that it would read as valid inside another array or object.
GOES_ON = ['{"id": "7"}, "x": 1', '{"id": "7"}, {}', '{"id": "7"}], [{}', '{"id": "7"}, 1']


@pytest.mark.parametrize("text", GOES_ON)
def test_objects_with_text_after_them_are_malformed(spark, text):
    ads = frame(spark, "ads", [dict(id="a", creative=text), dict(id="b", creative=' \n{"id": "7"} ')])
    with pytest.raises(Exception, match="creative|MALFORMED"):
        staging.ad_creative_bridge(ads).collect()
    problems = ads.select("id", audits.json_problem(F.col("creative"), "object").alias("p")).collect()
    assert {r.id: r.p for r in problems} == {"a": "malformed", "b": None}


@pytest.mark.parametrize("text", ['[], "x": [1]', "[], []", "[{}], [{}], [[]", '[{"sku": "x"}]], [[]'])
def test_arrays_with_text_after_them_are_malformed(spark, text):
    orders = frame(spark, "shop_orders", [dict(id=1, financial_status="paid", line_items=text)])
    with pytest.raises(Exception, match="line_items|MALFORMED"):
        staging.order_lines(orders).collect()
    assert orders.select(audits.json_problem(F.col("line_items"), "array")).first()[0] == "malformed"
    assert staging.order_lines(frame(spark, "shop_orders", [dict(id=1, financial_status="paid", line_items=" [{}]\n")])).count() == 1


def test_checked_actions_keep_rows_without_actions(spark):
    rows = frame(spark, "ad_insights", [dict(ad_id="a", spend=money(1)), dict(ad_id="b", actions="[]")])
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    for mode in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", mode)
        try:
            assert staging.checked_actions(rows).count() == 2
        finally:
            spark.conf.set("spark.sql.ansi.enabled", ansi)
