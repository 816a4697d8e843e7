"""Hand-worked cases: P&L, creatives, lagged correlation and edge cases.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginflow.operators import finance, halo, marketing, quality, staging
from marginflow.plans.pipeline import CleanViews, clean_views
from tests.rows import actions_json, d, frame, lines_json, money, ts

LOAD = ts("2024-04-01 00:00:00")


def shipping(amount) -> str:
    return json.dumps({"shop_money": {"amount": str(amount)}})


@pytest.fixture
def golden(spark) -> dict:
    orders = frame(spark, "shop_orders", [
        dict(id=1, created_at=ts("2024-03-01 05:59:59"), financial_status="paid", subtotal_price=money(500),
             total_discounts=money(50), total_shipping_price_set=shipping(80), line_items=lines_json(("A", 2, 275))),
        dict(id=2, created_at=ts("2024-03-01 06:00:00"), financial_status="partially_refunded", subtotal_price=money(300),
             line_items=lines_json(("B", 1, 200), ("X", 1, 100))),
        dict(id=3, created_at=ts("2024-03-01 18:00:00"), financial_status="paid", subtotal_price=money(100),
             total_discounts=money(0), total_shipping_price_set="{}", line_items="[]"),
        dict(id=4, created_at=ts("2024-03-01 18:00:00"), financial_status="refunded", subtotal_price=money(20),
             total_discounts=money(0), total_shipping_price_set=shipping(0), line_items=lines_json(("B", 1, 20))),
        dict(id=5, created_at=ts("2024-03-01 18:00:00"), financial_status="paid", cancelled_at=ts("2024-03-02 00:00:00"),
             subtotal_price=money(70), total_discounts=money(0), total_shipping_price_set=shipping(0),
             line_items=lines_json(("A", 1, 70))),
        dict(id=6, created_at=ts("2024-03-01 18:00:00"), financial_status="pending", subtotal_price=money(90),
             total_discounts=money(0), total_shipping_price_set=shipping(0), line_items=lines_json(("A", 1, 90))),
    ])

    def refund_items(*items):
        return json.dumps([{"subtotal": s, "total_tax": t, "quantity": q} for s, t, q in items])

    refunds = frame(spark, "shop_refunds", [
        dict(id=10, order_id=2, created_at=ts("2024-03-01 20:00:00"), refund_line_items=refund_items((20, 2.76, 1), (12, 1.66, 1))),
        dict(id=11, order_id=4, created_at=ts("2024-03-01 21:00:00"), refund_line_items=refund_items((20, 2.76, 1))),
        dict(id=12, order_id=2, created_at=ts("2024-03-05 12:00:00"), refund_line_items=refund_items((10, 1.38, 1))),
        dict(id=13, order_id=3, created_at=ts("2024-03-01 22:00:00"), refund_line_items="[]"),
    ])
    noon = ts("2024-03-01 12:00:00")
    shipments = frame(spark, "marketplace_shipments", [
        dict(amazon_order_id="A1", amazon_order_item_id="i1", shipment_item_id="s1", purchase_date=noon,
             item_price=money(120), item_promotion_discount=money(20)),
        dict(amazon_order_id="A1", amazon_order_item_id=None, shipment_item_id="s2", purchase_date=noon, item_price=money(50)),
        dict(amazon_order_id=None, amazon_order_item_id="i9", shipment_item_id="s3", purchase_date=noon,
             item_price=money(999), item_promotion_discount=money(0)),
    ])
    insights = frame(spark, "ad_insights", [
        dict(ad_id="ad1", date_start=d("2024-03-01"), spend=money(100), impressions=1000, clicks=25,
             actions=actions_json(("purchase", 2), ("link_click", 25), ("purchase", 1)),
             action_values=actions_json(("purchase", 450)), _airbyte_extracted_at=LOAD),
        dict(ad_id="ad1", date_start=d("2024-03-05"), spend=money(20), impressions=200, clicks=5,
             actions="[]", action_values="[]", _airbyte_extracted_at=LOAD),
        dict(ad_id="ad2", date_start=d("2024-02-29"), spend=money(40), impressions=0, clicks=0, _airbyte_extracted_at=LOAD),
        dict(ad_id="ad2", date_start=d("2024-03-06"), spend=None, impressions=9, clicks=9, _airbyte_extracted_at=LOAD),
    ])
    ads = frame(spark, "ads", [
        dict(id="ad1", creative=json.dumps({"id": "c1"})),
        dict(id="ad2", creative=json.dumps({"id": "c1", "other": 1})),
        dict(id="ad3", creative=None),
    ])
    creatives = frame(spark, "ad_creatives", [dict(id="c1", name="one"), dict(id="c2", name="two"), dict(id=None, name="none")])
    sku_costs = frame(spark, "sku_costs", [dict(sku="A", cost_per_unit=money(129)), dict(sku="B", cost_per_unit=money(100))])
    return dict(shop_orders=orders, shop_refunds=refunds, marketplace_shipments=shipments, ad_insights=insights,
                ads=ads, ad_creatives=creatives, sku_costs=sku_costs)


def as_dicts(df, key=None):
    rows = [r.asDict() for r in df.collect()]
    return sorted(rows, key=key or (lambda r: str(sorted(r.items()))))


def m(v) -> Decimal:
    return Decimal(str(v))


def test_daily_pnl_golden(golden):
    views = clean_views(golden)
    daily = {(r["date"], r["platform"]): r for r in as_dicts(finance.daily_pnl(
        views.orders, views.lines, views.refunds, views.shipments, views.insights))}
    assert set(daily) == {(d("2024-03-01"), "amazon"), (d("2024-03-01"), "shopify"), (d("2024-02-29"), "shopify")}
    amazon = daily[(d("2024-03-01"), "amazon")]
    assert (amazon["gross_revenue"], amazon["discounts"], amazon["returns"], amazon["net_revenue"]) == (m(170), m(20), m(0), m(150))
    assert (amazon["revenue_ex_iva"], amazon["iva_collected"], amazon["orders"], amazon["cogs"], amazon["meta_ad_spend"]) == (
        m("129.31"), m("20.69"), 2, m(0), m(0))
    shop = daily[(d("2024-03-01"), "shopify")]
    assert (shop["gross_revenue"], shop["discounts"], shop["returns"], shop["net_revenue"]) == (m(400), m(0), m(52), m(348))
    assert (shop["revenue_ex_iva"], shop["iva_collected"], shop["orders"], shop["cogs"], shop["meta_ad_spend"]) == (
        m("300.00"), m("48.00"), 2, m(100), m(100))
    leap = daily[(d("2024-02-29"), "shopify")]
    assert (leap["gross_revenue"], leap["discounts"], leap["net_revenue"], leap["revenue_ex_iva"], leap["iva_collected"]) == (
        m(630), m(50), m(580), m(500), m(80))
    assert (leap["orders"], leap["cogs"], leap["meta_ad_spend"]) == (1, m(258), m(40))


def test_monthly_pnl_golden(golden):
    views = clean_views(golden)
    daily = finance.daily_pnl(views.orders, views.lines, views.refunds, views.shipments, views.insights)
    monthly = {(r["month"], r["platform"]): r for r in as_dicts(finance.monthly_pnl(daily))}
    march, feb = d("2024-03-01"), d("2024-02-01")
    assert set(monthly) == {(march, "all_platforms"), (march, "amazon"), (march, "shopify"), (feb, "all_platforms"), (feb, "shopify")}
    total = monthly[(march, "all_platforms")]
    assert (total["gross_revenue"], total["discounts"], total["returns"], total["net_revenue"]) == (m(570), m(20), m(52), m(498))
    assert (total["revenue_ex_iva"], total["iva_collected"], total["orders"], total["aov"]) == (m("429.31"), m("68.69"), 4, m("124.50"))
    assert monthly[(march, "amazon")]["aov"] == m("75.00")
    assert monthly[(march, "shopify")]["aov"] == m("174.00")
    assert monthly[(feb, "all_platforms")]["aov"] == m("580.00") == monthly[(feb, "shopify")]["aov"]


def test_refund_totals_golden(golden):
    rows = {r["refund_id"]: r for r in as_dicts(staging.refund_totals(golden["shop_refunds"]))}
    assert set(rows) == {10, 11, 12}
    assert (rows[10]["refund_amount"], rows[10]["refund_tax"], rows[10]["units_refunded"]) == (m(32), m("4.42"), 2)
    assert rows[12]["refund_date"] == d("2024-03-05")


def test_shipments_golden(golden):
    ids = sorted(r["source_row_id"] for r in staging.clean_shipments(golden["marketplace_shipments"]).collect())
    assert ids == ["amazon:A1:", "amazon:A1:i1"]


@pytest.mark.parametrize("as_of, first_status", [("2024-03-12", "active"), ("2024-03-13", "inactive")])
def test_creative_performance_golden(golden, as_of, first_status):
    views = clean_views(golden)
    rows = as_dicts(marketing.creative_performance(views.creatives, views.bridge, views.insights, as_of),
                    key=lambda r: (r["creative_id"], -r["spend"]))
    got = [(r["creative_id"], r["spend"], r["impressions"], r["clicks"], r["conversions"], r["revenue"],
            r["roas"], r["cpa"], r["ctr"], r["first_active"], r["last_active"], r["status"]) for r in rows]
    assert got == [
        ("c1", m(120), 1200, 30, m(3), m(450), m("3.75"), m("40.00"), m("2.50"), d("2024-03-01"), d("2024-03-05"), first_status),
        ("c1", m(40), 0, 0, m(0), m(0), m(0), m(0), m(0), d("2024-02-29"), d("2024-02-29"), "inactive"),
        ("c2", m(0), 0, 0, m(0), m(0), m(0), m(0), m(0), None, None, "inactive"),
    ]


def test_halo_empty_and_tests_pass_on_golden(golden):
    views = clean_views(golden)
    report = halo.halo_correlations(views.insights, views.shipments, calculated_at="2024-04-01 00:00:00")
    assert report.count() == 0
    daily = finance.daily_pnl(views.orders, views.lines, views.refunds, views.shipments, views.insights)
    results = quality.report_tests(views.orders, daily, finance.monthly_pnl(daily), report,
                                   marketing.creative_performance(views.creatives, views.bridge, views.insights, "2024-03-12"))
    assert {r["test_name"]: r["status"] for r in results.collect()} == dict.fromkeys(
        ["orders_order_id_not_null", "daily_date_not_null", "daily_platform_not_null", "daily_platform_accepted",
         "monthly_month_not_null", "monthly_platform_not_null", "correlation_bounds", "roas_non_negative"], "pass")


def _halo_inputs(spark, spend_days, sales):
    insights = frame(spark, "ad_insights", [
        dict(ad_id="ad", date_start=day, spend=money(v), _airbyte_extracted_at=LOAD) for day, v in spend_days])
    shipments = frame(spark, "marketplace_shipments", [
        dict(amazon_order_id=f"o{i}", shipment_item_id=f"s{i}",
             purchase_date=dt.datetime.combine(day, dt.time(12)), item_price=money(v)) for i, (day, v) in enumerate(sales)])
    return staging.clean_ad_insights(insights), staging.clean_shipments(shipments)


def test_halo_correlations_golden(spark):
    start = d("2024-01-01")
    spend_days = [(start + dt.timedelta(days=10 * i), 10 * (i + 1)) for i in range(4)]
    revenue = {3: [100, 200, 300, 400], 5: [300, 400, 200, 250], 7: [200, 400, 100, 300]}
    sales = [(day + dt.timedelta(days=lag), revenue[lag][i]) for lag in revenue for i, (day, _) in enumerate(spend_days)]
    insights, shipments = _halo_inputs(spark, spend_days, sales)
    report = halo.halo_correlations(insights, shipments, calculated_at="2024-02-15 00:00:00").collect()
    got = {r["lag_days"]: (r["correlation"], r["dollar_impact"], r["strength"]) for r in report}
    assert got == {3: (m("1.00"), m("10.00"), "strong"), 5: (m("-0.53"), m("-3.50"), "moderate"), 7: (m("0.00"), m("0.00"), "weak")}
    assert [r["lag_days"] for r in report] == [3, 5, 7]
    x = np.array([10, 20, 30, 40.0])
    for lag, ys in revenue.items():
        assert round(float(np.corrcoef(x, np.array(ys, dtype=float))[0, 1]), 2) == float(got[lag][0])


def test_halo_constant_and_single_pair_give_no_row(spark):
    start = d("2024-01-01")
    days = [start + dt.timedelta(days=i) for i in range(12)]
    insights, shipments = _halo_inputs(spark, [(day, "123.45") for day in days], [(day + dt.timedelta(days=3), 500) for day in days])
    assert halo.halo_correlations(insights.repartition(5), shipments).count() == 0
    insights, shipments = _halo_inputs(spark, [(start, 10)], [(start + dt.timedelta(days=3), 100)])
    assert halo.halo_correlations(insights, shipments).count() == 0


def test_zero_spend_day_is_left_out(spark):
    start = d("2024-01-01")
    spend_days = [(start, 0), (start + dt.timedelta(days=1), 10), (start + dt.timedelta(days=2), 20)]
    sales = [(day + dt.timedelta(days=3), v) for day, v in [(start, 999), (start + dt.timedelta(days=1), 100), (start + dt.timedelta(days=2), 300)]]
    insights, shipments = _halo_inputs(spark, spend_days, sales)
    x = halo.daily_spend(insights)
    y = halo.daily_revenue(shipments)
    pairs = halo.lagged_pairs(x, y, [3]).collect()
    assert len(pairs) == 2


def test_quantity_number_or_quoted_and_null_sku(spark):
    items = json.dumps([{"sku": "A", "quantity": 3, "price": "1.00"}, {"sku": "A", "quantity": "3", "price": "1.00"},
                        {"sku": None, "quantity": 1, "price": "5.00"}, {"sku": "A", "quantity": None, "price": "2.00"}])
    orders = frame(spark, "shop_orders", [dict(id=1, created_at=ts("2024-01-01 12:00:00"), financial_status="paid", line_items=items)])
    costs = frame(spark, "sku_costs", [dict(sku="A", cost_per_unit=money(10))])
    rows = staging.order_line_costs(orders, costs).collect()
    assert [(r["sku"], r["quantity"], r["cost_per_unit"], r["line_cogs"]) for r in rows] == [
        ("A", 3, m(10), m(30)), ("A", 3, m(10), m(30)), (None, 1, m(0), m(0)), ("A", None, m(10), None)]


@pytest.mark.parametrize("text", ['[{"sku": "A"', '{"sku": "A"}', "null", "[1, {\"sku\": \"A\"}]", "not json"])
def test_bad_line_items_json_fails(spark, text):
    orders = frame(spark, "shop_orders", [dict(id=1, created_at=ts("2024-01-01 12:00:00"), financial_status="paid", line_items=text)])
    costs = frame(spark, "sku_costs", [dict(sku="A", cost_per_unit=money(10))])
    with pytest.raises(Exception):
        staging.order_line_costs(orders, costs).collect()


def test_bad_shipping_json_fails(spark):
    orders = frame(spark, "shop_orders", [dict(id=1, created_at=ts("2024-01-01 12:00:00"), financial_status="paid",
                                               total_shipping_price_set='["x"]')])
    with pytest.raises(Exception):
        staging.clean_orders(orders).collect()


def test_purchase_values_skip_null(spark):
    insights = frame(spark, "ad_insights", [dict(ad_id="a", date_start=d("2024-01-01"), spend=money(1),
                                                 actions=actions_json(("purchase", "1.5"), ("purchase", None), ("omni_purchase", 7)))])
    row = staging.clean_ad_insights(insights).collect()[0]
    assert row["conversions"] == m("1.5") and row["conversion_value"] == m(0)


def test_repeated_order_counts_twice_and_null_date_row(spark):
    row = dict(id=1, created_at=ts("2024-01-01 12:00:00"), financial_status="paid", subtotal_price=money(10), line_items="[]")
    undated = dict(id=2, created_at=None, financial_status="paid", subtotal_price=money(5), line_items="[]")
    raw = dict(
        shop_orders=frame(spark, "shop_orders", [row, row, undated]),
        shop_refunds=frame(spark, "shop_refunds", []),
        marketplace_shipments=frame(spark, "marketplace_shipments", []),
        ad_insights=frame(spark, "ad_insights", []),
        ads=frame(spark, "ads", []),
        ad_creatives=frame(spark, "ad_creatives", []),
        sku_costs=frame(spark, "sku_costs", []),
    )
    views = clean_views(raw)
    daily = finance.daily_pnl(views.orders, views.lines, views.refunds, views.shipments, views.insights)
    rows = {r["date"]: r for r in daily.collect()}
    assert rows[d("2024-01-01")]["orders"] == 2 and rows[d("2024-01-01")]["gross_revenue"] == m(20)
    assert rows[None]["orders"] == 1
    assert quality.check_not_null(daily, "date").count() == 1


def test_checks_catch_planted_errors(spark):
    df = spark.createDataFrame(
        [(None, "shopify", 0.5, 1.0), (dt.date(2024, 1, 1), "other", 1.01, -0.01), (dt.date(2024, 1, 2), "amazon", None, None)],
        "date date, platform string, correlation double, roas double",
    )
    assert quality.check_not_null(df, "date").count() == 1
    assert quality.check_accepted_values(df, "platform", ["shopify", "amazon"]).count() == 1
    assert quality.check_range(df, "correlation", -1, 1).count() == 1
    assert quality.check_non_negative(df, "roas").count() == 1


def test_views_are_published(spark, golden):
    views = clean_views(golden).publish()
    assert isinstance(views, CleanViews)
    assert spark.table("clean_orders").count() == 3
    assert spark.table("order_line_costs").count() == 3


def test_pnl_reconciliation_reports_planted_differences(spark, golden):
    views = clean_views(golden)
    daily = finance.daily_pnl(views.orders, views.lines, views.refunds, views.shipments, views.insights)
    monthly = finance.monthly_pnl(daily)
    assert quality.pnl_reconciliation(daily, monthly).count() == 0
    bad_monthly = monthly.withColumn(
        "orders", F.when((F.col("platform") == "amazon"), F.col("orders") + 1).otherwise(F.col("orders"))
    )
    doubled_daily = daily.unionByName(daily.filter(F.col("platform") == "amazon"))
    got = sorted((r["check_name"], r["measure"]) for r in quality.pnl_reconciliation(doubled_daily, bad_monthly).collect())
    assert ("daily_key_unique", "rows") in got
    assert ("subtotal_equals_platforms", "orders") in got
    assert ("monthly_equals_daily", "orders") in got


def test_catalog_source_is_conformed(spark, scratch):
    from marginflow.sources import publish_view, read_catalog_source

    raw = spark.createDataFrame([("7", "1.5")], "sku string, cost_per_unit string")
    publish_view(raw, "price_list_as_text")
    df = read_catalog_source(spark, "sku_costs", "price_list_as_text")
    assert df.schema["cost_per_unit"].dataType.simpleString() == "decimal(18,2)"
    assert df.collect()[0]["cost_per_unit"] == Decimal("1.50")
