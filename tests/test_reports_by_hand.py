"""Reports over one small made-up merchant, with results worked out by hand.

All dates lie in January 2024 (the 1st is a Monday) and are written as their day.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from marginflow.plans import reports
from tests.rows import actions_json, d, lines_json, money, write_feeds


def at(day: int | None, hour: int = 12) -> dt.datetime | None:
    return None if day is None else dt.datetime(2024, 1, day, hour)


def order(id: int, created: int | None, updated: int, status: str, price: int, *items, **more) -> dict:
    return dict(id=id, created_at=at(created), updated_at=at(updated), financial_status=status, subtotal_price=money(price),
                line_items=lines_json(*items), _airbyte_extracted_at=at(20), **more)


def refund(id: int, order_id: int, day: int, amount: int) -> dict:
    items = json.dumps([{"line_item_id": 1, "subtotal": amount, "total_tax": 1, "quantity": 1, "restock_type": "return"}])
    return dict(id=id, order_id=order_id, created_at=at(day), refund_line_items=items, _airbyte_extracted_at=at(20))


def shipped(line: str, order_id: str | None, item: str | None, quantity: int, price, discount, bought, state) -> dict:
    return dict(shipment_item_id=line, amazon_order_id=order_id, amazon_order_item_id=item, sku="M", quantity_shipped=quantity,
                item_price=money(price), item_promotion_discount=money(discount), purchase_date=bought, ship_state=state,
                shipment_date=at(9), _airbyte_extracted_at=at(20))


def ad_day(ad: str, day: int, loaded: int, spend, impressions=0, clicks=0, actions=(), values=()) -> dict:
    return dict(campaign_id="c", ad_id=ad, date_start=d(f"2024-01-{day:02}"), spend=money(spend), impressions=impressions, clicks=clicks,
                actions=actions_json(*actions), action_values=actions_json(*values), _airbyte_extracted_at=at(loaded))


def payout(line: int, order_id: str, amount: int) -> dict:
    return dict(settlement_id=1, line_no=line, transaction_type="Order", amount_type="ItemPrice", amount_description="Principal",
                amount=money(amount), amazon_order_id=order_id, posted_at=at(15), _airbyte_extracted_at=at(20))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    paid = order(1, 1, 2, "paid", 232, ("A", 2, 116))
    line = shipped("s1", "m1", "i1", 1, 100, 10, at(7), "CDMX")
    return write_feeds(
        spark, str(tmp_path_factory.mktemp("merchant")),
        shop_orders=[
            order(1, 1, 1, "pending", 232, ("A", 2, 116)), paid, paid,  # paid a day later, delivered twice
            order(2, 7, 7, "paid", 116, ("B", 1, 116)), order(2, 7, 9, "refunded", 116, ("B", 1, 116)),
            order(3, 8, 8, "paid", 50, ("A", 1, 50), cancelled_at=at(9)),
            order(4, None, 9, "paid", 10, (None, 1, 10)),
        ],
        shop_refunds=[refund(10, 2, 9, 116), refund(11, 99, 1, 58), refund(12, 3, 8, 5)],
        marketplace_shipments=[
            line, line, shipped("s2", "m1", "i2", 2, 50, -8, at(8, 3), None),  # 3:00 UTC is still the 7th
            shipped("s3", None, "i3", 1, 999, 0, at(7), "CDMX"), shipped("s4", "m2", None, 3, None, None, None, "CDMX"),
        ],
        ad_insights=[
            ad_day("a1", 1, 2, 10, 100, 1, [("purchase", 1)], [("purchase", 20)]),
            ad_day("a1", 1, 3, 20, 200, 5, [("purchase", 2), ("link_click", 4)], [("purchase", 50)]),  # restated
            ad_day("a1", 2, 3, None, 9, 9), ad_day("a1", 4, 5, 7), ad_day("a2", 3, 5, 5),
        ],
        ads=[dict(id="a1", creative='{"id": "k1"}'), dict(id="a2", creative=None)],
        ad_creatives=[dict(id="k1", name="one"), dict(id="k2", name="two")],
        sku_costs=[dict(sku="A", cost_per_unit=money(30)), dict(sku="b", cost_per_unit=money(99))],
        marketplace_settlements=[payout(1, "m1", 100), payout(1, "m1", 100), payout(2, "m1", 40), payout(3, "m9", 5)],
    )


SHOP, MARKET, ALL = "shopify", "amazon", "all_platforms"

EXPECTED = {
    "daily_pnl": [
        (1, SHOP, 464, 0, 58, 406, 350, 56, 2, 120, 30), (7, SHOP, 116, 0, 0, 116, 100, 16, 1, 0, 0),
        (None, SHOP, 10, 0, 0, 10, 8.62, 1.38, 1, 0, 0),
        (7, MARKET, 250, 12, 0, 238, 205.17, 32.83, 3, 0, 0), (None, MARKET, 0, 0, 0, 0, 0, 0, 1, 0, 0),
    ],
    "daily_pnl_deduped": [
        (1, SHOP, 232, 0, 58, 174, 150, 24, 1, 60, 20), (None, SHOP, 10, 0, 0, 10, 8.62, 1.38, 1, 0, 0),
        (7, MARKET, 150, 2, 0, 148, 127.59, 20.41, 2, 0, 0), (None, MARKET, 0, 0, 0, 0, 0, 0, 1, 0, 0),
    ],
    "weekly_pnl": [(1, SHOP, 580, 0, 58, 522, 450, 72, 3, 120, 30, 174), (1, MARKET, 250, 12, 0, 238, 205.17, 32.83, 3, 0, 0, 79.33)],
    "pnl_trailing_7d": [(1, SHOP, 406, 2, 30, 1), (7, SHOP, 522, 3, 30, 2), (7, MARKET, 238, 3, 0, 1)],
    "contribution_margin_daily": [
        (1, SHOP, 350, 120, 30, 200), (7, SHOP, 100, 0, 0, 100), (None, SHOP, 8.62, 0, 0, 8.62),
        (7, MARKET, 205.17, 0, 0, 205.17), (None, MARKET, 0, 0, 0, 0),
    ],
    "contribution_margin_monthly": [
        (1, SHOP, 450, 120, 30, 300, 66.67), (1, MARKET, 205.17, 0, 0, 205.17, 100), (1, ALL, 655.17, 120, 30, 505.17, 77.11),
        (None, SHOP, 8.62, 0, 0, 8.62, 100), (None, MARKET, 0, 0, 0, 0, 0), (None, ALL, 8.62, 0, 0, 8.62, 100),
    ],
    "refund_totals": [(10, 2, 9, 116, 1, 1, SHOP), (11, 99, 1, 58, 1, 1, SHOP), (12, 3, 8, 5, 1, 1, SHOP)],
    "refund_lines": [(10, 2, 9, 1, 116, 1, 1, "return"), (11, 99, 1, 1, 58, 1, 1, "return"), (12, 3, 8, 1, 5, 1, 1, "return")],
    "ad_creative_bridge": [("a1", "k1")],
    "campaign_performance": [("c", 2, 32, 200, 5, 2, 50, 1.56, 16, 2.5, 1, 4)],
    "ad_action_totals": [("a1", 1, "purchase", 3, 70), ("a1", 1, "link_click", 4, 0)],
    "ad_cumulative_spend": [("a1", 1, 1, 30, 30), ("a1", 4, 2, 7, 37), ("a2", 3, 1, 5, 5)],
    "sku_daily_sales": [(1, "A", 4, 464, 120), (7, "B", 1, 116, 0), (None, None, 1, 10, 0)],
    "sku_margin_monthly": [(1, "A", 464, 120, 344, 74.14), (1, "B", 116, 0, 116, 100)],
    "top_skus_monthly": [(1, 1, "A", 464, 4), (1, 2, "B", 116, 1)],
    "sku_cost_coverage": [("A", 2, 4, True), ("B", 1, 1, False), (None, 1, 1, False)],
    "marketplace_orders": [("m1", 7, 2, 3, 150, 2), ("m2", None, 1, 3, 0, 0)],
    "marketplace_aov_monthly": [(1, 1, 2, 150, 2, 148, 148)],
    "marketplace_sales_by_state": [(1, "CDMX", 1, 1, 100, 1), (1, None, 1, 2, 50, 1)],
    "settlement_reconciliation": [
        ("m1", "amount_differs", 150, 140, -10, 9), ("m2", "not_settled", 0, 0, 0, 9), ("m9", "not_shipped", 0, 5, 5, None),
    ],
    "duplicate_source_rows": [("shopify:1", SHOP, 2), ("amazon:m1:i1", MARKET, 2)],
    "refunds_without_revenue": [(11, 99, 1, 58, "order_not_found"), (12, 3, 8, 5, "order_not_counted")],
    "refund_delay_distribution": [(2, 1, 116), (None, 1, 58), (0, 1, 5)],
    "insights_restatement_report": [("a1", 1, 2, 10, 20, 10)],
    "cancellation_rate_monthly": [(1, 3, 1, 1, 0, 33.33)],
}


def plain(value):
    if isinstance(value, dt.date):
        return value.day
    return float(value) if isinstance(value, Decimal) else value


def rows(report) -> list[tuple]:
    return sorted((tuple(map(plain, r)) for r in report.collect()), key=str)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, root, name):
    got = rows(getattr(reports, name)(spark, root))
    assert len(got) == len(EXPECTED[name]) and all(row in EXPECTED[name] for row in got), got


def test_deduplicated_feeds(spark, root):
    latest = {r.id: r.financial_status for r in reports.orders_latest_version(spark, root).collect()}
    assert latest == {1: "paid", 2: "refunded", 3: "paid", 4: "paid"}
    assert sorted(r.shipment_item_id for r in reports.shipments_dedup(spark, root).collect()) == ["s1", "s2", "s3", "s4"]
    spend = {(r.ad_id, r.date_start.day): r.spend for r in reports.insights_latest_restatement(spark, root).collect()}
    assert spend == {("a1", 1): 20, ("a1", 2): None, ("a1", 4): 7, ("a2", 3): 5}


def test_creatives_count_each_ad_day_once(spark, root):
    got = [tuple(map(plain, r)) for r in reports.creative_performance_deduped(spark, root, as_of="2024-01-05").collect()]
    assert sorted(got) == [
        ("k1", "one", None, None, 27, 200, 5, 2, 50, 1.85, 13.5, 2.5, 1, 4, "active"),
        ("k2", "two", None, None, 0, 0, 0, 0, 0, 0, 0, 0, None, None, "inactive"),
    ]
