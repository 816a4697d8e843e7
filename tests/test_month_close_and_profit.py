"""Hand-worked cases of the month close and the daily profit, on made-up rows."""

from __future__ import annotations

import json

from marginflow.plans import jobs, reports
from tests.rows import actions_json, d, lines_json, money, ts, write_feeds


def order(id: int, day: str | None, price, updated: str, loaded: str, **more) -> dict:
    created = None if day is None else ts(f"{day} 12:00:00")
    return dict(dict(id=id, created_at=created, updated_at=ts(updated), financial_status="paid", subtotal_price=money(price),
                     line_items=lines_json(("A", 1, price)), _airbyte_extracted_at=ts(loaded)), **more)


def test_month_close_keeps_what_was_known_then(spark, scratch):
    root = write_feeds(
        spark, scratch,
        shop_orders=[
            order(1, "2024-01-10", 100, "2024-01-10", "2024-01-11"),
            order(1, "2024-01-10", 150, "2024-02-07", "2024-02-07"),  # a new version after the close on 6 February
            order(2, "2024-01-11", 40, "2024-01-11", "2024-02-05 23:59:59"),
            order(3, "2024-01-12", 7, "2024-01-12", "2024-02-06 00:00:00"),  # loaded at the close: too late
            order(4, "2024-01-13", 9, "2024-01-13", "2024-01-14"),
            order(4, None, 9, "2024-01-15", "2024-01-16"),  # its latest version has no date, at the close and now
        ],
        shop_refunds=[dict(id=1, order_id=1, created_at=ts("2024-01-10 13:00:00"), _airbyte_extracted_at=ts("2024-03-01 00:00:00"),
                           refund_line_items=json.dumps([{"subtotal": 30, "total_tax": 4, "quantity": 1}]))],
        marketplace_shipments=[dict(amazon_order_id="o", shipment_item_id="s", sku="M", quantity_shipped=1, item_price=money(60),
                                    purchase_date=ts("2024-02-03 12:00:00"), _airbyte_extracted_at=ts("2024-05-01 00:00:00"))],
        ad_insights=[dict(ad_id="a", date_start=d("2024-01-10"), spend=money(spend), _airbyte_extracted_at=ts(loaded))
                     for spend, loaded in ((5, "2024-01-11 00:00:00"), (8, "2024-02-20 00:00:00"))],
    )
    got = {(r[0].month, r[1]): tuple(map(int, r[2:])) for r in reports.month_close_drift(spark, root).collect()}
    assert got == {(1, "shopify"): (2, 3, 140, 167, 5, 8, 27), (2, "amazon"): (0, 1, 0, 60, 0, 0, 60)}


def test_daily_profit_fills_the_marketplace_costs(spark, scratch):
    def payout(line: int, day: str, transaction: str, kind: str, amount) -> dict:
        return dict(settlement_id=1, line_no=line, posted_at=ts(f"{day} 12:00:00"), transaction_type=transaction, amount_type=kind,
                    amount=money(amount), _airbyte_extracted_at=ts("2024-02-01 00:00:00"))

    line = dict(amazon_order_id="o", shipment_item_id="s", sku="M", quantity_shipped=2, item_price=money(348),
                purchase_date=ts("2024-01-02 12:00:00"), _airbyte_extracted_at=ts("2024-01-03 00:00:00"))
    fee = payout(1, "2024-01-02", "Order", "ItemFees", -20)
    root = write_feeds(
        spark, scratch,
        shop_orders=[order(1, "2024-01-02", 116, "2024-01-02", "2024-01-03")],
        marketplace_shipments=[line, line, dict(line, shipment_item_id="t", purchase_date=None, sku="m", item_price=money(0))],
        marketplace_settlements=[
            fee, fee, payout(2, "2024-01-02", "Order", "ItemPrice", 348), payout(3, "2024-01-02", "Refund", "ItemPrice", -116),
            payout(4, "2024-01-05", "Other", "AccountFees", -9), payout(5, "2024-01-05", "Refund", "ItemFees", 2),
        ],
        marketplace_sku_costs=[dict(sku="M", cost_per_unit=money(30))],
        sku_costs=[dict(sku="A", cost_per_unit=money(10))],
        ad_insights=[dict(ad_id="a", date_start=d("2024-01-02"), spend=money(5), actions=actions_json(("purchase", 1)),
                          _airbyte_extracted_at=ts("2024-01-03 00:00:00"))],
    )
    jobs.profit_build(spark, root, f"{scratch}/out")
    columns = ("returns", "net_revenue", "revenue_ex_iva", "orders", "cogs", "fees", "meta_ad_spend", "profit")
    got = {(r.date and r.date.day, r.platform): tuple(int(r[c]) for c in columns) for r in jobs.profit_build(spark, root, f"{scratch}/out").collect()}
    assert got == {
        (2, "shopify"): (0, 116, 100, 1, 10, 0, 5, 85),
        (2, "amazon"): (116, 232, 200, 1, 60, 20, 0, 120),
        (5, "amazon"): (0, 0, 0, 0, 0, 7, 0, -7),
        (None, "amazon"): (0, 0, 0, 1, 0, 0, 0, 0),
    }
