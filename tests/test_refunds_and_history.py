"""Refund shares, order history, shipped-order sketches and the guarded refresh, on small made-up feeds."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyspark.sql.functions as F

from marginflow.operators import marketplace, refunds
from marginflow.operators import halo as halo_reports
from marginflow.operators import dedup, staging
from marginflow.plans import guarded, published, reports
from marginflow.plans.pipeline import load_feeds
from marginflow.streaming import halo
from tests.conftest import data_dir
from tests.compare import rows_of_spark
from tests.rows import actions_json, frame, lines_json, money, ts, write_feeds


def shares_of(spark, amount, *lines) -> list:
    orders = frame(spark, "shop_orders", [dict(id=1, financial_status="paid", line_items=lines_json(*lines))])
    totals = spark.createDataFrame([(7, 1, money(amount)), (8, 2, money(5))], "refund_id bigint, order_id bigint, refund_amount decimal(28,2)")
    found = refunds.refund_shares(orders, totals).orderBy("line_no").collect()
    assert all(r.refund_id == 7 for r in found)
    return [(r.sku, r.refund_share) for r in found]


def test_refund_shares_add_up_to_the_cent(spark):
    def shares(*values):
        return [money(v) for v in values]

    assert [s for _, s in shares_of(spark, "10.00", ("a", 1, 5), ("b", 1, 5), ("c", 1, 5))] == shares("3.34", "3.33", "3.33")
    assert [s for _, s in shares_of(spark, "1.00", ("a", 1, 1), ("b", 2, 1), ("c", 4, 1))] == shares("0.14", "0.29", "0.57")
    # Shares of a negative refund are rounded down too, and lines without value share equally.
    assert [s for _, s in shares_of(spark, "-0.05", ("a", 1, 5), ("b", 1, 5))] == shares("-0.02", "-0.03")
    assert shares_of(spark, "0.05", ("a", 0, 5), (None, 0, 5), ("c", 0, 9)) == [("a", money("0.02")), (None, money("0.02")), ("c", money("0.01"))]
    assert [s for _, s in shares_of(spark, None, ("a", 1, 5))] == shares("0.00")
    assert shares_of(spark, "5.00") == []


def test_refunds_of_a_hot_order_see_the_version_in_force(spark):
    start = ts("2024-01-01T00:00:00")
    versions = [dict(id=1, updated_at=start + dt.timedelta(hours=7 * i), financial_status=f"s{i}") for i in range(40)] * 2
    made = [dict(id=i, order_id=1 if i < 300 else 2, created_at=start + dt.timedelta(hours=i - 5)) for i in range(301)]
    found = {r.refund_id: r for r in refunds.refund_order_state(frame(spark, "shop_refunds", made), frame(spark, "shop_orders", versions)).collect()}
    for i in range(300):
        hours = i - 5
        wanted = ("in_force", f"s{min(hours // 7, 39)}") if hours >= 0 else ("only_later", None)
        assert (found[i].found, found[i].financial_status) == wanted
    assert found[300].found == "no_order" and found[300].version_at is None


def test_snapshot_changes_can_be_swapped(spark, scratch):
    def order(i, month, status="paid", price=5):
        when = ts(f"2024-{month:02}-10T00:00:00")
        loaded = when.replace(tzinfo=dt.timezone.utc)
        return dict(id=i * 70_000, updated_at=when, financial_status=status, subtotal_price=money(price), _airbyte_extracted_at=loaded)

    orders = [order(1, 1), order(2, 1), order(2, 3, price=6), order(3, 1), order(3, 3, "refunded"), order(4, 3), order(5, 3, "pending"), order(6, 1), order(6, 3)]
    root, times = write_feeds(spark, scratch, shop_orders=orders), [dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (2, 4)]
    ahead = {tuple(r) for r in published.paid_orders_changes(spark, root, f"{scratch}/a", *times).collect()}
    assert ahead == {
        (140_000, "changed", "paid", "paid", money(5), money(6)),
        (210_000, "deleted", "paid", None, money(5), None),
        (280_000, "inserted", None, "paid", None, money(5)),
    }
    back = {tuple(r) for r in published.paid_orders_changes(spark, root, f"{scratch}/b", *reversed(times)).collect()}
    other = {"inserted": "deleted", "deleted": "inserted", "changed": "changed"}
    assert back == {(i, other[change], s2, s1, g2, g1) for i, change, s1, s2, g1, g2 in ahead}
    assert published.paid_orders_changes(spark, root, f"{scratch}/c", times[0], times[0]).collect() == []


def test_shipped_order_estimates_stay_within_their_bound(spark, scratch):
    root = f"{data_dir()}/sf0.01"
    exact = defaultdict(lambda: [0, set()])
    for r in load_feeds(spark, root)["marketplace_shipments"].filter("amazon_order_id is not null").select("amazon_order_id", "shipment_date").collect():
        day = (r.shipment_date - dt.timedelta(hours=6)).date()
        for key in (("month", day.replace(day=1)), ("week", day - dt.timedelta(days=day.weekday()))):
            exact[key][0] += 1
            exact[key][1].add(r.amazon_order_id)
    found = {(r.period, r.period_start): r for r in published.approx_orders_shipped_by_period(spark, root, scratch).collect()}
    assert set(found) == set(exact)
    for key, (lines, orders) in exact.items():
        assert found[key].lines == lines and abs(found[key].orders_estimate - len(orders)) <= 0.05 * len(orders) + 2
    stored = spark.read.parquet(f"{scratch}/shipped_order_summaries")
    assert rows_of_spark(marketplace.approx_orders_shipped_by_period(stored)) == rows_of_spark(spark.createDataFrame(list(found.values())))


def small_feeds(spark, folder: str, created_at="2024-05-01T12:00:00", **insight) -> str:
    loaded = ts("2024-05-02T00:00:00+00:00")
    order = dict(id=1, financial_status="paid", subtotal_price=money(10), updated_at=ts("2024-05-01T12:00:00"), _airbyte_extracted_at=loaded)
    orders = [
        dict(order, created_at=ts(created_at), line_items="[]"),
        # A later version with corrupted text, made up for the test: the good one stands in.
        dict(order, created_at=ts(created_at), subtotal_price=money(99), updated_at=ts("2024-05-03T12:00:00"), line_items='[], "x": [1]'),
        dict(order, id=2, line_items="nonsense"),
    ]
    ad = dict(ad_id="a", date_start=dt.date(2024, 5, 1), spend=money(4), impressions=1, clicks=1, _airbyte_extracted_at=loaded) | insight
    return write_feeds(
        spark, folder, shop_orders=orders, ad_insights=[ad], ads=[dict(id="a", creative='{"id": "c"}')], ad_creatives=[dict(id="c", name="n")],
        marketplace_shipments=[dict(shipment_item_id="i", amazon_order_id="o", item_price=money(3), _airbyte_extracted_at=loaded)],
    )


def test_guarded_refresh_quarantines_rows_and_keeps_sound_reports(spark, scratch):
    root, out = small_feeds(spark, f"{scratch}/good"), f"{scratch}/out"
    for _ in range(2):  # a rerun gives the same tables
        outcome = {r.relation: tuple(r)[1:] for r in guarded.guarded_refresh(spark, root, out).collect()}
        assert outcome["daily_pnl"] == (1, money(10), 0, True)
        assert outcome["monthly_pnl"] == (2, money(20), 0, True)
        assert outcome["creative_performance"] == (1, money(4), 0, True)
        assert outcome["halo_correlations"] == (0, money(0), 0, True)
        assert outcome["quarantine"] == (3, money(0), 0, True)
    bad = {(r.feed, r.row_ref, *r.reasons) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert bad == {
        ("shop_orders", "1", "line_items: malformed"),
        ("shop_orders", "2", "line_items: malformed", "created_at: missing"),
        ("marketplace_shipments", "i", "purchase_date: missing"),
    }
    # Negative purchase value, made up for the test, gives a negative return on spend: that report is not replaced.
    worse = small_feeds(spark, f"{scratch}/bad", "2024-06-01T12:00:00", action_values=actions_json(("purchase", -8)))
    outcome = {r.relation: r for r in guarded.guarded_refresh(spark, worse, out).collect()}
    assert outcome["creative_performance"].failures == 1 and not outcome["creative_performance"].published
    assert guarded.read_published(spark, "creative_performance", worse, out).first().roas == 0
    assert guarded.read_published(spark, "daily_pnl", worse, out).first().date == dt.date(2024, 6, 1)


def load(spark, folder: str, name: str, feed: str, rows: list[dict]) -> None:
    frame(spark, feed, rows).coalesce(1).write.parquet(f"{folder}/{feed}/{name}")


def test_halo_stream_takes_back_restated_days(spark, scratch):
    feeds = load_feeds(spark, f"{data_dir()}/sf0.001")
    early = F.col("_airbyte_extracted_at") < F.lit(dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc))
    for part, rows in (("1", early), ("2", ~early)):
        for name in ("ad_insights", "marketplace_shipments"):
            feeds[name].filter(rows).coalesce(1).write.parquet(f"{scratch}/{name}/{part}")
        halo.start_halo_correlations(
            spark, f"{scratch}/ad_insights", f"{scratch}/marketplace_shipments", f"{scratch}/table", f"{scratch}/checkpoint"
        ).awaitTermination()
    found = {r.lag_days: r for r in halo.read_halo_correlations(spark, f"{scratch}/table").collect()}
    x = halo_reports.daily_spend(staging.clean_ad_insights(dedup.insights_latest_restatement(feeds["ad_insights"])))
    y = halo_reports.daily_revenue(staging.clean_shipments(dedup.shipments_dedup(feeds["marketplace_shipments"])))
    wanted = {r.lag_days: r for r in halo_reports.halo_lag_scan(x, y, (3, 5, 7)).collect()}
    assert set(found) == set(wanted)
    for lag, r in wanted.items():
        assert found[lag].pairs == r.pairs and found[lag].strength == r.strength
        assert abs(found[lag].correlation - r.correlation) < 1e-9 and abs(found[lag].dollar_impact - r.dollar_impact) < 1e-9


def test_spend_response_never_falls(spark):
    rows = reports.ad_spend_response(spark, f"{data_dir()}/sf0.001").orderBy("campaign_id", "day_spend").collect()
    totals = defaultdict(lambda: [0.0, 0.0])
    for a, b in zip(rows, rows[1:]):
        assert a.campaign_id != b.campaign_id or a.expected_revenue <= b.expected_revenue
    for r in rows:
        totals[r.campaign_id][0] += r.days * r.mean_revenue
        totals[r.campaign_id][1] += r.days * r.expected_revenue
    assert all(abs(a - b) < 1e-6 for a, b in totals.values())
