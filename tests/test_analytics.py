"""Queries whose results are doubles or estimates, checked against brute force or error bounds."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from marginflow.operators.reference_sql import CLEAN_AD_INSIGHTS_SQL, CLEAN_ORDERS_SQL, CLEAN_SHIPMENTS_SQL
from marginflow.plans import reports
from tests.compare import duck
from tests.conftest import data_dir

ROOT_NAMES = ("sf0.01", "odd")


def series(root: str) -> tuple[pd.Series, pd.Series]:
    con = duck(root)
    x = con.execute(f"SELECT insight_date AS d, SUM(spend) AS v FROM ({CLEAN_AD_INSIGHTS_SQL}) i "
                    "WHERE insight_date IS NOT NULL GROUP BY 1").df()
    y = con.execute(f"SELECT order_date AS d, SUM(gross_revenue) AS v FROM ({CLEAN_SHIPMENTS_SQL}) s "
                    "WHERE order_date IS NOT NULL GROUP BY 1").df()
    to = lambda f: pd.Series(f["v"].astype(float).values, index=pd.to_datetime(f["d"])).sort_index()
    return to(x), to(y)


def pairs(x: pd.Series, y: pd.Series, lag: int):
    xs = x[x > 0]
    target = xs.index + pd.Timedelta(days=lag)
    keep = target.isin(y.index)
    return xs.index[keep], xs.values[keep], y.loc[target[keep]].values


def pearson(a: np.ndarray, b: np.ndarray):
    if len(a) < 2 or a.min() == a.max() or b.min() == b.max():
        return None
    return float(np.corrcoef(a, b)[0, 1])


@pytest.mark.parametrize("name", ROOT_NAMES)
def test_halo_lag_scan_matches_brute_force(spark, name):
    root = f"{data_dir()}/{name}"
    x, y = series(root)
    got = {r["lag_days"]: r for r in reports.halo_lag_scan(spark, root).collect()}
    for lag in range(31):
        _, a, b = pairs(x, y, lag)
        r = pearson(a, b)
        if r is None:
            assert lag not in got
            continue
        row = got[lag]
        assert row["pairs"] == len(a)
        assert row["correlation"] == pytest.approx(r, rel=1e-9, abs=1e-12)
        assert row["dollar_impact"] == pytest.approx(np.polyfit(a, b, 1)[0], rel=1e-7)


@pytest.mark.parametrize("name", ROOT_NAMES)
def test_halo_monthly_and_rolling_match_brute_force(spark, name):
    root = f"{data_dir()}/{name}"
    x, y = series(root)
    monthly = {(r["month"], r["lag_days"]): r for r in reports.halo_monthly_correlation(spark, root).collect()}
    rolling = {(r["window_end"], r["lag_days"]): r for r in reports.halo_rolling_correlation(spark, root).collect()}
    expected_monthly, expected_rolling = {}, {}
    for lag in (3, 5, 7):
        days, a, b = pairs(x, y, lag)
        frame = pd.DataFrame({"d": days, "a": a, "b": b})
        for month, g in frame.groupby(frame["d"].dt.to_period("M")):
            r = pearson(g["a"].values, g["b"].values)
            if r is not None:
                expected_monthly[(month.start_time.date(), lag)] = (len(g), r)
        for month in frame["d"].dt.to_period("M").unique():
            end = month.end_time.normalize()
            w = frame[(frame["d"] >= end - pd.Timedelta(days=89)) & (frame["d"] <= end)]
            r = pearson(w["a"].values, w["b"].values)
            if r is not None:
                expected_rolling[(end.date(), lag)] = (len(w), r)
    assert set(monthly) == set(expected_monthly)
    assert set(rolling) == set(expected_rolling)
    for key, (n, r) in expected_monthly.items():
        assert monthly[key]["pairs"] == n and monthly[key]["correlation"] == pytest.approx(r, rel=1e-9, abs=1e-12)
    for key, (n, r) in expected_rolling.items():
        assert rolling[key]["pairs"] == n and rolling[key]["correlation"] == pytest.approx(r, rel=1e-9, abs=1e-12)


def test_adstock_halo_scan_matches_brute_force(spark):
    root = f"{data_dir()}/sf0.01"
    x, y = series(root)
    calendar = x.reindex(pd.date_range(x.index.min(), x.index.max(), freq="D"), fill_value=0.0)
    got = {(round(r["decay"], 1), r["lag_days"]): r for r in reports.adstock_halo_scan(spark, root).collect()}
    for decay in [round(0.1 * i, 1) for i in range(10)]:
        stock, carry = [], 0.0
        for v in calendar.values:
            carry = v + decay * carry
            stock.append(carry)
        a_series = pd.Series(stock, index=calendar.index)
        for lag in (3, 5, 7):
            _, a, b = pairs(a_series, y, lag)
            r = pearson(a, b)
            assert (r is None) == ((decay, lag) not in got)
            if r is not None:
                assert got[(decay, lag)]["pairs"] == len(a)
                assert got[(decay, lag)]["correlation"] == pytest.approx(r, rel=1e-8)


def test_distributed_lag_model_matches_numpy(spark):
    root = f"{data_dir()}/sf0.01"
    x, y = series(root)
    first = x.index.min()
    obs = [d for d in y.index if d - pd.Timedelta(days=14) >= first]
    design = np.array([[1.0] + [float(x.get(d - pd.Timedelta(days=lag), 0.0)) for lag in range(15)] for d in obs])
    target = y.loc[obs].values
    coef = np.linalg.lstsq(design, target, rcond=None)[0]
    got = {r["term"]: r for r in reports.distributed_lag_halo_model(spark, root).collect()}
    assert got["intercept"]["observations"] == len(obs)
    fitted = np.array([got["intercept"]["coefficient"]] + [got[f"lag_{lag}"]["coefficient"] for lag in range(15)])
    # Same fit quality as numpy's solution (coefficients of nearly collinear lags may trade off).
    assert np.linalg.norm(design @ fitted - target) == pytest.approx(np.linalg.norm(design @ coef - target), rel=1e-6)
    assert np.allclose(fitted, coef, rtol=1e-4, atol=1e-6 * np.abs(coef).max())


@pytest.mark.parametrize("name", ROOT_NAMES)
def test_approx_distinct_orders_within_bound(spark, name):
    root = f"{data_dir()}/{name}"
    exact = duck(root).execute(f"""
        SELECT order_date, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS n FROM ({CLEAN_SHIPMENTS_SQL}) s GROUP BY 1
    """).fetchall()
    got = {r["order_date"]: r for r in reports.approx_distinct_marketplace_orders_daily(spark, root).collect()}
    assert len(got) == len(exact)
    for day, lines, n in exact:
        assert got[day]["lines"] == lines
        assert abs(got[day]["orders_estimate"] - n) <= 0.05 * n + 2


@pytest.mark.parametrize("name", ROOT_NAMES)
def test_approx_quantiles_within_rank_bound(spark, name):
    root = f"{data_dir()}/{name}"
    values = duck(root).execute(f"""
        SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, gross_revenue FROM ({CLEAN_ORDERS_SQL}) o
        WHERE order_date IS NOT NULL
    """).df()
    got = {r["month"]: r for r in reports.approx_order_value_quantiles_monthly(spark, root).collect()}
    for month, g in values.groupby("month"):
        v = np.sort(g["gross_revenue"].astype(float).values)
        n = len(v)
        row = got[pd.Timestamp(month).date()]
        assert row["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = np.nonzero(v == float(row[col]))[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


@pytest.mark.parametrize("name", ROOT_NAMES)
def test_approx_top_skus_within_bound(spark, name):
    root = f"{data_dir()}/{name}"
    counts = dict(duck(root).execute("SELECT sku, COUNT(*) FROM marketplace_shipments GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r["sku"]: r["lines_estimate"] for r in reports.approx_top_market_skus(spark, root).collect()}
    for sku, c in counts.items():
        if c >= 0.01 * total:
            assert sku in got
        if c < 0.005 * total:
            assert sku not in got
    for sku, est in got.items():
        assert abs(est - counts[sku]) <= 0.005 * total
    assert max(counts, key=counts.get) in got


def test_gap_filled_calendar_has_no_gaps(spark):
    rows = reports.gap_filled_daily_series(spark, f"{data_dir()}/sf0.01").orderBy("date").collect()
    days = [r["date"] for r in rows]
    assert all(b - a == dt.timedelta(days=1) for a, b in zip(days, days[1:]))


def test_revenue_forecast_held_out_totals(spark):
    from pyspark.sql import functions as F

    from marginflow.operators import forecast, halo, staging
    from marginflow.plans.pipeline import load_feeds

    raw = load_feeds(spark, f"{data_dir()}/sf0.01")
    x = halo.daily_spend(staging.clean_ad_insights(raw["ad_insights"]))
    ys = {
        "shopify": halo.daily_revenue(staging.clean_orders(raw["shop_orders"])),
        "amazon": halo.daily_revenue(staging.clean_shipments(raw["marketplace_shipments"])),
    }
    last = x.select(F.max("date")).first()[0]
    cut = last - dt.timedelta(days=56)
    history = {k: v.filter(F.col("date") <= cut) for k, v in ys.items()}
    plan = x.filter(F.col("date") > cut)
    got = forecast.revenue_forecast(x.filter(F.col("date") <= cut), history, 28, plan).toPandas()
    assert len(got) == 56 and set(got["channel"]) == {"shopify", "amazon"}
    for channel, series in ys.items():
        actual = series.filter((F.col("date") > cut) & (F.col("date") <= cut + dt.timedelta(days=28))).toPandas()
        predicted = got[got["channel"] == channel]["forecast_revenue"].astype(float).sum()
        total = actual["y"].astype(float).sum()
        assert abs(predicted - total) <= 0.5 * total


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(7)
    design = rng.normal(size=(500, 4))
    design[:, 0] = 1.0
    target = design @ np.array([3.0, -2.0, 0.5, 7.0]) + rng.normal(scale=0.1, size=500)
    pdf = pd.DataFrame(design, columns=["a", "b", "c", "d"]).assign(y=target)
    from marginflow.operators.halo import least_squares

    coef, count = least_squares(spark.createDataFrame(pdf).repartition(7), ["a", "b", "c", "d"], "y")
    assert count == 500
    assert np.allclose(coef, np.linalg.lstsq(design, target, rcond=None)[0], rtol=1e-9, atol=1e-9)
