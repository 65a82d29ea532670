"""The product-day mart against its parts, and the daily report against the mart."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from sellerlens.operators import reports
from sellerlens.plans.tables import Tables
from sellerlens.plans.views import Views


@pytest.fixture(scope="module")
def views(spark, sf001):
    return Views(Tables(spark, sf001))


@pytest.fixture(scope="module")
def mart(views):
    return views.product_day_mart.toPandas()


def test_one_row_per_funnel_product_day(views, mart):
    funnel = views.funnel_stitched.select("nm_id", "dt_on").distinct().toPandas()
    assert len(mart) == len(funnel)
    assert not mart.duplicated(["nm_rep_nm_id", "nm_rep_date_on"]).any()


def _lookup(df: pd.DataFrame, keys: list[str]) -> dict:
    return {tuple(r[k] for k in keys): r for r in df.to_dict("records")}


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return a == pytest.approx(b)


def test_mart_columns_come_from_their_views(views, mart):
    outcomes = _lookup(views.order_outcomes.toPandas(), ["nm_id", "date_on"])
    stocks = _lookup(views.stocks_daily.toPandas(), ["nm_id", "date_receiving"])
    rolling = _lookup(views.redemption_rolling.toPandas(), ["nm_id", "date_on"])
    allocation = _lookup(views.ad_cost_allocation.toPandas(), ["nm_id", "date_at"])
    cards = _lookup(views.latest_card.toPandas(), ["nm_id"])
    for row in mart.to_dict("records"):
        key = (row["nm_rep_nm_id"], row["nm_rep_date_on"])
        o = outcomes.get(key)
        assert _same(row["fs_count_orders_oper"], None if o is None else o["count_orders"])
        assert _same(row["fs_sum_sales"], None if o is None else o["sum_sales"])
        s = stocks.get(key)
        assert _same(row["stk_quantity_full"], None if s is None else s["quantity_full"])
        r = rolling.get(key)
        assert _same(row["sl_redemption_percentage"], None if r is None else r["redemption_percentage"])
        a = allocation.get(key)
        assert _same(row["adv_fs_sum"], None if a is None else a["stat_cost_real"])
        c = cards.get((row["nm_rep_nm_id"],))
        assert row["sa_name"] == (None if c is None else c["title"])
        assert row["brand_name"] == (None if c is None or c["brand"] is None else c["brand"].upper())
        assert row["ozon_commission"] == 0.0


def test_daily_expected_sales_weights_each_product(spark, views, mart):
    daily = reports.daily_expected_sales(reports.mart_slice(views.product_day_mart)).toPandas()
    m = mart.fillna({"sl_redemption_percentage": 0, "nm_rep_orders_count": 0, "nm_rep_orders_sum_rub": 0,
                     "tc_paid_storage_kgvp": 0})
    m = m[m["nm_rep_date_on"].notna()]
    m["eu"] = m["sl_redemption_percentage"] * m["nm_rep_orders_count"]
    m["er"] = m["sl_redemption_percentage"] * m["nm_rep_orders_sum_rub"]
    m["k"] = (m["tc_paid_storage_kgvp"] / 100) * m["er"]
    expected = m.groupby("nm_rep_date_on")[["eu", "er", "k"]].sum()
    got = daily.set_index("date_on")
    assert len(got) == len(expected)
    for day, row in expected.iterrows():
        assert got.loc[day, "redemption_weighted_orders"] == pytest.approx(row["eu"])
        assert got.loc[day, "redemption_weighted_revenue"] == pytest.approx(row["er"])
        assert got.loc[day, "commission_amount"] == pytest.approx(row["k"])


def test_campaign_daily_efficiency_against_pandas(spark, views):
    got = views.campaign_daily_efficiency.toPandas()
    stats = views.t["advert_full_stats"].toPandas()
    costs = views.t["advert_costs"].toPandas()
    stats["date_on"] = stats["date_at"].dt.date
    costs["date_on"] = costs["upd_time_at"].dt.date
    day = stats.groupby(["advert_id", "date_on"], dropna=False).agg(
        views=("views", "sum"), clicks=("clicks", "sum"), orders=("orders", "sum"), reported=("sum", "sum"))
    bills = costs.groupby(["advert_id", "date_on"], dropna=False)["upd_sum"].sum()
    assert len(got) == len(day)
    for r in got.to_dict("records"):
        exp = day.loc[(r["advert_id"], r["date_on"])]
        assert r["views"] == exp["views"] and r["clicks"] == exp["clicks"] and r["orders"] == exp["orders"]
        bill = bills.get((r["advert_id"], r["date_on"]))
        spend = float(bill) if bill is not None else float(exp["reported"])
        assert r["spend"] == pytest.approx(spend)
        if exp["orders"]:
            assert r["cost_per_order"] == pytest.approx(spend / exp["orders"])
        else:
            assert r["cost_per_order"] is None or math.isnan(r["cost_per_order"])


def test_rolling_buyout_rate_is_a_fraction(views):
    rates = views.redemption_rolling.agg({"redemption_percentage": "min"}).first()[0], \
        views.redemption_rolling.agg({"redemption_percentage": "max"}).first()[0]
    assert 0.0 <= rates[0] <= rates[1] <= 1.0
