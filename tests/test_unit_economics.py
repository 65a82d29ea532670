"""The 32 daily metrics against the same arithmetic done in pandas, including zero denominators."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from sellerlens.operators import reports

DAYS = [
    # opens, carts, orders, revenue, EU, ER, logistics, storage, acceptance, commission, ads, spp_sum, spp_n, fbo, fbs, turnover
    (1000, 120, 30, 45000, 21.4, 32100.5, 1500.25, 320.5, 80.0, 5000.75, 2400.0, 39000.0, 29, 400, 50, 430),
    (0, 0, 0, 0, 0.0, 0.0, 50.0, 10.0, 0.0, 0.0, 0.0, 0.0, 0, 10, 0, 12),
    (250, 35, 7, 10500, 4.9, 7350.0, 420.0, 70.25, 0.0, 1200.0, 0.0, 9100.0, 7, 0, 0, 0),
]
COLUMNS = ["nm_rep_open_card_count", "nm_rep_add_to_cart_count", "nm_rep_orders_count", "nm_rep_orders_sum_rub",
           "redemption_weighted_orders", "redemption_weighted_revenue", "sl_all_logistics", "psl_summ_data",
           "ar_total", "commission_amount", "adv_fs_sum", "fs_sum_orders_after_spp", "fs_count_orders_oper",
           "stk_quantity_full", "stkf_quantity", "fbo_turnover"]


def nz(s: pd.Series) -> pd.Series:
    """A zero denominator counts as 1."""
    return s.replace(0, 1)


def expected(df: pd.DataFrame) -> pd.DataFrame:
    d = df.copy()
    out = pd.DataFrame({"date_on": d["date_on"]})
    out["opens"] = d["nm_rep_open_card_count"].round(0)
    out["cart_conversion_pct"] = (d["nm_rep_add_to_cart_count"] / nz(d["nm_rep_open_card_count"]) * 100).round(1)
    out["carts"] = d["nm_rep_add_to_cart_count"].round(0)
    out["order_conversion_pct"] = (d["nm_rep_orders_count"] / nz(d["nm_rep_add_to_cart_count"]) * 100).round(1)
    out["orders"] = d["nm_rep_orders_count"].round(0)
    out["revenue"] = d["nm_rep_orders_sum_rub"].round(0)
    out["buyout_conversion_pct"] = (d["redemption_weighted_orders"] / nz(d["nm_rep_orders_count"]) * 100).round(1)
    out["expected_units"] = d["redemption_weighted_orders"].round(0)
    out["expected_revenue"] = d["redemption_weighted_revenue"].round(0)
    price = d["nm_rep_orders_sum_rub"] / nz(d["nm_rep_orders_count"])
    price_spp = d["fs_sum_orders_after_spp"] / nz(d["fs_count_orders_oper"])
    out["avg_price"] = price.round(0)
    out["avg_price_after_spp"] = price_spp.round(0)
    out["spp_discount_pct"] = ((price - price_spp) / price.where(price != 0) * 100).round(1)
    er = nz(d["redemption_weighted_revenue"])
    for name, col in [("logistics", "sl_all_logistics"), ("storage", "psl_summ_data"), ("acceptance", "ar_total"),
                      ("commission", "commission_amount")]:
        out[name] = d[col].round(0)
        out[f"{name}_pct"] = (d[col] / er * 100).round(1)
    m1 = (d["redemption_weighted_revenue"] - (d["sl_all_logistics"] + d["psl_summ_data"] + d["ar_total"]
                                              + d["commission_amount"])).round(0)
    out["margin1"] = m1
    out["margin1_pct"] = (m1 / er * 100).round(1)
    out["ad_spend"] = d["adv_fs_sum"].round(0)
    out["ad_share_of_sales_pct"] = (d["adv_fs_sum"] / er * 100).round(1)
    out["ad_share_of_orders_pct"] = (d["adv_fs_sum"] / nz(d["nm_rep_orders_sum_rub"]) * 100).round(1)
    m2 = (m1 - d["adv_fs_sum"]).round(0)
    out["margin2"] = m2
    out["margin2_per_unit"] = (m2 / nz(d["redemption_weighted_orders"])).round(0)
    out["margin2_pct"] = (m2 / er * 100).round(1)
    out["fbo_stock"] = d["stk_quantity_full"].round(0)
    out["fbo_turnover_days"] = (d["fbo_turnover"] / nz(d["nm_rep_orders_count"])).round(1)
    out["fbs_stock"] = d["stkf_quantity"].round(0)
    out["fbs_turnover_days"] = (d["stkf_quantity"] / nz(d["nm_rep_orders_count"])).round(1)
    return out


def test_daily_unit_economics_matches_pandas(spark):
    rows = [(dt.date(2024, 8, i + 1), *[float(v) for v in day]) for i, day in enumerate(DAYS)]
    daily = spark.createDataFrame(rows, ", ".join(["date_on date"] + [f"{c} double" for c in COLUMNS]))
    got = reports.daily_unit_economics(daily).toPandas().sort_values("date_on").reset_index(drop=True)
    want = expected(daily.toPandas().sort_values("date_on").reset_index(drop=True))
    assert list(got.columns) == ["date_on", *reports.METRIC_NAMES]
    for metric in reports.METRIC_NAMES:
        for a, b in zip(got[metric], want[metric]):
            if b is None or (isinstance(b, float) and math.isnan(b)):
                assert a is None or math.isnan(a), metric
            else:
                assert a == pytest.approx(b, abs=1e-9), metric
