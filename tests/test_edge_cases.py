"""Small hand-built inputs for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellerlens.functions.columns import decimal_comma_to_double, parse_iso_utc, round_half_even
from sellerlens.functions.latest import keep_latest, merge_latest
from sellerlens.operators import ads, catalog, costs, funnel, keysets, orders, reports
from sellerlens.plans import refresh
from sellerlens.sources.store import TableStore

D = dt.date


def test_iso_times_are_shifted_to_utc(spark):
    df = spark.createDataFrame(
        [("2024-01-01T01:00:00+03:00",), ("2024-01-01 01:00:00Z",), ("2024-01-01T01:00:00",),
         ("2024-01-01T01:00:00.250-02:30",), ("01.01.2024 01:00",), ("2024-02-30T00:00:00",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_iso_utc("t")).collect()]
    assert got == [
        dt.datetime(2023, 12, 31, 22, 0), dt.datetime(2024, 1, 1, 1, 0), dt.datetime(2024, 1, 1, 1, 0),
        dt.datetime(2024, 1, 1, 3, 30, 0, 250000), None, None, None,
    ]


def test_decimal_comma_text(spark):
    df = spark.createDataFrame([("46,5",), ("-",), ("",), (None,), ("1,000,5",), ("12",)], "t string")
    assert [r[0] for r in df.select(decimal_comma_to_double("t")).collect()] == [46.5, 0.0, 0.0, 0.0, 0.0, 12.0]


def test_round_half_even_like_pandas(spark):
    import pandas as pd

    values = [0.5, 1.5, 2.25, -0.5, 0.35, 2.675, 1234.5678, -7.25, 0.05]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for places in (0, 1):
        got = [r[0] for r in df.select(round_half_even("x", places)).collect()]
        assert got == pd.Series(values).round(places).tolist()


def test_keep_latest_null_keys_match_and_latest_wins(spark):
    df = spark.createDataFrame(
        [(None, 1, 1, "a"), (None, 1, 3, "c"), (None, 1, 2, "b"), ("k", None, 5, "x"), ("k", None, 5, "x")],
        "k string, n int, arrival_id bigint, v string",
    )
    got = sorted((tuple(r) for r in keep_latest(df, ["k", "n"], ["arrival_id"]).collect()), key=str)
    assert got == sorted([(None, 1, 3, "c"), ("k", None, 5, "x")], key=str)


def test_merge_is_idempotent_and_order_free(spark):
    rows = [("a", 1, "old"), ("a", 4, "new"), ("b", 2, "b1"), (None, 3, "n")]
    schema = "key string, arrival_id bigint, v string"
    batch1 = spark.createDataFrame(rows[:2], schema)
    batch2 = spark.createDataFrame(rows[2:], schema)
    cols = ("key", "arrival_id", "v")
    one = merge_latest(None, spark.createDataFrame(rows, schema), ["key"], ["arrival_id"], cols)
    two = merge_latest(merge_latest(None, batch2, ["key"], ["arrival_id"], cols), batch1, ["key"], ["arrival_id"], cols)
    again = merge_latest(two, batch1, ["key"], ["arrival_id"], cols)
    expect = sorted(map(tuple, one.collect()), key=str)
    assert sorted(map(tuple, two.collect()), key=str) == expect
    assert sorted(map(tuple, again.collect()), key=str) == expect
    assert ("a", 4, "new") in expect


def test_keep_latest_non_null_position(spark):
    df = spark.createDataFrame([(1, 1, 7), (1, 2, None), (2, 1, None)], "k int, arrival_id bigint, p int")
    got = sorted(tuple(r) for r in keep_latest(df, ["k"], ["arrival_id"], keep_latest_non_null=["p"]).collect())
    assert got == [(1, 2, 7), (2, 1, None)]


def _outcomes(spark, rows):
    return spark.createDataFrame(rows, "date_on date, nm_id bigint, count_orders bigint, count_sales bigint, "
                                       "count_cancel_orders bigint")


def test_redemption_rolling_window(spark):
    rows = [
        (D(2024, 7, 1), 1, 16, 1, 15),    # 1 sale, 15 cancels
        (D(2024, 7, 10), 1, 0, 5, 0),     # no orders: not counted, still gets a row
        (D(2024, 7, 16), 1, 2, 1, 1),     # window from 07-02: 07-01 falls out
        (D(2024, 7, 20), 2, 0, 0, 0),     # frame with no ordered day: no row
        (D(2024, 7, 20), None, 3, 3, 0),  # no product: no row
        (D(2024, 7, 21), 3, 4, 0, 4),     # no sales: 0
    ]
    got = {(r.date_on, r.nm_id): r.redemption_percentage
           for r in orders.redemption_rolling(_outcomes(spark, rows)).collect()}
    assert got == {
        (D(2024, 7, 1), 1): 0.063,
        (D(2024, 7, 10), 1): 0.063,
        (D(2024, 7, 16), 1): 0.5,
        (D(2024, 7, 21), 3): 0.0,
    }


def test_product_volume_below_one_litre(spark):
    cards = spark.createDataFrame(
        [(1, "b1", 10, 10, 10, 5, dt.datetime(2024, 1, 1)), (2, "b1", 11, 1, 1, 1, dt.datetime(2023, 1, 1))],
        "nm_id bigint, barcode string, chrt_id bigint, length int, width int, height int, updated_at timestamp_ntz",
    )
    got = {r.nm_id: (r.total_volume_by_item, r.volume_add_liter) for r in catalog.product_volume(cards).collect()}
    # Product 2's only barcode belongs to product 1's newer card, so product 2 is absent.
    assert got == {1: (0.5, -0.5)}


def test_backfill_range_month_end_and_empty(spark):
    hist = spark.createDataFrame([(D(2024, 3, 31),)], "dt_on date")
    row = keysets.backfill_range(hist, D(2024, 9, 11)).first()
    assert (row.date_from, row.date_to) == (D(2024, 2, 29), D(2024, 9, 11))
    empty = spark.createDataFrame([], "dt_on date")
    row = keysets.backfill_range(empty, D(2024, 9, 11)).first()
    assert (row.date_from, row.date_to) == (D(2024, 1, 1), D(2024, 9, 11))


_FUNNEL = ("dt_on date, nm_id bigint, open_card_count int, add_to_cart_count int, orders_count int, "
           "orders_sum_rub bigint, buyouts_count int, buyouts_sum_rub bigint")


def test_funnel_stitched_cutoff_and_empty_recent(spark):
    recent = spark.createDataFrame([(D(2024, 7, 15), 1, 1, 1, 1, 10, 1, 10)], _FUNNEL)
    history = spark.createDataFrame(
        [(D(2024, 7, 14), 2, 5, 5, 5, 50, 5, 50), (D(2024, 7, 15), 2, 9, 9, 9, 90, 9, 90)], _FUNNEL
    )
    got = sorted((r.dt_on, r.nm_id) for r in funnel.funnel_stitched(recent, history).collect())
    assert got == [(D(2024, 7, 14), 2), (D(2024, 7, 15), 1)]
    assert funnel.funnel_stitched(recent.limit(0), history).count() == 0


def test_ad_cost_allocation_conserves_bills(spark):
    stats = spark.createDataFrame(
        [(dt.datetime(2024, 7, 1, 0, 0), 7, 1, 10.0), (dt.datetime(2024, 7, 1, 0, 0), 7, 2, 20.0),
         (dt.datetime(2024, 7, 1, 0, 0), 7, 3, 0.01), (dt.datetime(2024, 7, 2, 0, 0), 8, 1, 4.0),
         (dt.datetime(2024, 7, 3, 0, 0), 9, 1, 0.0)],
        "date_at timestamp_ntz, advert_id bigint, nm_id bigint, sum double",
    )
    costs_ = spark.createDataFrame(
        [(dt.datetime(2024, 7, 1, 12, 0), 7, 100), (dt.datetime(2024, 7, 3, 1, 0), 9, 50),
         (dt.datetime(2024, 7, 5, 1, 0), 9, 70)],
        "upd_time_at timestamp_ntz, advert_id bigint, upd_sum bigint",
    )
    got = {(r.date_at, r.nm_id): r.stat_cost_real for r in ads.ad_cost_allocation(stats, costs_).collect()}
    assert got[(D(2024, 7, 1), 1)] == pytest.approx(33.32)
    assert got[(D(2024, 7, 1), 2)] == pytest.approx(66.64)
    assert got[(D(2024, 7, 1), 3)] == pytest.approx(0.03)
    assert abs(sum(v for (d, _), v in got.items() if d == D(2024, 7, 1)) - 100) <= 0.005 * 3
    assert got[(D(2024, 7, 2), 1)] == 4.0      # no bill: reported spend stands
    assert got[(D(2024, 7, 3), 1)] == 0.0      # zero total: reported spend stands
    assert (D(2024, 7, 5), 1) not in got       # a bill without stats is allocated nowhere


def test_logistics_tariff_fallbacks(spark):
    seller, market, prefix = costs.SELLER_WAREHOUSE, costs.MARKETPLACE_WAREHOUSE, costs.SELLER_TARIFF_PREFIX
    w = spark.createDataFrame(
        [(D(2024, 8, 2), "a", 1, "Own", seller, 2, 0, 1, 0),
         (D(2024, 8, 2), "a", 1, "Hub", market, 3, 0, 1, 0),
         (D(2024, 8, 3), "a", 1, "Hub", market, 1, 0, 0, 0),
         (D(2024, 8, 3), "a", 1, "Own", seller, 1, 0, 0, 0)],
        "date date, supplierarticle string, nm_id bigint, warehouse_name string, warehouse_type string, "
        "count_orders bigint, count_cancel_orders bigint, count_sales bigint, count_return_sales bigint",
    )
    volume = spark.createDataFrame([(1, 3.0, 2.0)], "nm_id bigint, total_volume_by_item double, volume_add_liter double")
    rolling = spark.createDataFrame([(D(2024, 8, 2), 1, 0.5), (D(2024, 8, 3), 1, 1.0)],
                                    "date_on date, nm_id bigint, redemption_percentage double")
    tariffs = spark.createDataFrame(
        [(D(2024, 8, 2), f"{prefix} A", 10.0, 1.0), (D(2024, 8, 2), f"{prefix} B", 20.0, 2.0),
         (D(2024, 8, 2), "Hub", 30.0, 3.0), (D(2024, 8, 1), "Hub", 50.0, 5.0)],
        "upload_at date, warehouse_name string, box_delivery_base double, box_delivery_liter double",
    )
    rows = costs.logistics_by_warehouse(w, volume, rolling, tariffs).collect()
    got = sorted((r.date_on, r.warehouse_name, r.box_delivery_base, r.all_logistics) for r in rows)
    assert got == sorted([
        (D(2024, 8, 2), "Own", 10.0, (10 + 1 * 2 + 25) * 2),   # each prefix tariff gives a row
        (D(2024, 8, 2), "Own", 20.0, (20 + 2 * 2 + 25) * 2),
        (D(2024, 8, 2), "Hub", 30.0, (30 + 3 * 2 + 25) * 3),   # same-day tariff
        (D(2024, 8, 3), "Hub", 40.0, (40 + 4 * 2 + 0) * 1),    # mean over all days
        (D(2024, 8, 3), "Own", None, None),                    # no prefix tariff that day
    ], key=str)


_MART_SLICE_COLS = ", ".join(f"{c} {t}" for c, t in [
    ("nm_rep_date_on", "date"), ("nm_rep_orders_count", "bigint"), ("nm_rep_orders_sum_rub", "bigint"),
    ("nm_rep_open_card_count", "bigint"), ("nm_rep_add_to_cart_count", "bigint"), ("adv_fs_sum", "double"),
])


def test_kpi_vs_previous_compares_period_with_one_day(spark):
    s = spark.createDataFrame(
        [(D(2024, 7, 1), 1, 10, 5, 2, 1.0), (D(2024, 7, 2), 1, 20, 5, 2, 2.0), (D(2024, 7, 3), 2, 30, 5, 2, 3.0)],
        _MART_SLICE_COLS,
    )
    r = reports.kpi_vs_previous(s).first()
    assert (r.prev_date, r.revenue_prev, r.delta_revenue, r.delta_revenue_pct) == (D(2024, 7, 2), 20, 40.0, 200.0)
    assert (r.orders_prev, r.delta_orders, r.delta_orders_pct) == (1, 3.0, 300.0)
    empty = reports.kpi_vs_previous(s.limit(0)).first()
    assert (empty.prev_date, empty.revenue_prev, empty.delta_revenue_pct) == (None, 0, 0.0)


def test_period_totals_sum_prices_and_average_percentages(spark):
    econ = spark.createDataFrame(
        [(D(2024, 7, 1), 100.0, 10.0), (D(2024, 7, 2), 200.0, None)], "date_on date, avg_price double, spp_discount_pct double"
    )
    for m in reports.METRIC_NAMES:
        if m not in econ.columns:
            econ = econ.withColumn(m, F.lit(1.0))
    got = {r.metric: (r.rule, r.total) for r in reports.period_totals(econ).collect()}
    assert got["avg_price"] == ("sum", 300.0)
    assert got["spp_discount_pct"] == ("mean", 10.0)
    assert len(got) == 32


def test_stock_by_article_keeps_least_stock_first(spark):
    s = spark.createDataFrame(
        [("b", D(2024, 7, 2), 5, 1), ("a", D(2024, 7, 2), 5, 2), (None, D(2024, 7, 2), 0, 0), ("c", D(2024, 7, 1), 0, 0)],
        "sa_name string, nm_rep_date_on date, stk_quantity_full bigint, stk_summ bigint",
    )
    got = [tuple(r) for r in reports.stock_by_article(s, limit=1).collect()]
    assert got == [("a", 5, 2)]


def test_publish_refuses_duplicate_product_days(spark, scratch):
    store = TableStore(spark, scratch)
    from sellerlens.operators.mart import MART_COLUMNS

    def mart(rows):
        df = spark.createDataFrame(rows, "nm_rep_nm_id bigint, nm_rep_date_on date")
        for c in MART_COLUMNS:
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast("string"))
        return df.select(*MART_COLUMNS)

    refresh.publish_mart(store, mart([(1, D(2024, 7, 1))]))
    with pytest.raises(refresh.DuplicateProductDay):
        refresh.publish_mart(store, mart([(1, D(2024, 7, 2)), (1, D(2024, 7, 2))]))
    kept = refresh.read_published_mart(store).select("nm_rep_nm_id", "nm_rep_date_on").collect()
    assert [tuple(r) for r in kept] == [(1, D(2024, 7, 1))]


def test_filter_facets_default_brands(spark):
    mart = spark.createDataFrame(
        [(D(2024, 7, d), b, "S") for d, b in [(1, "A"), (5, "B"), (5, "C"), (3, "D"), (2, "E"), (4, "F"), (9, None)]],
        "nm_rep_date_on date, brand_name string, tc_subject_name string",
    )
    r = reports.filter_facets(mart).first()
    assert r.brands == ["A", "B", "C", "D", "E", "F"]
    assert r.default_brands == ["B", "C", "F", "D", "E"]
    assert (r.min_date, r.max_date, r.default_start) == (D(2024, 7, 1), D(2024, 7, 9), D(2024, 7, 1))
    assert reports.filter_facets(mart.limit(0)).count() == 0


def test_stock_turnover_by_product_uses_the_last_week_of_orders(spark):
    mart = spark.createDataFrame(
        [(1, D(2024, 7, 1), 7, 70, 14), (1, D(2024, 7, 5), 7, 70, None), (1, D(2024, 7, 9), 0, 10, 0),
         (2, D(2024, 7, 1), 0, 5, 1), (None, D(2024, 7, 1), 3, 1, 1)],
        "nm_rep_nm_id bigint, nm_rep_date_on date, nm_rep_orders_count bigint, stk_quantity_full bigint, "
        "stkf_quantity bigint",
    )
    got = {(r.nm_id, r.date_on): (r.avg_daily_orders, r.fbo_turnover_days, r.fbs_turnover_days)
           for r in reports.stock_turnover_by_product(mart).collect()}
    assert got[(1, D(2024, 7, 1))] == (1.0, 70.0, 14.0)
    assert got[(1, D(2024, 7, 5))] == (2.0, 35.0, None)     # 7-01 and 7-05 lie in the week ending 7-05
    assert got[(1, D(2024, 7, 9))] == (1.0, 10.0, 0.0)      # 7-01 has left the window
    assert got[(2, D(2024, 7, 1))] == (0.0, None, None)     # no orders: no turnover
    assert len(got) == 4
