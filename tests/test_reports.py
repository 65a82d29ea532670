"""The mart's joined columns and the reports on hand-built rows with known results."""

from __future__ import annotations

import datetime as dt

import pytest

from sellerlens.operators import mart as mart_operators
from sellerlens.operators import reports

SATURDAY, SUNDAY, MONDAY = dt.date(2024, 8, 3), dt.date(2024, 8, 4), dt.date(2024, 8, 5)


def small_mart(spark, rows):
    def kind(name):
        if name == "nm_rep_nm_id" or name.startswith(("nm_rep_o", "nm_rep_a", "stk_", "stkf_", "fs_count")) and "date" not in name:
            return "bigint"
        return "date" if "date" in name else "string" if "name" in name else "double"

    names = mart_operators.MART_COLUMNS
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], ", ".join(f"{n} {kind(n)}" for n in names))


@pytest.fixture(scope="module")
def mart(spark):
    def row(nm_id, day, brand, subject, opens, carts, orders, revenue, spend, stock):
        return {
            "nm_rep_nm_id": nm_id, "nm_rep_date_on": day, "brand_name": brand, "tc_subject_name": subject, "sa_name": f"title {nm_id}",
            "nm_rep_open_card_count": opens, "nm_rep_add_to_cart_count": carts, "nm_rep_orders_count": orders,
            "nm_rep_orders_sum_rub": revenue, "adv_fs_sum": spend, "stk_quantity_full": stock, "stk_summ": stock * 10,
            "stk_in_way_to_client": 1, "stk_in_way_from_client": 2,
        }

    return small_mart(spark, [
        row(1, SATURDAY, "A", "shoes", 10, 4, 2, 200, 1.5, 5),
        row(2, SATURDAY, "B", "hats", 30, 6, 0, 0, 0.5, 7),
        row(1, SUNDAY, "A", "shoes", 40, 10, 6, 900, 2.25, 3),
        row(2, SUNDAY, None, None, 20, 0, 2, 100, None, 4),
    ])


def test_filters_of_the_slice(mart):
    def chosen(**filters):
        found = reports.mart_slice(mart, **filters).select("nm_rep_nm_id", "nm_rep_date_on").collect()
        return sorted((row[0], row[1]) for row in found)

    assert len(chosen()) == 4
    assert chosen(date_from=SUNDAY) == [(1, SUNDAY), (2, SUNDAY)]
    assert chosen(date_to=SATURDAY, brands=["A"]) == [(1, SATURDAY)]
    assert chosen(subjects=["hats"]) == [(2, SATURDAY)]
    assert chosen(brands=["A", "B"], subjects=["hats"]) == [(2, SATURDAY)]


def test_headline_figures(mart):
    row = reports.kpi_summary(reports.mart_slice(mart)).first()
    assert (row.open_cards, row.add_to_cart, row.orders, row.revenue, row.adv_spend) == (100, 20, 10, 1200, 4.25)
    assert (row.avg_price, row.cart_conversion_pct, row.order_conversion_pct) == (120, 20, 10)
    empty = reports.kpi_summary(reports.mart_slice(mart, brands=["none"])).first()
    assert (empty.orders, empty.avg_price, empty.order_conversion_pct) == (0, 0, 0)


def test_daily_trend(mart):
    found = {row.date: (row.orders, row.revenue, row.opens, row.carts, row.adv_spend) for row in reports.daily_trend(reports.mart_slice(mart)).collect()}
    assert found == {SATURDAY: (2, 200, 40, 10, 2.0), SUNDAY: (8, 1000, 60, 10, 2.25)}


def test_stock_of_the_last_day(mart):
    found = {row.metric: row.value for row in reports.stock_summary(reports.mart_slice(mart)).collect()}
    assert found == {"quantity_full": 7, "in_way_to_client": 2, "in_way_from_client": 4, "in_way_total": 6, "stock_value": 70}


def test_matrix_has_a_column_per_day_newest_first(mart):
    economics = reports.daily_unit_economics(reports.daily_expected_sales(reports.mart_slice(mart)))
    matrix = reports.metric_matrix(economics)
    assert matrix.columns == ["position", "metric", "rule", "04.08.2024", "03.08.2024", "total"]
    cells = {(row.metric, label): row[label] for row in matrix.collect() for label in ("04.08.2024", "03.08.2024")}
    for row in reports.metric_long(economics).collect():
        assert cells[row.metric, row.label] == row.value


def test_every_view_reaches_its_columns_of_the_mart(spark):
    def frame(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    counts = "count_cancel_orders count_return_sales count_item_in_way count_sales count_orders".split()
    sums = "sum_cancel_orders sum_return_sales sum_item_in_way sum_sales sum_orders_after_spp sum_sales_after_spp sum_orders".split()
    outcomes = "nm_id long, date_on date, " + ", ".join([f"{c} long" for c in counts] + [f"{c} double" for c in sums])
    found = mart_operators.product_day_mart(
        frame("nm_id long, dt_on date, open_card_count long, add_to_cart_count long, orders_count long, orders_sum_rub long",
              (1, SUNDAY, 5, 4, 3, 200), (1, MONDAY, 1, 1, 1, 10), (9, SUNDAY, 0, 0, 0, 0)),
        frame("nm_id long, date_at date, stat_cost_real double", (1, SUNDAY, 1.5)),
        frame("nm_id long, date_receiving date, summ double, in_way_to_client long, in_way_from_client long, quantity_full long",
              (1, SUNDAY, 70.0, 1, 2, 7), (1, MONDAY, 60.0, 1, 2, 6)),
        frame("nm_id long, date_on date, quantity long", (1, SUNDAY, 11), (1, MONDAY, 12)),
        frame("nm_id long, date_on date, all_logistics double", (1, SUNDAY, 0.1), (1, SUNDAY, 0.2)),
        frame("nm_id long, date_on date, redemption_percentage double", (1, SUNDAY, 0.5)),
        frame("nm_id long, date_on date, summ double", (1, SUNDAY, 3.0), (1, SUNDAY, 4.5)),
        frame("nm_id long, shk_create_date_on date, count long, total double", (1, SUNDAY, 2, 8.0)),
        frame("subject_name string, upload_at date, subject_id long, parent_id long, paid_storage_kgvp double",
              ("shoes", SUNDAY, 6, 1, 20.0), ("shoes", SUNDAY, 5, 9, 15.0), ("hats", SUNDAY, 1, 1, 99.0)),
        frame(outcomes, (1, SUNDAY, *range(1, 6), *map(float, range(6, 13)))),
        frame("nm_id long, title string, brand string, subject_name string", (1, "Boot", "acme", "shoes")),
        dt.date(2024, 9, 1),
    ).collect()
    rows = {(row.nm_rep_nm_id, row.nm_rep_date_on): row for row in found}
    assert len(found) == 3
    full, next_day, bare = rows[1, SUNDAY], rows[1, MONDAY], rows[9, SUNDAY]
    assert (full.adv_fs_sum, full.sl_all_logistics, full.psl_summ, full.sl_redemption_percentage) == (1.5, 0.3, 7.5, 0.5)
    assert (full.ar_count, full.ar_total, full.stkf_quantity, full.stk_quantity_full) == (2, 8.0, 11, 7)
    assert (full.tc_paid_storage_kgvp, full.tc_subject_name, full.sa_name, full.brand_name) == (15.0, "shoes", "Boot", "ACME")
    assert (full.fs_count_cancel_orders, full.fs_count_orders_oper, full.fs_sum_orders_oper) == (1, 5, 12.0)
    assert (full.stk_quantity_full_at_end_week, full.stkf_quantity_at_end_week, full.stk_quantity_full_at_end_month) == (7, 11, 0)
    assert (next_day.stk_quantity_full_at_end_week, next_day.tc_subject_name, next_day.sa_name) == (0, None, "Boot")
    assert bare.sa_name is None and bare.tc_paid_storage_kgvp is None and bare.stk_quantity_full is None
