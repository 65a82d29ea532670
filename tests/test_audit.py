"""Checks on the data behind the reports, on hand-built rows and as laws over the landed tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellerlens.operators import audit, reports
from sellerlens.plans import jobs
from sellerlens.sources import landed
from sellerlens.sources.store import TableStore
from tests.test_reports import MONDAY, SATURDAY, SUNDAY, small_mart


def mart_of(spark, *rows):
    return small_mart(spark, [{"nm_rep_nm_id": nm_id, "nm_rep_date_on": day, **rest} for nm_id, day, rest in rows])


def test_coverage_counts_what_has_no_funnel_row(spark):
    mart = mart_of(spark, (1, SUNDAY, {}), (2, SUNDAY, {}))
    empty = {
        view: spark.createDataFrame([], f"nm_id long, {day} date, {value} double") for _, view, day, value in audit.COVERED_MEASURES
    }
    storage = [(1, SUNDAY, 2.0), (1, SUNDAY, 3.0), (3, SUNDAY, 4.0), (3, SUNDAY, None), (None, SUNDAY, 0.5), (1, None, 7.0)]
    stock = [(1, SUNDAY, 5.0), (2, MONDAY, None)]
    views = empty | {
        "storage_daily": spark.createDataFrame(storage, "nm_id long, date_on date, summ double"),
        "stocks_daily": spark.createDataFrame(stock, "nm_id long, date_receiving date, quantity_full double"),
    }
    found = {(row.date_on, row.measure): tuple(row)[2:] for row in audit.mart_coverage(mart, views).collect()}
    assert found == {
        (SUNDAY, "storage"): (9.5, 4.5, 2), (None, "storage"): (7.0, 7.0, 1),
        (SUNDAY, "fbo_stock"): (5.0, 0.0, 0), (MONDAY, "fbo_stock"): (0.0, 0.0, 1),
    }


def test_restatements_line_up_products_of_both_marts(spark):
    earlier = mart_of(spark, (1, SATURDAY, {"ar_total": 5.0}), (2, SATURDAY, {"ar_total": 1.0}), (3, SATURDAY, {}))
    current = mart_of(spark, (1, SATURDAY, {"ar_total": 5.0}), (3, SATURDAY, {"ar_total": 2.5}), (1, SUNDAY, {"ar_total": 9.0}))
    rows = audit.mart_restatements(earlier, current).collect()
    assert {row.date_on for row in rows} == {SATURDAY} and len(rows) == len(audit.RESTATED_MEASURES)
    assert {row.measure: (row.before, row.after, row.products_changed) for row in rows}["ar_total"] == (6.0, 7.5, 2)
    assert all((row.before, row.after, row.products_changed) == (0, 0, 0) for row in rows if row.measure != "ar_total")


def test_nothing_is_restated_after_the_last_load(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    late = jobs.mart_restatements(spark, sf0001, previous_at=dt.datetime(2030, 1, 1), store=store)
    assert late.count() > 0 and late.where("products_changed > 0 OR before != after").count() == 0


def test_profit_of_products_adds_up_to_that_of_days(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    products = jobs.product_profitability(spark, sf0001, store=store)
    days = jobs.daily_expected_sales(spark, sf0001, store=store)
    same = {
        "orders": "nm_rep_orders_count", "revenue": "nm_rep_orders_sum_rub", "logistics": "sl_all_logistics",
        "storage": "psl_summ_data", "acceptance": "ar_total", "ad_spend": "adv_fs_sum", "commission": "commission_amount",
        "expected_units": "redemption_weighted_orders", "expected_revenue": "redemption_weighted_revenue",
    }
    assert products.count() == products.select("nm_id").distinct().count()
    by_product = products.agg(*[F.sum(c) for c in same]).first()
    assert list(by_product) == pytest.approx(list(days.agg(*[F.sum(c) for c in same.values()]).first()), rel=1e-9)
    assert by_product[1] > 0


def test_profit_of_a_product(spark):
    row = {"sl_redemption_percentage": 0.5, "nm_rep_orders_count": 4, "nm_rep_orders_sum_rub": 400, "tc_paid_storage_kgvp": 10.0,
           "sl_all_logistics": 30.0, "psl_summ": 5.0, "ar_total": 1.0, "adv_fs_sum": 44.0, "sa_name": "Boot"}
    mart = mart_of(spark, (1, SATURDAY, row), (1, SUNDAY, {"sa_name": "Boot", "adv_fs_sum": 6.0}), (None, SUNDAY, {"ar_total": 3.0}))
    found = {r.nm_id: r for r in reports.product_profitability(reports.mart_slice(mart)).collect()}
    assert tuple(found[1])[1:] == ("Boot", None, 4, 400, 2.0, 200.0, 30.0, 5.0, 1.0, 20.0, 50.0, 144.0, 94.0, 47.0)
    assert (found[None].margin2, found[None].margin2_pct) == (-3.0, -300.0)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_every_refused_record_has_one_row_and_a_reason(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.rejected_records(spark, data_dir).collect()
    keys = [(row.source, row.record_id, row.line_no) for row in rows]
    assert rows and len(keys) == len(set(keys)) and all(row.reason for row in rows)
    bills = {record for source, record, _ in keys if source == "ad_cost_feed"}
    feed = spark.read.parquet(f"{data_dir}/ad_cost_feed.parquet")
    unreadable = feed.where("upd_time IS NULL OR NOT upd_time RLIKE '^ *[0-9]{4}-[0-9]{2}-[0-9]{2}'")
    assert {row.arrival_id for row in unreadable.select("arrival_id").collect()} <= bills
    assert any(line is None for source, _, line in keys if source == "funnel_archive")


def test_landed_responses_are_parsed_on_all_cores(spark, scratch):
    body = '{"stocks": [{"sku": "1", "amount": 2}]}'
    rows = [(i, dt.datetime(2024, 9, 1), "fbs_stocks", "{}", body) for i in range(400)]
    schema = "response_id long, loaded_at timestamp_ntz, feed string, request string, body string"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/responses")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        # Many partitions, and all rows in the one that has the file's only row group.
        responses = spark.read.parquet(f"{scratch}/responses")
        assert responses.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        for parsed in (landed.read_feed_variant(responses, "fbs_stocks"), landed.read_feed(responses.union(responses))):
            per_task = [row["count"] for row in parsed.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(per_task) == 400 and max(per_task) < 200
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
