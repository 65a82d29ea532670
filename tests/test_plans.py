"""Physical plans: filters reach the scans, unused columns are pruned, no Python per row, no cartesian products."""

from __future__ import annotations

import datetime as dt

from sellerlens.functions.latest import keep_latest
from sellerlens.operators import reports
from sellerlens.plans import jobs
from sellerlens.plans.tables import Tables
from sellerlens.plans.views import Views


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_filters_reach_the_published_mart(spark, sf0001):
    mart = jobs.published_mart(spark, sf0001)
    sliced = reports.mart_slice(mart, date_from=dt.date(2024, 8, 1), date_to=dt.date(2024, 8, 31), brands=["X"])
    plan = _plan(sliced)
    assert "(month#" in plan and ">= 2024-08)" in plan      # whole month folders are pruned
    pushed = plan[plan.index("PushedFilters: ["):]
    assert "IsNotNull(brand_name)" in pushed
    assert "GreaterThanOrEqual(nm_rep_date_on,2024-08-01)" in pushed


def test_views_read_only_the_columns_they_use(spark, sf0001):
    plan = _plan(Views(Tables(spark, sf0001)).order_outcomes)
    scans = [line for line in plan.splitlines() if "order_feed.parquet" in line]
    assert scans
    for line in scans:
        assert "region_name" not in line and "barcode" not in line


def test_mart_plan_has_no_row_python_and_no_cartesian_product(spark, sf0001):
    plan = _plan(Views(Tables(spark, sf0001)).product_day_mart)
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    # Archives are the only Python step, batched through Arrow.
    assert plan.count("MapInPandas") >= 1


def test_latest_row_is_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(Tables(spark, sf0001)["supplier_orders"])
    # Each task keeps its own top row per key before rows are exchanged,
    # so many copies of one hot key do not reach a single reducer.
    before_exchange = plan.split("Exchange")[-1]
    assert "WindowGroupLimit" in before_exchange


def test_copies_with_a_kept_value_are_limited_before_the_shuffle(spark):
    copies = spark.range(100).selectExpr("1 k", "id arrival_id", "if(id < 50, id, null) p")
    latest = keep_latest(copies, ["k"], ["arrival_id"], keep_latest_non_null=["p"])
    assert "WindowGroupLimit" in _plan(latest).split("Exchange")[-1]
    assert list(map(tuple, latest.collect())) == [(1, 99, 49)]
