"""Logistics per day on hand-built rows."""

from __future__ import annotations

import datetime as dt

from sellerlens.operators import costs

DAY, NEXT = dt.date(2024, 8, 1), dt.date(2024, 8, 2)


def test_logistics_of_a_day_over_its_warehouses(spark):
    groups = spark.createDataFrame(
        [
            (DAY, "boot", 1, 10.1, 3, 1, 5), (DAY, "boot", 1, 0.2, 1, 0, 2), (DAY, "boot", 1, None, 0, 0, 1),
            (NEXT, "boot", 1, 4.0, 1, 1, 1), (DAY, "hat", 2, None, 0, 0, 1), (DAY, None, None, 7.0, 1, 0, 1),
        ],
        "date_on date, sa_article string, nm_id long, all_logistics double, count_sales long, count_return_sales long, count_orders long",
    )
    rates = spark.createDataFrame([(1, 0.75), (None, 0.5)], "nm_id long, redemption_percentage double")
    found = {tuple(row) for row in costs.logistics_daily(groups, rates).collect()}
    assert found == {
        (DAY, "boot", 1, 10.3, 4, 1, 8, 0.75), (NEXT, "boot", 1, 4.0, 1, 1, 1, 0.75),
        (DAY, "hat", 2, None, 0, 0, 1, None), (DAY, None, None, 7.0, 1, 0, 1, None),
    }
