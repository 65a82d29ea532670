"""Live item states, forecasts, stored quantiles, rollups and card versions, on small tables with known results."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd

from sellerlens.operators import catalog, demand, items, quantiles, reports, stocks
from sellerlens.plans import jobs
from sellerlens.plans.tables import Tables
from sellerlens.sources.feeds import read_feed_table
from sellerlens.sources.store import TableStore
from sellerlens.streaming.items import live_item_status
from tests.test_reports import MONDAY, SATURDAY, SUNDAY, small_mart


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_item_states_survive_restarts_late_rows_and_replays(spark, sf0001, scratch):
    sources = {feed: os.path.join(scratch, feed) for feed in ("order_feed", "sale_feed")}

    def land(part):
        """A third of the landings, the latest first; one row lands again and again."""
        for feed, folder in sources.items():
            df = read_feed_table(spark, sf0001, feed)
            df.where(f"arrival_id % 3 = {part} OR arrival_id = 7").coalesce(1).write.mode("append").parquet(folder)

    for part in (2, 0, 1):
        land(part)
        found = live_item_status(spark, sources, f"{scratch}/state", max_files_per_trigger=1)
    assert rows(found) == rows(jobs.live_item_status(spark, sf0001))
    assert rows(live_item_status(spark, sources, f"{scratch}/state")) == rows(found)


def test_items_become_overdue_without_a_row_of_their_own(spark):
    def at(day):
        return dt.datetime(2024, 7, 1) + dt.timedelta(days=day)

    orders = "srid string, arrival_id long, loaded_at timestamp_ntz, nm_id long, date timestamp_ntz, is_cancel boolean"
    sales = "srid string, arrival_id long, loaded_at timestamp_ntz, nm_id long, date timestamp_ntz, sale_id string"
    first = items.item_facts(spark.createDataFrame([("a", 1, at(1), 5, at(0), False), ("b", 2, at(1), 5, at(0), True)], orders))
    later = items.item_facts(spark.createDataFrame([("c", 9, at(40), 6, at(39), "S1"), (None, 10, at(41), 6, at(39), "S2")], sales))
    cancelled = items.item_facts(spark.createDataFrame([("b", 1, at(1), 5, at(0), False)], orders))

    def states(*facts):
        df = facts[0]
        for more in facts[1:]:
            df = df.unionByName(more)
        return {row.srid: row.status for row in items.item_status(df).collect()}

    assert states(first) == {"a": "open", "b": "cancelled"}
    assert states(cancelled, later, first) == {"a": "overdue", "b": "cancelled", "c": "bought"}


def test_forecast_beats_last_week_on_held_back_days(spark, sf001):
    found = jobs.demand_forecast(spark, sf001).toPandas()
    assert not found.duplicated(["nm_id", "day"]).any() and (found["forecast"] >= 0).all()
    assert found.groupby("nm_id").size().eq(28).all()
    outcomes = jobs.order_outcomes(spark, sf001).where("nm_id IS NOT NULL").toPandas()
    units = outcomes.set_index(["nm_id", "date_on"])["count_orders"].to_dict()
    held, start = found[found["held_back"]], dt.date(2024, 8, 28)
    assert held["units"].tolist() == [units.get((n, d), 0) for n, d in zip(held["nm_id"], held["day"], strict=True)]
    naive = [units.get((n, start - dt.timedelta(days=7 - (d - start).days % 7)), 0) for n, d in zip(held["nm_id"], held["day"], strict=True)]
    assert ((held["forecast"] - held["units"]) ** 2).sum() < ((np.array(naive) - held["units"]) ** 2).sum()


def test_forecast_follows_level_and_weekday(spark):
    as_of = dt.date(2024, 9, 9)  # a Monday
    days = [as_of - dt.timedelta(days=n) for n in range(1, 71)]
    known = [(1, day, 14 if day.weekday() == 5 else 2) for day in days] + [(2, as_of - dt.timedelta(days=3), 4), (None, days[0], 9)]
    outcomes = spark.createDataFrame(known, "nm_id long, date_on date, count_orders long")
    found = {(row.nm_id, row.day): row for row in demand.demand_forecast(outcomes, as_of, pattern_weight=1e-9).collect()}
    assert {n for n, _ in found} == {1, 2}
    for n in range(-14, 14):
        row = found[1, as_of + dt.timedelta(days=n)]
        assert round(row.forecast, 6) == (14 if row.day.weekday() == 5 else 2)
        assert row.held_back == (n < 0) and row.units == (round(row.forecast) if n < 0 else None)
    # The second product was first ordered three days ago: nothing was known of it two weeks back.
    new = [found[2, as_of + dt.timedelta(days=n)] for n in range(-14, 7)]
    assert all(row.forecast == 0 for row in new[:14]) and sum(row.forecast for row in new[14:]) > 0


def test_quantiles_of_any_period_from_stored_days(spark, sf001, scratch):
    store = TableStore(spark, scratch)
    jobs.period_quantiles(spark, sf001, store=store)
    t = Tables(spark, sf001)
    sold = t["supplier_sales"].where("sale_id LIKE 'S%'").groupBy("srid").agg({"date_on": "min"}).toDF("srid", "sold_at")
    columns = ("srid", "date_on", "subject", "price_with_disc")
    plain = demand.latest_orders(t["supplier_orders"], columns).where("srid IS NOT NULL").join(sold, "srid", "left").toPandas()
    plain["delivery_days"] = (plain["sold_at"] - plain["date_on"]) / pd.Timedelta(days=1)
    for date_from, date_to in ((None, None), (dt.date(2024, 7, 1), dt.date(2024, 7, 9)), (dt.date(2030, 1, 1), None)):
        # The folder with the feeds is not needed any more.
        found = jobs.period_quantiles(spark, "nowhere", date_from, date_to, (1, 50, 100), store).collect()
        day = plain["date_on"].dt.date
        part = plain[(day >= (date_from or day.min())) & (day <= (date_to or day.max()))]
        groups = {
            (None if pd.isna(subject) else subject, measure): values.dropna().to_numpy()
            for measure, c in (("price", "price_with_disc"), ("delivery_days", "delivery_days"))
            for subject, values in part.groupby("subject", dropna=False)[c]
        }
        assert len(found) == 3 * sum(len(values) > 0 for values in groups.values())
        for row in found:
            values, p = groups[row.subject, row.measure], row.percentile / 100
            assert row["items"] == len(values)
            assert (values < row.value - 1e-9).sum() <= (p + 0.01) * len(values) + 1
            assert (values <= row.value + 1e-9).sum() >= (p - 0.01) * len(values) - 1


def test_sketches_of_many_values_stay_within_one_per_cent(spark):
    values = spark.range(200_000).selectExpr("id % 40 AS day", "'x' AS subject", "'price' AS measure", "pow(hash(id) % 1000, 2) AS value")
    summaries = values.groupBy("day", "subject", "measure").agg(
        quantiles.F.count("*").alias("items"), quantiles.F.kll_sketch_agg_double("value", quantiles.SKETCH_SIZE).alias("sketch")
    )
    exact = np.sort(values.select("value").toPandas()["value"].to_numpy())
    for row in quantiles.period_quantiles(summaries, percentiles=(1, 25, 50, 99)).collect():
        p = row.percentile / 100
        assert np.searchsorted(exact, row.value) <= (p + 0.01) * len(exact) + 1
        assert np.searchsorted(exact, row.value, "right") >= (p - 0.01) * len(exact) - 1


def test_rollup_levels_add_up(spark):
    def row(nm_id, day, brand, subject, orders, cost):
        return {"nm_rep_nm_id": nm_id, "nm_rep_date_on": day, "brand_name": brand, "tc_subject_name": subject,
                "nm_rep_orders_count": orders, "nm_rep_orders_sum_rub": orders and 10 * orders, "sl_all_logistics": cost}

    mart = small_mart(spark, [
        row(1, SATURDAY, "A", "shoes", 2, 0.1), row(1, SUNDAY, "A", "shoes", 3, 0.2), row(1, MONDAY, "A", "shoes", 4, None),
        row(2, SUNDAY, None, "shoes", 5, 0.3), row(3, SUNDAY, "A", None, None, 0.4), row(None, SUNDAY, "B", None, 1, 0.5),
    ])
    found = reports.sales_rollup(reports.mart_slice(mart)).toPandas()
    levels = {"total", "brand", "subject", "week", "brand+subject", "brand+week", "subject+week", "brand+subject+week"}
    assert set(found["level"]) == levels
    for level, part in found.groupby("level"):
        assert (part["orders"].sum(), part["revenue"].sum(), round(part["logistics"].sum(), 9)) == (15, 150, 1.5), level
    by_brand = {row.brand: (row.products, row.orders) for row in found[found["level"] == "brand"].itertuples()}
    assert by_brand == {"A": (2, 9), "B": (0, 1), None: (1, 5)}
    weeks = {row.week_start: row.orders for row in found[found["level"] == "week"].itertuples()}
    assert weeks == {dt.date(2024, 7, 29): 11, MONDAY: 4}
    assert reports.sales_rollup(reports.mart_slice(mart, brands=["none"])).count() == 0


def test_card_versions_by_hand(spark):
    size = "struct<length:int,width:int,height:int>"
    schema = f"nm_id long, loaded_at timestamp_ntz, arrival_id long, title string, brand string, subject_name string, vendor_code string, dimensions {size}"

    def card(nm_id, day, arrival, title, box=(1, 2, 3)):
        return nm_id, dt.datetime(2024, 6, day, 9), arrival, title, "b", "s", None, box

    feed = spark.createDataFrame([
        card(1, 1, 1, "old"), card(1, 3, 2, "old"), card(1, 5, 3, "new"), card(1, 5, 4, "newer"), card(1, 5, 4, "newer"),
        card(1, 7, 5, "old"), card(1, 9, 6, "old", None), card(1, 11, 7, "old", (None, None, None)), card(None, 2, 8, "x"), card(None, 4, 9, "y"),
    ], schema)
    found = sorted(((row.nm_id or 0, row.valid_from.day, row.valid_to and row.valid_to.day, row.title) for row in catalog.card_history(feed).collect()))
    assert found == [(0, 2, 4, "x"), (0, 4, None, "y"), (1, 1, 5, "old"), (1, 5, 7, "newer"), (1, 7, 9, "old"), (1, 9, None, "old")]


def test_product_classes_against_pandas(spark):
    random = np.random.default_rng(5)
    days = [dt.date(2024, 7, 3) + dt.timedelta(days=n) for n in range(33)]  # a Wednesday; three whole weeks and a rest at both ends
    known = [(n, day, int(random.poisson(9 * n % 40)), int(random.integers(1, 4000) * (n % 5))) for n in range(1, 30) for day in days if random.random() < 0.9]
    known += [(31, day, 5, 700) for day in days] + [(32, day, 5, 700) for day in days] + [(33, days[0], 4, None), (None, days[3], 9, 10**6)]
    mart = small_mart(spark, [
        {"nm_rep_nm_id": n, "nm_rep_date_on": day, "nm_rep_orders_count": orders, "nm_rep_orders_sum_rub": revenue} for n, day, orders, revenue in known
    ])
    found = {row.nm_id: tuple(row)[1:] for row in reports.product_classes(reports.mart_slice(mart)).collect()}

    table = pd.DataFrame(known, columns=["nm_id", "day", "orders", "revenue"]).dropna(subset="nm_id").fillna(0)
    mondays = [dt.date(2024, 7, 8) + dt.timedelta(days=7 * n) for n in range(4)]
    assert mondays[-1] + dt.timedelta(days=6) <= days[-1] < mondays[-1] + dt.timedelta(days=13)
    ranked = table.groupby("nm_id")["revenue"].sum().reset_index().sort_values(["revenue", "nm_id"], ascending=[False, True])
    ranked["share_before"] = (ranked["revenue"].cumsum() - ranked["revenue"]) / ranked["revenue"].sum()
    assert set(found) == set(ranked["nm_id"])
    for row in ranked.itertuples():
        own = table[table["nm_id"] == row.nm_id]
        weekly = [own[(own["day"] >= m) & (own["day"] < m + dt.timedelta(days=7))]["orders"].sum() for m in mondays]
        revenue, revenue_class, variation, order_class = found[row.nm_id]
        assert (revenue, revenue_class) == (row.revenue, "A" if row.share_before < 0.8 else "B" if row.share_before < 0.95 else "C")
        expected = np.std(weekly) / np.mean(weekly) if sum(weekly) else None
        assert variation is None if expected is None else abs(variation - expected) < 1e-12
        assert order_class == ("Z" if expected is None or expected > 0.25 else "X" if expected <= 0.1 else "Y")
    assert {row[1] for row in found.values()} == set("ABC") and {row[3] for row in found.values()} == set("XYZ")


def test_product_classes_without_revenue_or_whole_weeks(spark):
    mart = small_mart(spark, [{"nm_rep_nm_id": n, "nm_rep_date_on": SUNDAY, "nm_rep_orders_count": n} for n in (1, 2)])
    assert rows(reports.product_classes(reports.mart_slice(mart))) == [(1, 0, "C", None, "Z"), (2, 0, "C", None, "Z")]
    assert reports.product_classes(reports.mart_slice(mart, brands=["none"])).count() == 0


def test_unexplained_stock_adds_up_over_snapshots(spark):
    first = dt.date(2024, 8, 1)

    def day(n):
        return first + dt.timedelta(days=n)

    held = spark.createDataFrame([(1, day(0), 10), (1, day(1), 8), (1, day(4), None), (2, day(4), 5), (None, day(0), 3), (1, None, 3)],
                                 "nm_id long, date_receiving date, quantity_full long")
    received = spark.createDataFrame([(1, day(0), 4), (1, day(2), 1), (1, day(4), 50), (1, day(-1), 50), (1, None, 9)],
                                     "nm_id long, shk_create_date_on date, count int")
    at = "Склад маркетплейса"
    sold = spark.createDataFrame([
        (1, dt.datetime(2024, 8, 1, 23, 59), "S1", at), (1, dt.datetime(2024, 8, 2), "R1", at), (1, dt.datetime(2024, 8, 4), "S2", at),
        (1, dt.datetime(2024, 8, 4), "S3", "seller"), (1, dt.datetime(2024, 8, 4), None, at), (3, dt.datetime(2024, 8, 4), "S4", at),
    ], "nm_id long, date_on timestamp_ntz, sale_id string, warehouse_type string")
    assert rows(stocks.stock_balance(held, received, sold)) == [
        (1, day(1), day(0), 10, 8, 4, 1, 0, -5), (1, day(4), day(1), 8, 0, 1, 1, 1, -9),
    ]
