"""The scheduled batch run: every loader, the mart, and carrying on past a failed loader."""

from __future__ import annotations

import os

from sellerlens.operators.loaders import LOADERS
from sellerlens.plans import refresh
from sellerlens.plans.tables import compute_table
from sellerlens.sources.store import TableStore


def test_full_refresh_loads_every_table_and_is_repeatable(spark, sf0001, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    first = {r.table_name: (r.status, r.row_count) for r in refresh.full_refresh(spark, sf0001, store).collect()}
    assert set(first) == {loader.table for loader in LOADERS.values()}
    for loader in LOADERS.values():
        assert first[loader.table] == ("ok", compute_table(spark, sf0001, loader.name).count())
    assert refresh.read_published_mart(store) is not None
    second = {r.table_name: (r.status, r.row_count) for r in refresh.full_refresh(spark, sf0001, store).collect()}
    assert second == first


def test_a_failed_loader_leaves_its_table_and_the_others_run(spark, sf0001, scratch):
    # A landing folder where the order feed is missing: its loader fails, the rest go on.
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for name in os.listdir(sf0001):
        if name != "order_feed.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(landing, name))
    store = TableStore(spark, os.path.join(scratch, "store"))
    result = {r.table_name: (r.status, r.row_count) for r in refresh.full_refresh(spark, landing, store).collect()}
    assert result["supplier_orders"] == ("failed", 0)
    assert all(status == "ok" for table, (status, _) in result.items() if table != "supplier_orders")
    # The mart is still published from what is stored, without order outcomes.
    mart = refresh.read_published_mart(store)
    assert mart is not None and mart.count() > 0
    assert mart.where("fs_count_orders_oper IS NOT NULL").count() == 0


def test_table_freshness_against_a_given_time(spark, scratch):
    import datetime as dt

    from sellerlens.plans.tables import Tables, empty_table

    store = TableStore(spark, os.path.join(scratch, "store"))
    orders = empty_table(spark, "supplier_orders")
    rows = spark.createDataFrame([(1, dt.datetime(2024, 9, 10, 12, 0)), (2, dt.datetime(2024, 9, 12, 1, 0))],
                                 "arrival_id bigint, date_on timestamp_ntz")
    store.add("supplier_orders", orders.unionByName(rows, allowMissingColumns=True).select(*orders.columns))
    tariffs = spark.createDataFrame([(1, dt.date(2024, 9, 8), "W")], "response_id bigint, upload_at date, warehouse_name string")
    store.add("tariffs_box", tariffs)
    got = {r.table_name: r for r in refresh.table_freshness(Tables(spark, store=store), dt.datetime(2024, 9, 11)).collect()}
    assert len(got) == 15
    o = got["supplier_orders"]
    assert (o.row_count, o.loaded, o.last_update, o.is_fresh) == (2, True, dt.datetime(2024, 9, 12, 1, 0), True)
    t = got["tariffs_box"]
    assert (t.row_count, t.last_update, t.is_fresh) == (1, dt.datetime(2024, 9, 8), False)
    cards = got["nmids_list"]
    assert (cards.row_count, cards.loaded, cards.date_column, cards.last_update, cards.is_fresh) == (0, False, None, None, False)
