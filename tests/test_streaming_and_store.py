"""Streaming merges and the table store: batch boundaries, replays, restarts, atomic publishing."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from sellerlens.operators.loaders import LOADERS
from sellerlens.plans import jobs, tables
from sellerlens.plans.tables import compute_table
from sellerlens.sources.feeds import read_feed_table
from sellerlens.sources.store import TableStore, n_batches


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _land_in_parts(spark, sf_dir, feed, folder, parts):
    """Write the feed as several landing files, oldest arrivals first."""
    df = read_feed_table(spark, sf_dir, feed)
    bounds = df.approxQuantile("arrival_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col("arrival_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("arrival_id") <= edges[i + 1])
        part.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"part{i:02d}"))
    return [os.path.join(folder, f"part{i:02d}") for i in range(parts)]


def test_replayed_landing_changes_nothing(spark, sf001, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    first = jobs.load_orders(spark, sf001, store=store)
    again = jobs.load_orders(spark, sf001, store=store)
    assert _sorted_rows(first) == _sorted_rows(again)


def test_upsert_equals_whole_load_and_never_shrinks(spark, sf001, scratch):
    import datetime as dt

    whole = _sorted_rows(compute_table(spark, sf001, "load_orders"))
    for cutoff in (dt.datetime(2024, 7, 1), dt.datetime(2024, 8, 1), dt.datetime(2024, 9, 1)):
        store = TableStore(spark, os.path.join(scratch, f"store-{cutoff:%m}"))
        merged = jobs.upsert(spark, sf001, cutoff=cutoff, store=store)
        assert _sorted_rows(merged) == whole


def test_store_readers_see_only_published_versions(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.published("t") is None and store.current_version("t") is None
    store.publish("t", spark.createDataFrame([(1,)], "x int"))
    first = store.current_version("t")

    def refuse(_df):
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        store.publish("t", spark.createDataFrame([(2,)], "x int"), check=refuse)
    assert [r.x for r in store.published("t").collect()] == [1]
    store.publish("t", spark.createDataFrame([(3,)], "x int"))
    assert [r.x for r in store.published("t").collect()] == [3]
    assert [r.x for r in store.published("t", first).collect()] == [1]


def test_writers_at_the_same_time_lose_no_rows(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.read("t") is None
    frames = [spark.createDataFrame([(i,)], "x int") for i in range(12)]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda df: store.add("t", df), frames))
    assert sorted(r.x for r in store.read("t").collect()) == list(range(12))
    assert n_batches(store.read("t")) == 12


def test_incremental_refresh_publishes_the_batch_mart(spark, sf0001):
    streamed = jobs.incremental_refresh(spark, sf0001)
    batch = jobs.product_day_mart(spark, sf0001)
    assert streamed.columns == batch.columns
    assert _sorted_rows(streamed) == _sorted_rows(batch)


def test_a_merge_writes_its_batch_and_batches_are_merged_on_reading(spark, sf0001, scratch):
    store, loader = TableStore(spark, scratch), LOADERS["load_orders"]
    feed = read_feed_table(spark, sf0001, "order_feed")
    expected = _sorted_rows(tables.merge_batch(loader, feed))
    batches = [feed.where(f"pmod(arrival_id, 5) = {i}") for i in (3, 0, 4, 1, 2)]
    for n, batch in enumerate([*batches, batches[0]], 1):
        before = 0 if n == 1 else store.read(loader.table).count()
        tables.upsert(store, loader, batch)
        stored = store.read(loader.table)
        assert n_batches(stored) == n
        assert stored.count() - before == tables.merge_batch(loader, batch).count() < len(expected)
    assert _sorted_rows(tables.read_table(store, loader)) == expected


def test_refused_rows_are_kept_once(spark, sf0001, scratch):
    store, loader = TableStore(spark, scratch), LOADERS["load_ad_costs"]
    feed = read_feed_table(spark, sf0001, "ad_cost_feed")
    feed = feed.withColumn("upd_time", F.when(F.col("arrival_id") % 3 == 0, "soon").otherwise(F.col("upd_time")))
    assert tables.read_quarantine(store, loader) is None
    for _ in range(2):
        tables.write_quarantine(store, loader, feed)
    found = tables.read_quarantine(store, loader)
    assert found.count() == loader.rejects(feed).distinct().count() > 0
