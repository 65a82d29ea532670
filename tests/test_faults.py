"""Feeds in many files, damaged input and failing loads: what is lost stays local and is recorded.

All landed objects here are made up for the tests, the damaged ones on purpose.
"""

from __future__ import annotations

import copy
import datetime as dt
import glob
import io
import json
import os
import zipfile

import pytest

from sellerlens.operators import loaders, reports
from sellerlens.plans import jobs, refresh, tables
from sellerlens.plans.tables import Tables
from sellerlens.sources import archives, landed
from sellerlens.sources.schemas import FEED_NAMES, FEED_SCHEMAS
from sellerlens.sources.store import TableStore


@pytest.fixture(scope="module")
def in_parts(spark, sf0001, tmp_path_factory):
    """The landed feeds, each as a folder of part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for feed in FEED_NAMES:
        spark.read.parquet(f"{sf0001}/{feed}.parquet").repartition(3).write.parquet(f"{folder}/{feed}.parquet")
    return folder


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("stream, batch", [(jobs.stream_order_merge, jobs.load_orders), (jobs.stream_ad_stats_merge, jobs.load_ad_stats)])
def test_streams_read_folders_of_part_files(spark, in_parts, stream, batch):
    found = rows(stream(spark, in_parts))
    assert found and found == rows(batch(spark, in_parts))


def test_all_streams_read_folders_of_part_files(spark, in_parts):
    assert rows(jobs.incremental_refresh(spark, in_parts)) == rows(jobs.product_day_mart(spark, in_parts))


def ad_object():
    metrics = {"views": 3, "clicks": "2", "atbs": 1, "orders": 1.0, "shks": 1, "canceled": 0, "ctr": 1.5, "cpc": "2", "sum": 4,
               "cr": None, "sum_price": 10}
    nm = {"nmId": 7, "name": "a", **metrics}
    day = {"date": "2024-07-01T00:00:00Z", **metrics, "apps": [{"appType": 1, **metrics, "nms": [nm]}]}
    return {"advertId": 5, **metrics, "days": [day, copy.deepcopy(day) | {"date": "2024-07-02"}], "boosterStats": []}


def ad_feed(spark, bodies):
    feed = FEED_SCHEMAS["ad_stat_feed"]
    names = feed.fieldNames() if hasattr(feed, "fieldNames") else spark.createDataFrame([], feed).columns
    values = [{"arrival_id": i, "loaded_at": dt.datetime(2024, 7, 3), "body": json.dumps(b)} for i, b in enumerate(bodies)]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], feed)


def test_one_wrong_metric_at_any_level_rejects_the_object(spark):
    wrong = {"clicks": "abc", "sum": [1], "ctr": "n/a", "orders": True, "views": 1.5, "sum_price": {}}
    bodies = [ad_object()]
    for name, value in wrong.items():
        for level in ("campaign", "day", "app", "nm"):
            body = ad_object()
            day = body["days"][1]
            {"campaign": body, "day": day, "app": day["apps"][0], "nm": day["apps"][0]["nms"][0]}[level][name] = value
            bodies.append(body)
    feed = ad_feed(spark, bodies)
    assert {row.arrival_id for row in loaders.prepare_ad_stats(feed).collect()} == {0}
    assert {row.arrival_id for row in loaders.reject_ad_stats(feed).collect()} == set(range(1, len(bodies)))


def test_days_with_unreadable_dates_are_quarantined(spark):
    body = ad_object()
    body["days"][1]["date"] = "the second of July"
    feed = ad_feed(spark, [body, ad_object()])
    assert sorted(row.arrival_id for row in loaders.prepare_ad_stats(feed).collect()) == [0, 1, 1]
    (rejected,) = loaders.reject_ad_stats(feed).collect()
    assert rejected.arrival_id == 0 and "date" in rejected.reason


def zipped(text):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        zf.writestr("report.csv", text)
    return out.getvalue()


def test_long_cells_are_read_and_damaged_archives_recorded(spark):
    good, long_cell = zipped("a,b\n1,2\n"), zipped("a,b\n1," + "x" * 300_000 + "\n")
    damaged = good.replace(b"1,2", b"1,3")  # no longer fits its checksum
    table = spark.createDataFrame([(1, good), (2, damaged), (3, long_cell)], "archive_id long, content binary")
    cells = {(row.archive_id, row.field): row.value for row in archives.read_zipped_csv(table).collect()}
    assert cells == {(1, "a"): "1", (1, "b"): "2", (3, "a"): "1", (3, "b"): "x" * 300_000}
    (problem,) = archives.archive_problems(table).collect()
    assert problem.archive_id == 2 and problem.member == "report.csv"


def test_a_corrupt_table_is_one_row_of_the_freshness_report(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    tables.load_into_store(spark, sf0001, loaders.LOADERS["load_orders"], store)
    tables.load_into_store(spark, sf0001, loaders.LOADERS["load_sales"], store)
    (folder,) = glob.glob(f"{scratch}/supplier_sales/batch=*")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            with open(f"{folder}/{name}", "wb") as file:
                file.write(b"not parquet")
            if os.path.exists(f"{folder}/.{name}.crc"):
                with open(f"{folder}/.{name}.crc", "wb") as file:
                    file.write(b"")
    found = {row.table_name: row for row in refresh.table_freshness(Tables(spark, None, store)).collect()}
    assert len(found) == len(loaders.LOADERS)
    assert found["supplier_sales"].error and not found["supplier_sales"].loaded
    assert found["supplier_orders"].error is None and found["supplier_orders"].row_count > 0


def test_a_load_that_fails_in_its_quarantine_changes_no_table(spark, sf0001, scratch, monkeypatch):
    store, loader = TableStore(spark, scratch), loaders.LOADERS["load_ad_costs"]

    def fail(*_):
        raise OSError("no space for rejected rows")

    monkeypatch.setattr(tables, "write_quarantine", fail)
    with pytest.raises(OSError):
        tables.load_into_store(spark, sf0001, loader, store)
    assert store.read(loader.table) is None


def test_an_empty_mart_can_be_published_and_read(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    mart = jobs.product_day_mart(spark, sf0001)
    assert refresh.publish_mart(store, mart.limit(0)).count() == 0
    assert refresh.read_published_mart(store).columns == mart.columns
    assert reports.mart_slice(refresh.read_published_mart(store, with_month=True)).count() == 0


def test_a_replayed_response_counts_once(spark):
    good = '{"stocks": [{"sku": "a", "amount": 3}]}'
    responses = [(1, None, "fbs_stocks", '{"warehouseId": 7}', good), (2, None, "fbs_stocks", None, "cut off {")] * 2
    landed_twice = spark.createDataFrame(responses, FEED_SCHEMAS["landed_responses"])
    assert landed.rejected_responses(landed_twice).count() == 1
    assert landed.read_feed(landed_twice).count() == 1
    assert tables.merge_batch(loaders.LOADERS["load_fbs_stocks"], landed_twice).count() == 1
