"""The funnel beside ads on hand-built rows, and every registered name answering SQL."""

from __future__ import annotations

import datetime as dt
import os

from sellerlens.operators import ads
from sellerlens.operators.loaders import LOADERS
from sellerlens.plans import refresh
from sellerlens.plans.views import VIEW_NAMES
from sellerlens.sources.store import TableStore

DAY, NEXT = dt.date(2024, 8, 1), dt.date(2024, 8, 2)


def test_funnel_beside_ads_and_cards(spark):
    funnel = spark.createDataFrame(
        [(DAY, 1, 10, 4, 2, 200, 1, 100), (DAY, 1, 5, None, 1, 50, None, 0), (NEXT, 1, 7, 1, 0, 0, 0, 0), (DAY, 2, 3, 0, 0, 0, 0, 0)],
        ["dt_on", "nm_id", *ads.FUNNEL_MEASURES],
    )
    at = dt.datetime(2024, 8, 1, 9)
    stats = spark.createDataFrame(
        [
            # Two apps of one product on one day: counts add up, rates are averaged.
            (1, at, "boot", 100, 10, 10.0, 2.0, 20.5, 3, 1, 1.0, 1, 99.5, 4.0), (1, at, "boot", 50, 0, 0.0, 4.0, 0.25, 0, 0, 0.0, 0, 0.5, None),
            (3, at, "not in the funnel", 1, 1, 1.0, 1.0, 1.0, 1, 1, 1.0, 1, 1.0, 1.0),
        ],
        "nm_id long, date_at timestamp_ntz, name string, views long, clicks long, ctr double, cpc double, sum double, atbs long, "
        "orders long, cr double, shks long, sum_price double, avg_position double",
    )
    cards = spark.createDataFrame([(1, "Boot", "b1"), (1, "Boot", "b2"), (None, "Nameless", "b3")], "nm_id long, title string, barcode string")
    rows = ads.funnel_with_ads(funnel, stats, cards).collect()
    found = {(r.nm_id, r.dt_on, r.barcode): r for r in rows}
    assert len(rows) == 5 and set(found) == {(1, DAY, "b1"), (1, DAY, "b2"), (1, NEXT, "b1"), (1, NEXT, "b2"), (2, DAY, None)}
    boot = found[1, DAY, "b2"]
    assert [boot[m] for m in ads.FUNNEL_MEASURES] == [15, 4, 3, 250, 1, 100]
    assert (boot.item_name, boot.views, boot.clicks, boot.ctr, boot.cpc, boot["sum"]) == ("boot", 150, 10, 5.0, 3.0, 20.75)
    assert (boot.atbs, boot.orders, boot.cr, boot.shks, boot.sum_price, boot.avg_position) == (3, 1, 0.5, 1, 100.0, 4.0)
    assert found[1, NEXT, "b1"].views is None and found[1, NEXT, "b1"].name == "Boot"
    assert found[2, DAY, None].card_nm_id is None


def test_every_registered_name_answers_sql(spark, sf0001, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    refresh.full_refresh(spark, sf0001, store)
    rows = {r.name: (r.kind, r.row_count) for r in refresh.register_views(spark, store).collect()}
    assert {name for name, (kind, _) in rows.items() if kind == "table"} == {loader.table for loader in LOADERS.values()}
    assert {name for name, (kind, _) in rows.items() if kind == "view"} == set(VIEW_NAMES)
    assert [kind for kind, _ in rows.values()].count("mart") == 1
    counts = " UNION ALL ".join(f"SELECT '{name}' AS name, count(*) AS n FROM {name}" for name in rows)
    assert {r.name: r.n for r in spark.sql(counts).collect()} == {name: n for name, (_, n) in rows.items()}
