"""Named jobs over one data folder of landed feed tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
landed tables as ``<feed>.parquet``, and returns a DataFrame. Jobs that
write stored tables work in a fresh store below the session's checkpoint
folder (or in the ``store`` passed in), so runs never see each other's
state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sellerlens.operators import audit, baskets, catalog, demand, items, keysets, quantiles, reports, stocks
from sellerlens.operators.loaders import LOADERS
from sellerlens.operators.orders import DEFAULT_AS_OF
from sellerlens.plans import refresh
from sellerlens.plans.tables import Tables, landed_input, load_into_store
from sellerlens.plans.views import Views
from sellerlens.session import ensure_utc, new_run_folder
from sellerlens.sources.archives import archive_problems, distinct_archives
from sellerlens.sources.archives import read_zipped_csv as _read_zipped_csv
from sellerlens.sources.feeds import landing_path, read_feed_table
from sellerlens.sources.landed import read_feed as _read_feed
from sellerlens.sources.landed import rejected_responses
from sellerlens.sources.store import TableStore


def _store(spark: SparkSession, label: str, store: TableStore | None) -> TableStore:
    return store if store is not None else TableStore(spark, new_run_folder(spark, label))


# The stored tables that a job reads several times: they are merged once, into a working copy.
# Tables read once are merged where they are read.
_OUTCOME_TABLES = ("supplier_orders", "supplier_sales")
_MART_TABLES = (*_OUTCOME_TABLES, "nmids_list", "advert_nm_report", "tariffs_box")
REREAD_TABLES = {
    "order_outcomes": ("supplier_sales",),
    "redemption_rolling": ("supplier_sales",),
    "replenishment_plan": ("supplier_orders", "supplier_stocks", "stat_stocks_fbs"),
    "logistics_by_warehouse": (*_OUTCOME_TABLES, "tariffs_box"),
    "logistics_daily": (*_OUTCOME_TABLES, "tariffs_box"),
    "funnel_stitched": ("advert_nm_report",),
    "funnel_with_ads": ("advert_nm_report",),
    "product_day_mart": _MART_TABLES,
    "period_end_stock": _MART_TABLES,
    "mart_coverage": (
        *_MART_TABLES, "supplier_stocks", "stat_stocks_fbs", "advert_costs", "advert_full_stats", "paid_storage",
        "acceptance_reports",
    ),
}


def _views(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, view: str = "product_day_mart",
           landed_before: dt.datetime | None = None) -> Views:
    """Views over the stored tables merged from ``data_dir``.

    The tables that ``view`` reads several times are first written to a fresh
    store, concurrently, so that each is merged once and then scanned like any
    stored table.
    """
    ensure_utc(spark)
    copied = REREAD_TABLES.get(view, ())
    store = _store(spark, "tables", None) if copied else None
    tables = Tables(spark, data_dir, store, copied=copied, landed_before=landed_before)
    tables.prefetch(copied)
    return Views(tables, as_of=as_of)


# -- sources ---------------------------------------------------------------

def read_feed(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Envelope records of the landed responses; responses that yield none are quarantined with the reason."""
    ensure_utc(spark)
    landed = read_feed_table(spark, data_dir, "landed_responses")
    _store(spark, "read_feed", store).publish("landed_responses__rejected", rejected_responses(landed))
    return _read_feed(landed)


def read_zipped_csv(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Cells of the archived reports; archives without a CSV member are recorded with the problem."""
    archives = distinct_archives(read_feed_table(spark, data_dir, "funnel_archive"))
    _store(spark, "read_zipped_csv", store).publish("funnel_archive__problems", archive_problems(archives))
    return _read_zipped_csv(archives)


# -- loaders: merge the whole feed into a stored table ------------------------

def run_loader(spark: SparkSession, data_dir: str, name: str, store: TableStore | None = None) -> DataFrame:
    ensure_utc(spark)
    return load_into_store(spark, data_dir, LOADERS[name], _store(spark, name, store))


def load_orders(spark, data_dir, store=None):
    return run_loader(spark, data_dir, "load_orders", store)


def load_sales(spark, data_dir, store=None):
    return run_loader(spark, data_dir, "load_sales", store)


def load_stocks(spark, data_dir, store=None):
    return run_loader(spark, data_dir, "load_stocks", store)


def load_fbs_stocks(spark, data_dir, store=None):
    return run_loader(spark, data_dir, "load_fbs_stocks", store)


def load_fbs_warehouses(spark, data_dir, store=None):
    return run_loader(spark, data_dir, "load_fbs_warehouses", store)


def load_cards(spark, data_dir, store=None):
    return run_loader(spark, data_dir, "load_cards", store)


def load_campaigns(spark, data_dir, store=None):
    return run_loader(spark, data_dir, "load_campaigns", store)


def load_ad_costs(spark, data_dir, store=None):
    return run_loader(spark, data_dir, "load_ad_costs", store)


def load_ad_stats(spark, data_dir, store=None):
    return run_loader(spark, data_dir, "load_ad_stats", store)


def load_funnel(spark, data_dir, store=None):
    return run_loader(spark, data_dir, "load_funnel", store)


def load_funnel_history(spark, data_dir, store=None):
    return run_loader(spark, data_dir, "load_funnel_history", store)


def load_storage(spark, data_dir, store=None):
    return run_loader(spark, data_dir, "load_storage", store)


def load_acceptance(spark, data_dir, store=None):
    return run_loader(spark, data_dir, "load_acceptance", store)


def load_box_tariffs(spark, data_dir, store=None):
    return run_loader(spark, data_dir, "load_box_tariffs", store)


def load_commissions(spark, data_dir, store=None):
    return run_loader(spark, data_dir, "load_commissions", store)


def upsert(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 8, 1),
           store: TableStore | None = None) -> DataFrame:
    """Merge the orders landed from ``cutoff`` on onto the table stored from earlier landings."""
    from pyspark.sql import functions as F

    from sellerlens.plans import tables

    ensure_utc(spark)
    store = _store(spark, "upsert", store)
    loader = LOADERS["load_orders"]
    feed = read_feed_table(spark, data_dir, "order_feed")
    at = F.lit(cutoff).cast("timestamp_ntz")
    tables.upsert(store, loader, feed.where(F.col("loaded_at") < at))
    tables.upsert(store, loader, feed.where(F.col("loaded_at") >= at))
    return tables.read_table(store, loader)


# -- key sets --------------------------------------------------------------

def active_campaigns(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF):
    ensure_utc(spark)
    return keysets.active_campaigns(Tables(spark, data_dir)["advert_list"], as_of)


def product_universe(spark, data_dir):
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    return keysets.product_universe(t["supplier_stocks"], t["nmids_list"])


def fbs_stock_targets(spark, data_dir):
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    return keysets.fbs_stock_targets(t["stat_fbs_warehouses"], t["nmids_list"])


def backfill_range(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF):
    ensure_utc(spark)
    return keysets.backfill_range(Tables(spark, data_dir)["advert_nm_report_extended"], as_of)


# -- views and mart -----------------------------------------------------------

def view(spark: SparkSession, data_dir: str, name: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _views(spark, data_dir, as_of, view=name)[name]


def acceptance_daily(spark, data_dir):
    return view(spark, data_dir, "acceptance_daily")


def ad_cost_allocation(spark, data_dir):
    return view(spark, data_dir, "ad_cost_allocation")


def campaign_daily_efficiency(spark, data_dir):
    """Per campaign and day: views, clicks, orders and their cost (billed spend where billed)."""
    return view(spark, data_dir, "campaign_daily_efficiency")


def latest_card_by_barcode(spark, data_dir):
    return view(spark, data_dir, "latest_card_by_barcode")


def latest_card(spark, data_dir):
    return view(spark, data_dir, "latest_card")


def order_outcomes(spark, data_dir):
    return view(spark, data_dir, "order_outcomes")


def storage_daily(spark, data_dir):
    return view(spark, data_dir, "storage_daily")


def warehouse_outcomes(spark, data_dir):
    return view(spark, data_dir, "warehouse_outcomes")


def returns_by_warehouse(spark, data_dir):
    """Per week and warehouse, how many of the ordered items were cancelled and how many returned."""
    return view(spark, data_dir, "returns_by_warehouse")


def replenishment_plan(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF, days: int = 30):
    """Units to send to each marketplace warehouse so that stock covers the coming ``days`` days."""
    tables = _views(spark, data_dir, as_of, view="replenishment_plan").t
    return stocks.replenishment_plan(*[tables[t] for t in REREAD_TABLES["replenishment_plan"]], as_of, days)


def redemption_lagged(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF):
    return view(spark, data_dir, "redemption_lagged", as_of)


def redemption_rolling(spark, data_dir):
    return view(spark, data_dir, "redemption_rolling")


def stocks_daily(spark, data_dir):
    return view(spark, data_dir, "stocks_daily")


def fbs_stocks_daily(spark, data_dir):
    return view(spark, data_dir, "fbs_stocks_daily")


def product_commission(spark, data_dir):
    return view(spark, data_dir, "product_commission")


def product_volume(spark, data_dir):
    return view(spark, data_dir, "product_volume")


def logistics_by_warehouse(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF):
    return view(spark, data_dir, "logistics_by_warehouse", as_of)


def logistics_daily(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF):
    return view(spark, data_dir, "logistics_daily", as_of)


def funnel_stitched(spark, data_dir):
    return view(spark, data_dir, "funnel_stitched")


def funnel_with_ads(spark, data_dir):
    return view(spark, data_dir, "funnel_with_ads")


def item_earnings(spark, data_dir):
    """What each ordered item brought in after delivery, at the tariff in force on its order day."""
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    volume = catalog.product_volume(t["nmids_list"])
    return items.item_earnings(t["supplier_orders"], t["supplier_sales"], volume, t["tariffs_box"])


def return_timing(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF):
    """How long after the sale items come back, per category."""
    ensure_utc(spark)
    return items.return_timing(Tables(spark, data_dir)["supplier_sales"], as_of)


def stockout_losses(spark, data_dir):
    """When each product was out of stock, for how long, and how many orders that probably cost."""
    ensure_utc(spark)
    views = Views(Tables(spark, data_dir))
    return demand.stockout_losses(views.stocks_daily, views.fbs_stocks_daily, views.order_outcomes)


def stock_balance(spark, data_dir):
    """Units that vanished or appeared at marketplace warehouses between two stock snapshots."""
    ensure_utc(spark)
    t = Tables(spark, data_dir)
    return stocks.stock_balance(stocks.stocks_daily(t["supplier_stocks"]), t["acceptance_reports"], t["supplier_sales"])


def demand_forecast(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF, horizon: int = 14):
    """Expected orders per product and day for the next days, beside a test of the model on the last ones."""
    return demand.demand_forecast(view(spark, data_dir, "order_outcomes"), as_of, horizon)


def price_elasticity(spark, data_dir):
    """How strongly weekly orders react to price in each category."""
    ensure_utc(spark)
    return demand.price_elasticity(Tables(spark, data_dir)["supplier_orders"])


def bought_together(spark, data_dir, min_baskets: int = 5, store: TableStore | None = None):
    """Which products buyers order together more often than chance; keeps the baskets as a table."""
    ensure_utc(spark)
    found = baskets.basket_products(Tables(spark, data_dir)["supplier_orders"])
    return baskets.bought_together(_store(spark, "bought_together", store).add("baskets", found), min_baskets)


def period_quantiles(spark, data_dir, date_from: dt.date | None = None, date_to: dt.date | None = None,
                     percentiles: tuple[int, ...] = (10, 50, 90), store: TableStore | None = None):
    """Typical and extreme prices and delivery times per category for any period.

    Stores the daily summaries first; with a ``store`` that has them, only those are read.
    """
    ensure_utc(spark)
    store = _store(spark, "period_quantiles", store)
    summaries = store.read("item_summaries")
    if summaries is None:
        t = Tables(spark, data_dir)
        summaries = store.add("item_summaries", quantiles.daily_summaries(t["supplier_orders"], t["supplier_sales"]))
    return quantiles.period_quantiles(summaries, date_from, date_to, percentiles)


def card_history(spark, data_dir):
    """Every version of each product card with the days it was valid."""
    ensure_utc(spark)
    return catalog.card_history(read_feed_table(spark, data_dir, "card_feed"))


def product_day_mart(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF):
    return _views(spark, data_dir, as_of).product_day_mart


def period_end_stock(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF):
    return _views(spark, data_dir, as_of).period_end_stock


# -- publishing and monitoring --------------------------------------------------

def publish_mart(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF, store: TableStore | None = None):
    """Recompute the mart from the landed feeds and publish it atomically."""
    store = _store(spark, "publish_mart", store)
    return refresh.publish_mart(store, _views(spark, data_dir, as_of).product_day_mart)


def mart_coverage(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF):
    """Costs, orders and stock that no report shows, because their product has no funnel row that day."""
    return _views(spark, data_dir, as_of, view="mart_coverage").mart_coverage


def mart_restatements(spark, data_dir, previous_at: dt.datetime = dt.datetime(2024, 9, 1),
                      as_of: dt.date = DEFAULT_AS_OF, store: TableStore | None = None):
    """What late corrections changed: the mart published from all landings against that of ``previous_at``.

    Both are published in turn; the earlier version stays readable after the later one.
    """
    store = _store(spark, "mart_restatements", store)
    refresh.publish_mart(store, _views(spark, data_dir, as_of, landed_before=previous_at).product_day_mart)
    earlier = store.current_version(refresh.MART_TABLE)
    current = refresh.publish_mart(store, _views(spark, data_dir, as_of).product_day_mart)
    return audit.mart_restatements(store.published(refresh.MART_TABLE, earlier), current)


def rejected_records(spark, data_dir):
    """Every record that loading refuses, over all feeds that validate their input."""
    ensure_utc(spark)
    refused = []
    for name in ("load_ad_costs", "load_ad_stats", "load_funnel_history"):
        refused.append(LOADERS[name].rejects(landed_input(spark, data_dir, LOADERS[name])))
    return audit.rejected_records(*refused, archive_problems(read_feed_table(spark, data_dir, "funnel_archive")))


def full_refresh(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF, store: TableStore | None = None):
    ensure_utc(spark)
    return refresh.full_refresh(spark, data_dir, _store(spark, "full_refresh", store), as_of)


def table_freshness(spark, data_dir, now: dt.datetime = refresh.DEFAULT_NOW):
    ensure_utc(spark)
    return refresh.table_freshness(Tables(spark, data_dir), now)


def register_views(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF, store: TableStore | None = None):
    """Load every feed into a store, publish the mart, and register all names for SQL."""
    ensure_utc(spark)
    store = _store(spark, "register_views", store)
    refresh.full_refresh(spark, data_dir, store, as_of)
    return refresh.register_views(spark, store, as_of)


# -- reports ---------------------------------------------------------------

def published_mart(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Recompute and publish the mart, then read it back as reports do (with its month partitions).

    Reports start from the stored mart, never from its lineage: filters
    reach the Parquet scan and several reports share one computation.
    """
    store = _store(spark, "published_mart", store)
    return refresh.publish_mart(store, _views(spark, data_dir, as_of).product_day_mart, with_month=True)


def report_mart(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    """The mart that ``store`` has published; without a store, or before it has a mart, a fresh one."""
    mart = refresh.read_published_mart(store, with_month=True) if store is not None else None
    return published_mart(spark, data_dir, as_of, store) if mart is None else mart


def _slice(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF, store: TableStore | None = None, **filters) -> DataFrame:
    return reports.mart_slice(report_mart(spark, data_dir, as_of, store), **filters)


def mart_slice(spark, data_dir, **filters):
    return _slice(spark, data_dir, **filters)


def filter_facets(spark, data_dir, store: TableStore | None = None):
    return reports.filter_facets(report_mart(spark, data_dir, store=store))


def kpi_summary(spark, data_dir, **filters):
    return reports.kpi_summary(_slice(spark, data_dir, **filters))


def kpi_vs_previous(spark, data_dir, **filters):
    return reports.kpi_vs_previous(_slice(spark, data_dir, **filters))


def daily_trend(spark, data_dir, **filters):
    return reports.daily_trend(_slice(spark, data_dir, **filters))


def daily_expected_sales(spark, data_dir, **filters):
    return reports.daily_expected_sales(_slice(spark, data_dir, **filters))


def daily_unit_economics(spark, data_dir, **filters):
    return reports.daily_unit_economics(daily_expected_sales(spark, data_dir, **filters))


def period_totals(spark, data_dir, **filters):
    return reports.period_totals(daily_unit_economics(spark, data_dir, **filters))


def metric_long(spark, data_dir, **filters):
    return reports.metric_long(daily_unit_economics(spark, data_dir, **filters))


def metric_matrix(spark, data_dir, **filters):
    return reports.metric_matrix(daily_unit_economics(spark, data_dir, **filters))


def stock_summary(spark, data_dir, **filters):
    return reports.stock_summary(_slice(spark, data_dir, **filters))


def stock_turnover_by_product(spark, data_dir, store: TableStore | None = None):
    """Per product and day: FBO and FBS stock over the average daily orders of the last week."""
    return reports.stock_turnover_by_product(report_mart(spark, data_dir, store=store))


def product_profitability(spark, data_dir, **filters):
    """What each product earned over the period after fees and ads, from the published mart."""
    return reports.product_profitability(_slice(spark, data_dir, **filters))


def product_classes(spark, data_dir, **filters):
    """Products by their share of revenue and by how steadily they are ordered."""
    return reports.product_classes(_slice(spark, data_dir, **filters))


def sales_rollup(spark, data_dir, **filters):
    """Orders, revenue and costs by brand, category and week at once, with all subtotals."""
    return reports.sales_rollup(_slice(spark, data_dir, **filters))


def stock_by_article(spark, data_dir, **filters):
    return reports.stock_by_article(_slice(spark, data_dir, **filters))


# -- streaming ---------------------------------------------------------------

def _stream_folders(spark: SparkSession, label: str) -> tuple[TableStore, str]:
    run = new_run_folder(spark, label)
    return TableStore(spark, f"{run}/store"), f"{run}/checkpoints"


def stream_order_merge(spark, data_dir, max_files_per_trigger: int | None = None):
    """Stream the landed order files into the stored orders table (catch-up run)."""
    from sellerlens.streaming.merge import stream_merge

    ensure_utc(spark)
    store, checkpoints = _stream_folders(spark, "stream_order_merge")
    return stream_merge(spark, landing_path(data_dir, "order_feed"), "load_orders", store,
                        f"{checkpoints}/order_feed", max_files_per_trigger=max_files_per_trigger)


def stream_ad_stats_merge(spark, data_dir, max_files_per_trigger: int | None = None):
    """Stream the landed ad statistics into the stored ad-stats table (catch-up run)."""
    from sellerlens.streaming.merge import stream_merge

    ensure_utc(spark)
    store, checkpoints = _stream_folders(spark, "stream_ad_stats_merge")
    return stream_merge(spark, landing_path(data_dir, "ad_stat_feed"), "load_ad_stats", store,
                        f"{checkpoints}/ad_stat_feed", max_files_per_trigger=max_files_per_trigger)


def incremental_refresh(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF):
    """Stream every landed feed into its stored tables, then republish the mart."""
    from sellerlens.sources.schemas import FEED_NAMES
    from sellerlens.streaming.merge import incremental_refresh as _incremental_refresh

    ensure_utc(spark)
    store, checkpoints = _stream_folders(spark, "incremental_refresh")
    sources = {feed: (landing_path(data_dir, feed), None) for feed in FEED_NAMES}
    return _incremental_refresh(spark, sources, store, checkpoints, as_of)


def live_item_status(spark, data_dir, folder: str | None = None, overdue_days: int = 30,
                     max_files_per_trigger: int | None = None):
    """What has become of each ordered item, from the streams of orders and sales (catch-up run).

    A later run with the same ``folder`` takes in only what has landed since.
    """
    from sellerlens.streaming.items import live_item_status as _live_item_status

    ensure_utc(spark)
    sources = {feed: landing_path(data_dir, feed) for feed in ("order_feed", "sale_feed")}
    folder = folder or new_run_folder(spark, "live_item_status")
    return _live_item_status(spark, sources, folder, overdue_days, max_files_per_trigger)


def seller_dashboard(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF, store: TableStore | None = None, **filters):
    """The whole report page for one filter choice, as one long frame (section, item, label, value)."""
    from sellerlens.plans.dashboard import dashboard_long

    return dashboard_long(report_mart(spark, data_dir, as_of, store), **filters)
