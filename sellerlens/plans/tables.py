"""The stored tables: computing them from landed feeds and keeping them in a store."""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.latest import keep_latest, merge_latest, reduce_batch
from sellerlens.operators.loaders import LOADERS, LOADERS_BY_TABLE, Loader
from sellerlens.sources.archives import distinct_archives
from sellerlens.sources.feeds import read_feed_table
from sellerlens.sources.schemas import FEED_SCHEMAS
from sellerlens.sources.store import TableStore, n_batches

# What the views and the mart read of the widest tables; working copies hold nothing else.
VIEW_COLUMNS = {
    "supplier_orders": (
        "arrival_id", "srid", "nm_id", "barcode", "date_on", "last_change_date_on", "is_cancel", "supplier_article",
        "warehouse_name", "warehouse_type", "price_with_disc", "finished_price",
    ),
    "supplier_sales": ("arrival_id", "sale_id", "srid", "last_change_date_at", "price_with_disc", "finished_price"),
    "paid_storage": ("date_on", "vendor_code", "nm_id", "warehouse_price"),
}


def landed_input(
    spark: SparkSession, data_dir: str, loader: Loader, landed_before: dt.datetime | None = None
) -> DataFrame:
    """The feed of ``loader``, or the part of it that landed before a given time."""
    df = read_feed_table(spark, data_dir, loader.feed)
    if landed_before is not None:
        df = df.where(F.col("loaded_at") < F.lit(landed_before).cast("timestamp_ntz"))
    if loader.feed == "funnel_archive":
        df = distinct_archives(df)
    return df


def merge_batch(loader: Loader, batch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Type a landed batch with ``loader`` and upsert it onto ``stored``."""
    return merge_latest(
        stored, loader.prepare(batch), loader.keys, loader.order, loader.columns, loader.keep_latest_non_null
    )


def read_table(store: TableStore, loader: Loader) -> DataFrame | None:
    """The stored table of ``loader``, merged over its batches; None if it was never stored."""
    stored = store.read(loader.table)
    if stored is None or (n_batches(stored) < 2 and not loader.keep_latest_non_null):
        return stored
    order = [o for o in loader.order if o in stored.columns]
    return keep_latest(stored, loader.keys, order, loader.columns, loader.keep_latest_non_null)


def upsert(store: TableStore, loader: Loader, batch: DataFrame) -> None:
    """Merge a landed batch into the stored table of ``loader``.

    The batch is reduced to the rows that decide the merge, the latest per key, and written
    beside the earlier ones, so a merge costs what the batch costs; reading merges them.
    """
    rows = reduce_batch(loader.prepare(batch), loader.keys, loader.order, loader.columns, loader.keep_latest_non_null)
    store.add(loader.table, rows)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """A stored table with no rows, typed as its loader writes it."""
    loader = LOADERS.get(table) or LOADERS_BY_TABLE[table]
    feed = spark.createDataFrame([], FEED_SCHEMAS[loader.feed])
    return merge_batch(loader, feed)


def compute_table(
    spark: SparkSession, data_dir: str, name: str, landed_before: dt.datetime | None = None
) -> DataFrame:
    """A stored table as its loader builds it from the whole landed feed (not written)."""
    loader = LOADERS.get(name) or LOADERS_BY_TABLE[name]
    return merge_batch(loader, landed_input(spark, data_dir, loader, landed_before))


class Tables:
    """Stored tables by name: read from a store, or computed from the landed feeds.

    A table named in ``copied`` and computed from the feeds is first written to
    the store, with the columns that views read, and read back, so every view
    that uses it scans the stored Parquet (with its own column pruning and
    filter pushdown) instead of repeating the merge. Such a store is a working
    copy for one run. A table that is read once is cheaper to merge where it is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        store: TableStore | None = None,
        copied: Collection[str] = (),
        landed_before: dt.datetime | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.store = store
        self.landed_before = landed_before
        self.copied = copied
        self._cache: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    def _load(self, table: str) -> DataFrame:
        stored = read_table(self.store, LOADERS_BY_TABLE[table]) if self.store is not None else None
        if stored is not None:
            return stored
        if self.data_dir is None:
            # Never stored (its loader has not succeeded yet): an empty table with the stored columns.
            return empty_table(self.spark, table)
        computed = compute_table(self.spark, self.data_dir, table, self.landed_before)
        if table in self.copied:
            return self.store.add(table, computed.select(*VIEW_COLUMNS.get(table, computed.columns)))
        return computed

    def __getitem__(self, table: str) -> DataFrame:
        with self._lock:
            if table in self._cache:
                return self._cache[table]
        df = self._load(table)
        with self._lock:
            return self._cache.setdefault(table, df)

    def prefetch(self, tables: Collection[str], parallelism: int | None = None) -> None:
        """Load several tables at once; the writes of those in ``copied`` run as concurrent jobs."""
        workers = parallelism or max(1, min(len(tables), self.spark.sparkContext.defaultParallelism))
        with ThreadPoolExecutor(max_workers=workers) as pool:
            list(pool.map(self.__getitem__, tables))


def quarantine_table(loader: Loader) -> str:
    return f"{loader.table}__rejected"


def write_quarantine(store: TableStore, loader: Loader, batch: DataFrame) -> None:
    """Add the rows ``loader`` rejects from ``batch``, with their reason, to its quarantine table."""
    if loader.rejects is not None:
        store.add(quarantine_table(loader), loader.rejects(batch).distinct())


def read_quarantine(store: TableStore, loader: Loader) -> DataFrame | None:
    """Every row that ``loader`` has rejected, once, however often it landed."""
    rejected = store.read(quarantine_table(loader))
    return None if rejected is None else rejected.distinct()


def load_into_store(spark: SparkSession, data_dir: str, loader: Loader, store: TableStore) -> DataFrame:
    """Merge the landed feed into the stored table.

    Rejected input rows go to the loader's quarantine table with their reason,
    first, so that a load which fails anywhere leaves its table as it was.
    """
    landed = landed_input(spark, data_dir, loader)
    write_quarantine(store, loader, landed)
    upsert(store, loader, landed)
    return read_table(store, loader)
