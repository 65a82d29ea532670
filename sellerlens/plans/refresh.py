"""Batch jobs: load every feed, publish the mart, register SQL names, monitor freshness."""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.operators.loaders import LOADERS, Loader
from sellerlens.operators.mart import MART_COLUMNS
from sellerlens.operators.orders import DEFAULT_AS_OF
from sellerlens.plans.tables import Tables, load_into_store, read_table
from sellerlens.plans.views import VIEW_NAMES, Views
from sellerlens.sources.archives import archive_problems, distinct_archives
from sellerlens.sources.feeds import read_feed_table
from sellerlens.sources.landed import rejected_responses
from sellerlens.sources.store import TableStore

log = logging.getLogger(__name__)

MART_TABLE = "product_day_mart"
MART_KEY = ("nm_rep_nm_id", "nm_rep_date_on")
DEFAULT_NOW = dt.datetime(2024, 9, 11)


class DuplicateProductDay(RuntimeError):
    """The recomputed mart holds a product-day twice; it is not published."""


def _refuse_duplicates(written: DataFrame) -> None:
    dupes = written.groupBy(*MART_KEY).count().where(F.col("count") > 1).limit(5).collect()
    if dupes:
        raise DuplicateProductDay(f"mart not published, product-days occur twice: {[tuple(r) for r in dupes]}")


def publish_mart(store: TableStore, mart: DataFrame, with_month: bool = False) -> DataFrame:
    """Store a recomputed mart and switch readers to it only if every product-day is unique.

    The mart is partitioned by month, so report filters on a date range
    prune whole folders. Readers keep the previous version until the check
    passes; a failed check raises :class:`DuplicateProductDay`. Returns the
    published rows (with the ``month`` partition column if asked).
    """
    by_month = mart.withColumn("month", F.date_format("nm_rep_date_on", "yyyy-MM"))
    written = store.publish(MART_TABLE, by_month, check=_refuse_duplicates, partition_by=("month",))
    return written if with_month else written.select(*MART_COLUMNS)


def read_published_mart(store: TableStore, with_month: bool = False) -> DataFrame | None:
    mart = store.published(MART_TABLE)
    if mart is None:
        return None
    return mart if with_month else mart.select(*MART_COLUMNS)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    store: TableStore,
    as_of: dt.date = DEFAULT_AS_OF,
    parallelism: int | None = None,
) -> DataFrame:
    """Run all fifteen loaders, then republish the mart from whatever is stored.

    Loaders run as concurrent Spark jobs; a failed loader is logged, leaves
    its table as it was, and does not stop the others. Returns one row per
    stored table: table_name, status ('ok' or 'failed') and row_count after
    the run.
    """

    def run(loader: Loader) -> tuple[str, str]:
        try:
            load_into_store(spark, data_dir, loader, store)
            return loader.table, "ok"
        except Exception:
            log.exception("loader %s failed; %s stays as it was", loader.name, loader.table)
            return loader.table, "failed"

    workers = parallelism or max(1, min(len(LOADERS), spark.sparkContext.defaultParallelism))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        statuses = dict(pool.map(run, LOADERS.values()))
    _quarantine_sources(spark, data_dir, store)
    try:
        publish_mart(store, Views(Tables(spark, data_dir=None, store=store), as_of=as_of).product_day_mart)
    except Exception:
        log.exception("mart not republished; readers keep the previous mart")
    # All row counts in one job: a union of one-row aggregates over the stored tables.
    parts = []
    for loader in LOADERS.values():
        stored = read_table(store, loader)
        count = stored.agg(F.count(F.lit(1)).alias("row_count")) if stored is not None else None
        if count is None:
            count = spark.createDataFrame([(0,)], "row_count BIGINT")
        parts.append(count.select(F.lit(loader.table).alias("table_name"),
                                  F.lit(statuses[loader.table]).alias("status"), "row_count"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _quarantine_sources(spark: SparkSession, data_dir: str, store: TableStore) -> None:
    """Keep the landed responses and archives that yield no records, with the reason."""
    try:
        landed = read_feed_table(spark, data_dir, "landed_responses")
        store.publish("landed_responses__rejected", rejected_responses(landed))
        archives = distinct_archives(read_feed_table(spark, data_dir, "funnel_archive"))
        store.publish("funnel_archive__problems", archive_problems(archives))
    except Exception:
        log.exception("could not record rejected responses and archives")


def table_freshness(tables: Tables, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Row count, loaded flag, latest date and freshness (under 48 hours) of every stored table.

    One aggregate per table, run as concurrent jobs. A table that cannot be
    read gets a row with its error message and does not touch the others.
    """
    spark = tables.spark

    def look(loader: Loader) -> tuple:
        try:
            df = tables[loader.table]
            last = (
                F.max(F.col(loader.date_column)).cast("timestamp_ntz")
                if loader.date_column
                else F.lit(None).cast("timestamp_ntz")
            )
            return loader.table, loader.date_column, *df.agg(F.count(F.lit(1)), last).first(), None
        except Exception as error:  # an unreadable table is reported, not raised
            return loader.table, loader.date_column, 0, None, str(error)

    with ThreadPoolExecutor(max_workers=max(1, min(len(LOADERS), spark.sparkContext.defaultParallelism))) as pool:
        rows = list(pool.map(look, LOADERS.values()))
    found = spark.createDataFrame(
        rows, "table_name STRING, date_column STRING, row_count BIGINT, last_update TIMESTAMP_NTZ, error STRING"
    )
    age_hours = (F.unix_micros(F.lit(now).cast("timestamp_ntz").cast("timestamp"))
                 - F.unix_micros(F.col("last_update").cast("timestamp"))) / 3.6e9
    return found.select(
        "table_name", "date_column", "row_count",
        (F.col("row_count") > 0).alias("loaded"),
        "last_update",
        F.coalesce(age_hours < 48, F.lit(False)).alias("is_fresh"),
        "error",
    )


def register_views(spark: SparkSession, store: TableStore, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Expose the stored tables, the views and the published mart to SQL under stable names.

    Re-registering replaces a name. Returns one row per name with its kind
    and row count (all counted in one job).
    """
    tables = Tables(spark, data_dir=None, store=store)
    views = Views(tables, as_of=as_of)
    entries: list[tuple[str, str, DataFrame]] = []
    for loader in LOADERS.values():
        if store.read(loader.table) is not None:
            entries.append((loader.table, "table", tables[loader.table]))
    for name in VIEW_NAMES:
        entries.append((name, "view", views[name]))
    mart = read_published_mart(store)
    if mart is not None:
        entries.append((MART_TABLE, "mart", mart))
    counts = None
    for name, kind, df in entries:
        df.createOrReplaceTempView(name)
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts
