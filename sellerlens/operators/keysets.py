"""Key sets: what the next load should fetch (campaigns, products, stock requests, report ranges)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.operators.orders import DEFAULT_AS_OF

# Campaign statuses worth fetching statistics for: finished, running, paused.
ACTIVE_CAMPAIGN_STATUSES = (7, 9, 11)


def active_campaigns(
    campaigns: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    window_days: int = 90,
    statuses: tuple[int, ...] = ACTIVE_CAMPAIGN_STATUSES,
) -> DataFrame:
    """Campaigns changed within ``window_days`` before ``as_of`` whose latest state is active.

    The time filter applies before the latest row is picked.
    """
    since = F.timestamp_add("DAY", F.lit(-window_days), F.lit(as_of).cast("timestamp_ntz"))
    recent = campaigns.where(F.col("change_time_at") >= since)
    latest = recent.groupBy("advert_id").agg(
        F.max_by("advert_status", F.struct("change_time_at", "response_id")).alias("advert_status")
    )
    return latest.where(F.col("advert_status").isin(*statuses)).select("advert_id")


def product_universe(stocks: DataFrame, cards: DataFrame) -> DataFrame:
    """Every product id in stock snapshots or product cards (a NULL id gives one row)."""
    return stocks.select("nm_id").unionByName(cards.select("nm_id")).distinct()


def fbs_stock_targets(warehouses: DataFrame, cards: DataFrame) -> DataFrame:
    """Every seller warehouse paired with every known barcode: the stock requests to make.

    The pairing is the product itself. Spark broadcasts the warehouse list
    when it finds it small enough.
    """
    ids = warehouses.where(F.col("warehouse_id").isNotNull()).select("warehouse_id").distinct()
    barcodes = cards.where(F.col("barcode").isNotNull()).select("barcode").distinct()
    return ids.crossJoin(barcodes).select("warehouse_id", "barcode")


def backfill_range(history: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row: one calendar month before the latest stored history day (1 January if none), to ``as_of``."""
    start = F.coalesce(F.add_months(F.max("dt_on"), -1), F.trunc(F.lit(as_of), "year"))
    return history.agg(start.alias("date_from")).select("date_from", F.lit(as_of).alias("date_to"))


# --------------------------------------------------------------------------
# Key sets in plain SQL over the landed tables (DuckDB dialect).
# --------------------------------------------------------------------------

def _product_universe_sql() -> str:
    from sellerlens.operators.loaders import STORED_CARDS_SQL, STORED_STOCKS_SQL

    return f"""
WITH supplier_stocks AS ({STORED_STOCKS_SQL}), nmids_list AS ({STORED_CARDS_SQL})
SELECT nm_id FROM supplier_stocks UNION SELECT nm_id FROM nmids_list
"""


def _fbs_stock_targets_sql() -> str:
    from sellerlens.operators.loaders import STORED_CARDS_SQL, STORED_FBS_WAREHOUSES_SQL

    return f"""
WITH stat_fbs_warehouses AS ({STORED_FBS_WAREHOUSES_SQL}), nmids_list AS ({STORED_CARDS_SQL})
SELECT w.warehouse_id, b.barcode
FROM (SELECT DISTINCT warehouse_id FROM stat_fbs_warehouses WHERE warehouse_id IS NOT NULL) w,
     (SELECT DISTINCT barcode FROM nmids_list WHERE barcode IS NOT NULL) b
"""


PRODUCT_UNIVERSE_SQL = _product_universe_sql()
FBS_STOCK_TARGETS_SQL = _fbs_stock_targets_sql()


def _active_campaigns_sql() -> str:
    from sellerlens.operators.loaders import STORED_CAMPAIGNS_SQL

    return f"""
WITH advert_list AS ({STORED_CAMPAIGNS_SQL})
SELECT advert_id FROM advert_list
WHERE change_time_at >= TIMESTAMP '2024-09-11 00:00:00' - INTERVAL 90 DAY
QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY change_time_at DESC, response_id DESC) = 1
        AND advert_status IN (7, 9, 11)
"""


ACTIVE_CAMPAIGNS_SQL = _active_campaigns_sql()
