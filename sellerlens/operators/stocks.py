"""Stock views: marketplace-warehouse (FBO) and seller-warehouse (FBS) stock per day and product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.operators.costs import MARKETPLACE_WAREHOUSE
from sellerlens.operators.orders import DEFAULT_AS_OF


def stocks_daily(stocks: DataFrame) -> DataFrame:
    """Marketplace stock per snapshot day and product, summed over warehouses and sizes.

    Grouped by product first, then day, like every per-product-day view, so
    the mart joins them all on one hash partitioning.
    """
    return stocks.groupBy("nm_id", "date_receiving").agg(
        F.sum("quantity").cast("bigint").alias("summ"),
        F.sum("in_way_to_client").cast("bigint").alias("in_way_to_client"),
        F.sum("in_way_from_client").cast("bigint").alias("in_way_from_client"),
        F.sum("quantity_full").cast("bigint").alias("quantity_full"),
    ).select("date_receiving", "nm_id", "summ", "in_way_to_client", "in_way_from_client", "quantity_full")


def fbs_stocks_daily(fbs_stocks: DataFrame, cards_by_barcode: DataFrame) -> DataFrame:
    """Seller-warehouse stock per day and product.

    Positive amounts only; each SKU maps to every product whose newest card
    row carries that barcode, and unknown barcodes fall under a NULL product.
    """
    owners = cards_by_barcode.where(F.col("barcode").isNotNull()).select(
        F.col("barcode").alias("c_barcode"), F.col("nm_id")
    )
    positive = fbs_stocks.where(F.col("amount") > 0).select("date_on", "sku", "amount")
    return (
        positive.join(owners, positive.sku == owners.c_barcode, "left")
        .groupBy("nm_id", "date_on")
        .agg(F.sum("amount").cast("bigint").alias("quantity"))
        .select("date_on", "nm_id", "quantity")
    )


def _last_day_before(rows: DataFrame, day: str, as_of: dt.date) -> DataFrame:
    """The rows of the latest ``day`` before ``as_of``."""
    earlier = rows.where(F.col(day) < F.lit(as_of))
    last = earlier.agg(F.max(day).alias("last_day"))  # one row
    return earlier.join(F.broadcast(last), F.col(day) == F.col("last_day"), "left_semi")


def replenishment_plan(
    orders: DataFrame, stocks: DataFrame, fbs_stocks: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Units of each product size to send to each marketplace warehouse so that stock lasts another ``days`` days.

    Expects the orders of the ``days`` days before ``as_of`` to repeat, and takes
    off the stock of the latest snapshot. The seller's own stock of the barcode is
    shown beside it, whole in every row, and does not limit what to send. Orders are
    counted before they meet the list of marketplace warehouses, so that a busy
    warehouse is no burden.
    """
    size = ["warehouse_name", "nm_id", "barcode"]
    day_start = dt.datetime.combine(as_of, dt.time())
    since, until = (F.lit(t).cast("timestamp_ntz") for t in (day_start - dt.timedelta(days=days), day_start))
    marketplace = orders.where(F.col("warehouse_type") == MARKETPLACE_WAREHOUSE).select("warehouse_name").distinct()
    none = F.lit(0).cast("bigint")
    ordered = (
        orders.where((F.col("date_on") >= since) & (F.col("date_on") < until) & ~F.coalesce("is_cancel", F.lit(False)))
        .groupBy(*size).agg(F.count(F.lit(1)).alias("units_ordered"))
        .join(marketplace, "warehouse_name", "left_semi")
        .select(*size, "units_ordered", none.alias("on_hand"))
    )
    held = _last_day_before(stocks, "date_receiving", as_of).select(
        *size, none.alias("units_ordered"), F.coalesce(F.col("quantity").cast("bigint"), none).alias("on_hand")
    )
    seller = (
        _last_day_before(fbs_stocks, "date_on", as_of).where(F.col("amount") > 0)
        .groupBy(F.col("sku").alias("barcode")).agg(F.sum("amount").cast("bigint").alias("seller_stock"))
    )
    return (
        ordered.unionByName(held).dropna(subset=size)
        .groupBy(*size).agg(F.sum("units_ordered").alias("units_ordered"), F.sum("on_hand").alias("on_hand"))
        .join(seller, "barcode", "left")
        .select(*size, "units_ordered", "on_hand",
                F.greatest(F.col("units_ordered") - F.col("on_hand"), none).alias("to_send"),
                F.coalesce("seller_stock", none).alias("seller_stock"))
    )


def stock_balance(stocks: DataFrame, acceptance: DataFrame, sales: DataFrame) -> DataFrame:
    """Units that vanished or appeared between two snapshots of a product without a receipt, sale or return to explain them.

    ``stocks`` has one row per product and snapshot day (``stocks_daily``). Movements count from
    the previous snapshot day up to the day before this one; sales and returns only at marketplace
    warehouses. ``unexplained`` is negative for missing units, and adds up over any run of days.
    Movements are summed per product and day first and then run up, so no range join is needed.
    """
    sold_at_marketplace = sales.where(F.col("warehouse_type") == MARKETPLACE_WAREHOUSE)
    movements = {"received": F.col("count"), "sold": F.col("sale_id").startswith("S"), "returned": F.col("sale_id").startswith("R")}

    def part(df: DataFrame, day: str, **given) -> DataFrame:
        measures = {"held": F.lit(None)} | dict.fromkeys(movements, F.lit(0)) | given
        return df.select("nm_id", F.col(day).cast("date").alias("date_on"), *(c.cast("bigint").alias(n) for n, c in measures.items()))

    days = (
        part(stocks, "date_receiving", held=F.coalesce("quantity_full", F.lit(0)))
        .unionByName(part(acceptance, "shk_create_date_on", received=movements["received"]))
        .unionByName(part(sold_at_marketplace, "date_on", sold=movements["sold"], returned=movements["returned"]))
        .dropna(subset=["nm_id", "date_on"])
        .groupBy("nm_id", "date_on").agg(F.sum("held").alias("held"), *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in movements))
    )
    by_day = Window.partitionBy("nm_id").orderBy("date_on")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    snapshots = days.select(
        "nm_id", "date_on", "held", *(F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(m) for m in movements)
    ).where("held IS NOT NULL")
    return (
        snapshots.select(
            "nm_id", "date_on", F.lag("date_on").over(by_day).alias("previous_on"), F.lag("held").over(by_day).alias("opening"),
            F.col("held").alias("closing"), *((F.col(m) - F.lag(m).over(by_day)).alias(m) for m in movements),
        )
        .where("previous_on IS NOT NULL")
        .withColumn("unexplained", F.expr("closing - opening - received + sold - returned"))
    )


# --------------------------------------------------------------------------
# The same views in plain SQL over the landed tables (DuckDB dialect).
# --------------------------------------------------------------------------

def _stocks_daily_sql() -> str:
    from sellerlens.operators.loaders import STORED_STOCKS_SQL

    return f"""
WITH supplier_stocks AS ({STORED_STOCKS_SQL})
SELECT date_receiving, nm_id, CAST(sum(quantity) AS BIGINT) AS summ,
       CAST(sum(in_way_to_client) AS BIGINT) AS in_way_to_client,
       CAST(sum(in_way_from_client) AS BIGINT) AS in_way_from_client,
       CAST(sum(quantity_full) AS BIGINT) AS quantity_full
FROM supplier_stocks GROUP BY date_receiving, nm_id
"""


def _fbs_stocks_daily_sql() -> str:
    from sellerlens.operators.catalog import LATEST_CARD_BY_BARCODE_SQL
    from sellerlens.operators.loaders import STORED_FBS_STOCKS_SQL

    return f"""
WITH stat_stocks_fbs AS ({STORED_FBS_STOCKS_SQL}), owners AS ({LATEST_CARD_BY_BARCODE_SQL})
SELECT f.date_on, o.nm_id, CAST(sum(f.amount) AS BIGINT) AS quantity
FROM stat_stocks_fbs f LEFT JOIN owners o ON f.sku = o.barcode
WHERE f.amount > 0
GROUP BY f.date_on, o.nm_id
"""


def _replenishment_plan_sql() -> str:
    from sellerlens.operators.loaders import STORED_FBS_STOCKS_SQL, STORED_ORDERS_SQL, STORED_STOCKS_SQL

    return f"""
WITH supplier_orders AS ({STORED_ORDERS_SQL}), supplier_stocks AS ({STORED_STOCKS_SQL}),
stat_stocks_fbs AS ({STORED_FBS_STOCKS_SQL}),
ordered AS (
  SELECT warehouse_name, nm_id, barcode, count(*) AS units FROM supplier_orders
  WHERE is_cancel IS NOT TRUE AND CAST(date_on AS DATE) BETWEEN DATE '2024-08-12' AND DATE '2024-09-10'
    AND warehouse_name IN (SELECT warehouse_name FROM supplier_orders WHERE warehouse_type = '{MARKETPLACE_WAREHOUSE}')
  GROUP BY ALL
),
held AS (
  SELECT warehouse_name, nm_id, barcode, sum(quantity) AS units FROM supplier_stocks
  WHERE date_receiving = (SELECT max(date_receiving) FROM supplier_stocks WHERE date_receiving < DATE '2024-09-11')
  GROUP BY ALL
),
seller AS (
  SELECT sku AS barcode, sum(amount) AS units FROM stat_stocks_fbs
  WHERE amount > 0 AND date_on = (SELECT max(date_on) FROM stat_stocks_fbs WHERE date_on < DATE '2024-09-11')
  GROUP BY ALL
)
SELECT warehouse_name, nm_id, barcode, CAST(coalesce(o.units, 0) AS BIGINT) AS units_ordered,
       CAST(coalesce(h.units, 0) AS BIGINT) AS on_hand,
       CAST(greatest(coalesce(o.units, 0) - coalesce(h.units, 0), 0) AS BIGINT) AS to_send,
       CAST(coalesce(s.units, 0) AS BIGINT) AS seller_stock
FROM ordered o FULL JOIN held h USING (warehouse_name, nm_id, barcode) LEFT JOIN seller s USING (barcode)
WHERE warehouse_name IS NOT NULL AND nm_id IS NOT NULL AND barcode IS NOT NULL
"""


def _stock_balance_sql() -> str:
    from sellerlens.operators.loaders import STORED_ACCEPTANCE_SQL, STORED_SALES_SQL

    def movements(table: str, day: str, units: str) -> str:
        return f"""CAST(coalesce((
         SELECT sum({units}) FROM {table} m WHERE m.nm_id = d.nm_id AND m.{day} >= previous_on AND m.{day} < d.date_on
       ), 0) AS BIGINT)"""

    return f"""
WITH daily AS ({_stocks_daily_sql()}), acceptance AS ({STORED_ACCEPTANCE_SQL}),
sales AS (SELECT * FROM ({STORED_SALES_SQL}) WHERE warehouse_type = '{MARKETPLACE_WAREHOUSE}'),
days AS (
  SELECT nm_id, date_receiving AS date_on, lag(date_receiving) OVER product AS previous_on,
         lag(coalesce(quantity_full, 0)) OVER product AS opening, coalesce(quantity_full, 0) AS closing
  FROM daily WHERE nm_id IS NOT NULL AND date_receiving IS NOT NULL
  WINDOW product AS (PARTITION BY nm_id ORDER BY date_receiving)
), moved AS (
  SELECT *, {movements("acceptance", "shk_create_date_on", "m.count")} AS received,
         {movements("sales", "date_on", "CAST(m.sale_id LIKE 'S%' AS INT)")} AS sold,
         {movements("sales", "date_on", "CAST(m.sale_id LIKE 'R%' AS INT)")} AS returned
  FROM days d WHERE previous_on IS NOT NULL
)
SELECT *, closing - opening - received + sold - returned AS unexplained FROM moved
"""


STOCKS_DAILY_SQL = _stocks_daily_sql()
STOCK_BALANCE_SQL = _stock_balance_sql()
FBS_STOCKS_DAILY_SQL = _fbs_stocks_daily_sql()
REPLENISHMENT_PLAN_SQL = _replenishment_plan_sql()
