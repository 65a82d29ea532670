"""Order views: outcomes of ordered items, per warehouse, and buyout (redemption) rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.columns import newest_first_key
from sellerlens.functions.latest import keep_latest

# Orders from this moment on count in the warehouse view.
WAREHOUSE_CUTOFF = dt.datetime(2024, 8, 1)
# Default report date: the day after the last load.
DEFAULT_AS_OF = dt.date(2024, 9, 11)

_MONEY = "decimal(38,10)"


def _dsum(c: Column) -> Column:
    """Exact money sum (decimal), so results do not depend on row order."""
    return F.sum(c.cast(_MONEY))


ORDER_COLUMNS = ("srid", "date_on", "nm_id", "price_with_disc", "finished_price", "is_cancel")


def latest_orders(orders: DataFrame, columns: tuple[str, ...] = ORDER_COLUMNS) -> DataFrame:
    """Current version of every ordered item: per srid (NULL one group), latest change wins."""
    return keep_latest(
        orders,
        ["srid"],
        (newest_first_key("last_change_date_on"), "arrival_id"),
        columns,
    )


def latest_sales(sales: DataFrame, prefix: str) -> DataFrame:
    """Current version of every sale ('S') or return ('R') row per (sale_id, srid)."""
    return keep_latest(
        sales.where(F.col("sale_id").startswith(prefix)),
        ["sale_id", "srid"],
        (newest_first_key("last_change_date_at"), "arrival_id"),
        ("srid", "price_with_disc", "finished_price"),
    )


ORDER_OUTCOME_COLUMNS = (
    "date_on", "nm_id", "count_orders", "sum_orders", "count_cancel_orders", "sum_cancel_orders",
    "count_sales", "sum_sales", "count_return_sales", "sum_return_sales", "count_item_in_way",
    "sum_item_in_way", "sum_orders_after_spp", "sum_sales_after_spp",
)


def order_outcomes(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Orders, cancellations, sales, returns and items in transit, attributed to the order date.

    Each current order is repeated once per combination of its current sale
    and return rows, and every figure runs over these combined rows.
    """
    o = latest_orders(orders)
    s = latest_sales(sales, "S").select(
        F.col("srid").alias("s_srid"), F.col("price_with_disc").alias("s_price"),
        F.col("finished_price").alias("s_finished"),
    )
    r = latest_sales(sales, "R").select(
        F.col("srid").alias("r_srid"), F.col("price_with_disc").alias("r_price"),
        F.col("finished_price").alias("r_finished"),
    )
    rows = o.join(s, o.srid == s.s_srid, "left").join(r, o.srid == r.r_srid, "left")
    cancel = F.coalesce(F.col("is_cancel"), F.lit(False))
    zero = F.lit(0).cast(_MONEY)
    agg = rows.groupBy("nm_id", F.to_date("date_on").alias("date_on")).agg(
        F.count("srid").alias("count_orders"),
        _dsum(F.col("price_with_disc")).alias("sum_orders"),
        F.count(F.when(cancel, F.col("srid"))).alias("count_cancel_orders"),
        _dsum(F.when(cancel, F.col("price_with_disc")).otherwise(zero)).alias("sum_cancel_orders"),
        F.count("s_srid").alias("count_sales"),
        F.coalesce(_dsum(F.col("s_price")), zero).alias("sum_sales"),
        F.count("r_srid").alias("count_return_sales"),
        F.coalesce(_dsum(F.col("r_price")), zero).alias("sum_return_sales"),
        _dsum(F.col("finished_price")).alias("sum_orders_after_spp"),
        _dsum(F.coalesce(F.col("s_finished"), F.lit(0.0)).cast(_MONEY)
              - F.coalesce(F.col("r_finished"), F.lit(0.0)).cast(_MONEY)).alias("sum_sales_after_spp"),
    )
    money = ("sum_orders", "sum_cancel_orders", "sum_sales", "sum_return_sales", "sum_item_in_way",
             "sum_orders_after_spp", "sum_sales_after_spp")
    agg = agg.withColumns(
        {
            "count_item_in_way": F.col("count_orders") - F.col("count_sales") - F.col("count_cancel_orders"),
            "sum_item_in_way": F.col("sum_orders") - F.col("sum_sales") - F.col("sum_cancel_orders"),
        }
    )
    return agg.select(
        *[F.col(c).cast("double").alias(c) if c in money else F.col(c) for c in ORDER_OUTCOME_COLUMNS]
    )


WAREHOUSE_OUTCOME_KEYS = ("date", "supplierarticle", "nm_id", "warehouse_name", "warehouse_type")


def warehouse_outcomes(orders: DataFrame, sales: DataFrame, cutoff: dt.datetime = WAREHOUSE_CUTOFF) -> DataFrame:
    """Distinct ordered, cancelled, sold and returned items per order day, article, product and warehouse.

    Every stored order version from ``cutoff`` on counts; an item with any
    sales row (a sale or a return) counts as sold. Sales are reduced to two
    flags per item before the join, and items to one row per group before
    counting, so the distinct counts need no row expansion.
    """
    flags = (
        sales.where(F.col("srid").isNotNull())
        .groupBy("srid")
        .agg(F.coalesce(F.max(F.col("sale_id").startswith("R")), F.lit(False)).alias("has_return"))
        .withColumn("has_sale", F.lit(True))
    )
    o = orders.where(F.col("date_on") >= F.lit(cutoff).cast("timestamp_ntz")).select(
        F.to_date("date_on").alias("date"),
        F.trim(F.lower(F.col("supplier_article"))).alias("supplierarticle"),
        "nm_id", "warehouse_name", "warehouse_type", "srid", "is_cancel",
    )
    items = (
        o.join(flags, "srid", "left")
        .groupBy(*WAREHOUSE_OUTCOME_KEYS, "srid")
        .agg(
            F.coalesce(F.max("is_cancel"), F.lit(False)).alias("cancelled"),
            F.coalesce(F.max("has_sale"), F.lit(False)).alias("sold"),
            F.coalesce(F.max("has_return"), F.lit(False)).alias("returned"),
        )
    )
    return items.groupBy(*WAREHOUSE_OUTCOME_KEYS).agg(
        F.count("srid").alias("count_orders"),
        F.count(F.when(F.col("cancelled"), F.col("srid"))).alias("count_cancel_orders"),
        F.count(F.when(F.col("sold"), F.col("srid"))).alias("count_sales"),
        F.count(F.when(F.col("returned"), F.col("srid"))).alias("count_return_sales"),
    )


def returns_by_warehouse(warehouse_rows: DataFrame) -> DataFrame:
    """Per week (from Monday) and warehouse, the shares of ordered items that were cancelled and returned.

    Both count in the week of their order. The first and the last week may be incomplete.
    """
    counts = ("count_orders", "count_cancel_orders", "count_return_sales")
    weeks = warehouse_rows.groupBy(F.trunc("date", "week").alias("week_start"), "warehouse_name").agg(
        *[F.sum(c).alias(c) for c in counts]
    )

    def share(part: str) -> Column:
        return F.try_divide(F.col(part).cast("double"), F.col("count_orders").cast("double"))

    return weeks.select(
        "week_start", "warehouse_name", *counts,
        share("count_cancel_orders").alias("cancel_share"), share("count_return_sales").alias("return_share"),
    )


def redemption_lagged(warehouse_rows: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per product, (sales - returns) / orders over as_of - 37 to as_of - 7 days, both included."""
    start = F.date_sub(F.lit(as_of), 37)
    end = F.date_sub(F.lit(as_of), 7)
    return (
        warehouse_rows.where(F.col("date").between(start, end))
        .groupBy("nm_id")
        .agg(
            F.try_divide(
                (F.sum("count_sales") - F.sum("count_return_sales")).cast("double"),
                F.sum("count_orders").cast("double"),
            ).alias("redemption_percentage")
        )
    )


def redemption_rolling(outcomes: DataFrame, days: int = 14) -> DataFrame:
    """Per product and order day, sold / (sold + cancelled) over that day and the ``days`` before.

    Only days with orders count; a row whose window holds none is dropped.
    A range window over the day number replaces a self-join on the date
    range, so each product's days are read once, in order.
    """
    w = Window.partitionBy("nm_id").orderBy(F.unix_date("date_on")).rangeBetween(-days, 0)
    active = F.col("count_orders") > 0
    sold = F.sum(F.when(active, F.col("count_sales"))).over(w)
    cancelled = F.sum(F.when(active, F.col("count_cancel_orders"))).over(w)
    n_active = F.count(F.when(active, F.lit(1))).over(w)
    framed = outcomes.where(F.col("nm_id").isNotNull()).select(
        "date_on", "nm_id", sold.alias("s"), cancelled.alias("c"), n_active.alias("n")
    )
    ratio = F.round(
        F.col("s").cast("decimal(20,0)") / (F.col("s") + F.col("c")).cast("decimal(20,0)"), 3
    ).cast("double")
    return framed.where(F.col("n") > 0).select(
        "date_on", "nm_id",
        F.when(F.col("s") == 0, F.lit(0.0)).otherwise(ratio).alias("redemption_percentage"),
    )


# --------------------------------------------------------------------------
# The same views in plain SQL over the landed tables (DuckDB dialect).
# --------------------------------------------------------------------------

def _stored_tables_sql() -> str:
    from sellerlens.operators.loaders import STORED_ORDERS_SQL, STORED_SALES_SQL

    return f"supplier_orders AS ({STORED_ORDERS_SQL}), supplier_sales AS ({STORED_SALES_SQL})"


_ORDER_OUTCOMES_BODY = """
o AS (SELECT * FROM supplier_orders
      QUALIFY row_number() OVER (PARTITION BY srid ORDER BY last_change_date_on DESC NULLS FIRST,
                                                            arrival_id DESC) = 1),
s AS (SELECT * FROM supplier_sales WHERE sale_id LIKE 'S%'
      QUALIFY row_number() OVER (PARTITION BY sale_id, srid ORDER BY last_change_date_at DESC NULLS FIRST,
                                                                     arrival_id DESC) = 1),
r AS (SELECT * FROM supplier_sales WHERE sale_id LIKE 'R%'
      QUALIFY row_number() OVER (PARTITION BY sale_id, srid ORDER BY last_change_date_at DESC NULLS FIRST,
                                                                     arrival_id DESC) = 1),
sums AS (
  SELECT CAST(o.date_on AS DATE) AS date_on, o.nm_id,
         count(o.srid) AS count_orders,
         sum(CAST(o.price_with_disc AS DECIMAL(38,10))) AS sum_orders,
         count(CASE WHEN o.is_cancel THEN o.srid END) AS count_cancel_orders,
         sum(CASE WHEN o.is_cancel THEN CAST(o.price_with_disc AS DECIMAL(38,10)) ELSE 0 END) AS sum_cancel_orders,
         count(s.srid) AS count_sales,
         coalesce(sum(CAST(s.price_with_disc AS DECIMAL(38,10))), 0) AS sum_sales,
         count(r.srid) AS count_return_sales,
         coalesce(sum(CAST(r.price_with_disc AS DECIMAL(38,10))), 0) AS sum_return_sales,
         sum(CAST(o.finished_price AS DECIMAL(38,10))) AS sum_orders_after_spp,
         sum(CAST(coalesce(s.finished_price, 0) AS DECIMAL(38,10))
             - CAST(coalesce(r.finished_price, 0) AS DECIMAL(38,10))) AS sum_sales_after_spp
  FROM o LEFT JOIN s ON o.srid = s.srid LEFT JOIN r ON o.srid = r.srid
  GROUP BY CAST(o.date_on AS DATE), o.nm_id
)
"""

_ORDER_OUTCOMES_SELECT = """
SELECT date_on, nm_id, count_orders, CAST(sum_orders AS DOUBLE) AS sum_orders, count_cancel_orders,
       CAST(sum_cancel_orders AS DOUBLE) AS sum_cancel_orders, count_sales, CAST(sum_sales AS DOUBLE) AS sum_sales,
       count_return_sales, CAST(sum_return_sales AS DOUBLE) AS sum_return_sales,
       count_orders - count_sales - count_cancel_orders AS count_item_in_way,
       CAST(sum_orders - sum_sales - sum_cancel_orders AS DOUBLE) AS sum_item_in_way,
       CAST(sum_orders_after_spp AS DOUBLE) AS sum_orders_after_spp,
       CAST(sum_sales_after_spp AS DOUBLE) AS sum_sales_after_spp
FROM sums
"""

ORDER_OUTCOMES_SQL = f"WITH {_stored_tables_sql()}, {_ORDER_OUTCOMES_BODY} {_ORDER_OUTCOMES_SELECT}"

_WAREHOUSE_OUTCOMES_BODY = """
wo AS (
  SELECT CAST(o.date_on AS DATE) AS date, trim(lower(o.supplier_article)) AS supplierarticle, o.nm_id,
         o.warehouse_name, o.warehouse_type,
         count(DISTINCT o.srid) AS count_orders,
         count(DISTINCT CASE WHEN o.is_cancel THEN o.srid END) AS count_cancel_orders,
         count(DISTINCT CASE WHEN s.srid IS NOT NULL THEN o.srid END) AS count_sales,
         count(DISTINCT CASE WHEN s.sale_id LIKE 'R%' THEN o.srid END) AS count_return_sales
  FROM supplier_orders o LEFT JOIN supplier_sales s ON o.srid = s.srid
  WHERE o.date_on >= TIMESTAMP '2024-08-01 00:00:00'
  GROUP BY CAST(o.date_on AS DATE), trim(lower(o.supplier_article)), o.nm_id, o.warehouse_name, o.warehouse_type
)
"""

WAREHOUSE_OUTCOMES_SQL = f"WITH {_stored_tables_sql()}, {_WAREHOUSE_OUTCOMES_BODY} SELECT * FROM wo"

RETURNS_BY_WAREHOUSE_SQL = f"""
WITH {_stored_tables_sql()}, {_WAREHOUSE_OUTCOMES_BODY},
weeks AS (
  SELECT CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start, warehouse_name,
         CAST(sum(count_orders) AS BIGINT) AS count_orders,
         CAST(sum(count_cancel_orders) AS BIGINT) AS count_cancel_orders,
         CAST(sum(count_return_sales) AS BIGINT) AS count_return_sales
  FROM wo GROUP BY ALL
)
SELECT *, count_cancel_orders / nullif(count_orders, 0) AS cancel_share,
       count_return_sales / nullif(count_orders, 0) AS return_share
FROM weeks
"""

REDEMPTION_LAGGED_SQL = f"""
WITH {_stored_tables_sql()}, {_WAREHOUSE_OUTCOMES_BODY}
SELECT nm_id,
       CASE WHEN sum(count_orders) = 0 THEN NULL
            ELSE CAST(sum(count_sales) - sum(count_return_sales) AS DOUBLE) / CAST(sum(count_orders) AS DOUBLE)
       END AS redemption_percentage
FROM wo
WHERE date BETWEEN DATE '2024-09-11' - INTERVAL 37 DAY AND DATE '2024-09-11' - INTERVAL 7 DAY
GROUP BY nm_id
"""

# Written as the self-join on the date range that the window replaces;
# rounding half up to 3 places is done in exact integer arithmetic.
REDEMPTION_ROLLING_SQL = f"""
WITH {_stored_tables_sql()}, {_ORDER_OUTCOMES_BODY}, oo AS ({_ORDER_OUTCOMES_SELECT}),
framed AS (
  SELECT d.date_on, d.nm_id, sum(s.count_sales) AS s, sum(s.count_sales) + sum(s.count_cancel_orders) AS t
  FROM oo d JOIN oo s
    ON s.nm_id = d.nm_id AND s.date_on BETWEEN d.date_on - INTERVAL 14 DAY AND d.date_on AND s.count_orders > 0
  WHERE d.nm_id IS NOT NULL
  GROUP BY d.date_on, d.nm_id
)
SELECT date_on, nm_id,
       CASE WHEN s = 0 THEN 0.0 ELSE CAST((2000 * s + t) // (2 * t) AS DOUBLE) / 1000 END AS redemption_percentage
FROM framed
"""
