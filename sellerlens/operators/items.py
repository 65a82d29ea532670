"""Single ordered items: what they earned, what became of them and when they came back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.columns import money_sum
from sellerlens.operators.costs import MARKETPLACE_WAREHOUSE, RETURN_FEE, SELLER_TARIFF_PREFIX, SELLER_WAREHOUSE
from sellerlens.operators.orders import DEFAULT_AS_OF, latest_orders


def tariffs_in_force(tariffs: DataFrame, until: DataFrame) -> DataFrame:
    """Each warehouse's tariff on every day: the latest one fetched on or before it, however old.

    ``until`` has one row with the last day that is wanted. A tariff is repeated for the
    days until the next one of its warehouse, so that orders find theirs by an equality of
    warehouse and day: the join needs no range, and the table has warehouses x days rows.
    """
    next_day = F.lead("upload_at").over(Window.partitionBy("warehouse_name").orderBy("upload_at"))
    spans = tariffs.where(F.col("warehouse_name").isNotNull() & F.col("upload_at").isNotNull()).withColumn("next_day", next_day)
    last = F.coalesce(F.date_sub("next_day", 1), F.greatest("last_day", "upload_at"))
    return (
        spans.join(F.broadcast(until.toDF("last_day")))
        .withColumn("last", last)
        .where(F.col("last") >= F.col("upload_at"))
        .select(
            "warehouse_name", F.explode(F.sequence("upload_at", "last")).alias("day"), F.col("upload_at").alias("tariff_on"),
            F.col("box_delivery_base").alias("base"), F.col("box_delivery_liter").alias("liter"),
        )
    )


def item_earnings(orders: DataFrame, sales: DataFrame, volume: DataFrame, tariffs: DataFrame) -> DataFrame:
    """What each ordered item brought in after delivery, at the tariff in force on its order day.

    The payout is that of its sales less that of its returns. Items from the seller's own
    warehouses pay the mean of the tariffs whose names start with ``SELLER_TARIFF_PREFIX``,
    others that of their warehouse; a cancelled item pays the return fee on top. Without a
    tariff or a volume the cost and the earnings are NULL.
    """
    items = latest_orders(orders, ("srid", "nm_id", "date_on", "warehouse_name", "warehouse_type", "is_cancel")).where(
        F.col("srid").isNotNull()
    ).withColumn("ordered_on", F.to_date("date_on"))
    is_return = F.col("sale_id").startswith("R")
    paid = F.when(F.col("sale_id").startswith("S"), F.col("for_pay")).when(is_return, -F.abs("for_pay"))
    payouts = sales.where(F.col("srid").isNotNull()).groupBy(F.col("srid").alias("paid_srid")).agg(money_sum(paid).alias("payout"))
    daily = tariffs_in_force(tariffs, items.agg(F.max("ordered_on")))
    own = daily.where(F.col("warehouse_name").startswith(SELLER_TARIFF_PREFIX)).groupBy("day").agg(
        F.max("tariff_on").alias("tariff_on"), F.avg("base").alias("base"), F.avg("liter").alias("liter")
    )
    rates = daily.select(F.lit(MARKETPLACE_WAREHOUSE).alias("kind"), "warehouse_name", "day", "tariff_on", "base", "liter").unionByName(
        own.select(F.lit(SELLER_WAREHOUSE).alias("kind"), F.lit("").alias("warehouse_name"), "day", "tariff_on", "base", "liter")
    ).withColumnsRenamed({"kind": "rate_kind", "warehouse_name": "rate_name"})
    # Where the seller's own warehouse stands makes no difference.
    name = F.when(F.col("warehouse_type") == SELLER_WAREHOUSE, F.lit("")).otherwise(F.col("warehouse_name"))
    rated = (
        items.join(payouts, F.col("srid") == F.col("paid_srid"), "left")
        .join(volume.select(F.col("nm_id").alias("v_nm_id"), "volume_add_liter"), F.col("nm_id") == F.col("v_nm_id"), "left")
        .join(rates, (F.col("warehouse_type") == F.col("rate_kind")) & (name == F.col("rate_name")) & (F.col("ordered_on") == F.col("day")), "left")
    )
    fee = F.when(F.coalesce("is_cancel", F.lit(False)), F.lit(float(RETURN_FEE))).otherwise(0.0)
    cost = F.col("base") + F.col("liter") * F.col("volume_add_liter") + fee
    payout = F.coalesce("payout", F.lit(0.0))
    return rated.select(
        "srid", "nm_id", "ordered_on", "warehouse_name", "tariff_on", payout.alias("payout"), cost.alias("delivery_cost"),
        (payout - cost).alias("earned"),
    )


def return_timing(sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per category, the share of sold items that are kept for longer than so many days (Kaplan-Meier).

    An item that has not come back counts only for the days it has been sold, so recent
    sales neither raise nor lower the share. One row for each number of days after which
    an item of the category came back.
    """
    known = sales.where(F.col("srid").isNotNull() & (F.col("date_on") < F.lit(as_of).cast("timestamp_ntz")))
    first = F.struct("date_on", (-F.col("arrival_id")).alias("newest"))
    sold = known.where(F.col("sale_id").startswith("S")).groupBy("srid").agg(
        F.min_by(F.struct("subject", F.to_date("date_on").alias("sold_on")), first).alias("sale")
    ).select("srid", "sale.*")
    back = known.where(F.col("sale_id").startswith("R")).select("srid", F.to_date("date_on").alias("back_on"))
    returned = back.join(sold, "srid").where(F.col("back_on") >= F.col("sold_on")).groupBy("srid").agg(F.min("back_on").alias("back_on"))
    days = F.date_diff(F.coalesce("back_on", F.date_sub(F.lit(as_of), 1)), "sold_on")
    by_days = sold.join(returned, "srid", "left").groupBy("subject", days.alias("days")).agg(
        F.count("*").alias("items"), F.count("back_on").alias("returned")
    )
    later = Window.partitionBy("subject").orderBy(F.desc("days"))
    so_far = Window.partitionBy("subject").orderBy("days")
    rows = by_days.withColumn("at_risk", F.sum("items").over(later)).where(F.col("returned") > 0)
    return rows.select("subject", "days", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far).alias("kept_share"))


# -- what has become of each item, from whatever orders and sales have landed --------------

def item_facts(landed: DataFrame) -> DataFrame:
    """What a batch of landed orders or sales says of each item; facts of several batches can be merged.

    Every fact comes with the arrival that it was taken from. NULL ids keep a row, which
    only says how far the landings go.
    """
    arrival = F.col("arrival_id")
    if "sale_id" in landed.columns:
        facts = {"sold": F.struct("nm_id")}
        kinds = {"bought": "S", "returned": "R"}
        seen = {"sold": arrival} | {fact: F.when(F.col("sale_id").startswith(kind), arrival) for fact, kind in kinds.items()}
        facts |= {fact: F.struct(F.col("date").alias("at")) for fact in kinds}
    else:
        facts, seen = {"ordered": F.struct("nm_id", F.col("date").alias("at"), "is_cancel")}, {"ordered": arrival}
    latest = landed.groupBy("srid").agg(
        F.max("loaded_at").alias("loaded_at"),
        *(F.max(when).alias(f"{fact}_arrival") for fact, when in seen.items()),
        *(F.max_by(facts[fact], when).alias(fact) for fact, when in seen.items()),
    )
    missing = {name: F.lit(None).cast(kind) for name, kind in FACTS.items() if name not in latest.columns}
    return latest.withColumns(missing).select(*(F.col(name).cast(kind).alias(name) for name, kind in FACTS.items()))


FACTS = {
    "srid": "string", "loaded_at": "timestamp_ntz",
    "ordered_arrival": "bigint", "ordered": "struct<nm_id:bigint,at:timestamp_ntz,is_cancel:boolean>",
    "sold_arrival": "bigint", "sold": "struct<nm_id:bigint>",
    "bought_arrival": "bigint", "bought": "struct<at:timestamp_ntz>",
    "returned_arrival": "bigint", "returned": "struct<at:timestamp_ntz>",
}


def item_status(facts: DataFrame, overdue_days: int = 30) -> DataFrame:
    """Whether each item is returned, bought, cancelled, overdue or open, by the latest facts of all batches.

    An item is overdue once nothing has become of it for ``overdue_days`` days before the
    latest landing, so it gets there without a row of its own.
    """

    def latest(fact: str) -> Column:
        return F.max_by(fact, f"{fact}_arrival").alias(fact)

    items = facts.where(F.col("srid").isNotNull()).groupBy("srid").agg(*(latest(f) for f in ("ordered", "sold", "bought", "returned")))
    now = facts.agg(F.max("loaded_at").alias("now"))  # one row
    ordered_at = F.col("ordered.at")
    status = (
        F.when(F.col("returned").isNotNull(), "returned")
        .when(F.col("bought").isNotNull(), "bought")
        .when(F.col("ordered.is_cancel"), "cancelled")
        .when(ordered_at < F.col("now") - F.make_dt_interval(F.lit(overdue_days)), "overdue")
        .otherwise("open")
    )
    nm_id = F.when(F.col("ordered").isNotNull(), F.col("ordered.nm_id")).otherwise(F.col("sold.nm_id"))
    return items.join(F.broadcast(now)).select(
        "srid", nm_id.alias("nm_id"), ordered_at.alias("ordered_at"), F.col("bought.at").alias("bought_at"),
        F.col("returned.at").alias("returned_at"), status.alias("status"),
    )


# --------------------------------------------------------------------------
# The same in plain SQL over the landed tables (DuckDB dialect).
# --------------------------------------------------------------------------

def _item_earnings_sql() -> str:
    from sellerlens.operators.catalog import PRODUCT_VOLUME_SQL
    from sellerlens.operators.loaders import STORED_BOX_TARIFFS_SQL, STORED_ORDERS_SQL, STORED_SALES_SQL

    return f"""
WITH orders AS ({STORED_ORDERS_SQL}), sales AS ({STORED_SALES_SQL}), tariffs AS ({STORED_BOX_TARIFFS_SQL}),
volume AS ({PRODUCT_VOLUME_SQL}),
items AS (
  SELECT *, CAST(date_on AS DATE) AS ordered_on FROM orders WHERE srid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY srid ORDER BY last_change_date_on DESC NULLS FIRST, arrival_id DESC) = 1
),
days AS (SELECT DISTINCT ordered_on FROM items WHERE ordered_on IS NOT NULL),
rates AS (
  SELECT d.ordered_on, t.warehouse_name, t.upload_at, t.box_delivery_base AS base, t.box_delivery_liter AS liter
  FROM days d JOIN tariffs t ON t.upload_at <= d.ordered_on
  QUALIFY row_number() OVER (PARTITION BY d.ordered_on, t.warehouse_name ORDER BY t.upload_at DESC) = 1
),
own AS (
  SELECT ordered_on, max(upload_at) AS upload_at, avg(base) AS base, avg(liter) AS liter
  FROM rates WHERE warehouse_name LIKE '{SELLER_TARIFF_PREFIX}%' GROUP BY ordered_on
),
paid AS (
  SELECT srid, sum(CASE WHEN sale_id LIKE 'S%' THEN for_pay WHEN sale_id LIKE 'R%' THEN -abs(for_pay) END) AS payout
  FROM sales GROUP BY srid
),
costed AS (
  SELECT i.srid, i.nm_id, i.ordered_on, i.warehouse_name, coalesce(r.upload_at, o.upload_at) AS tariff_on,
         coalesce(p.payout, 0) AS payout,
         coalesce(r.base, o.base) + coalesce(r.liter, o.liter) * v.volume_add_liter
           + CASE WHEN i.is_cancel THEN {RETURN_FEE} ELSE 0 END AS delivery_cost
  FROM items i
  LEFT JOIN rates r ON i.warehouse_type = '{MARKETPLACE_WAREHOUSE}' AND r.warehouse_name = i.warehouse_name AND r.ordered_on = i.ordered_on
  LEFT JOIN own o ON i.warehouse_type = '{SELLER_WAREHOUSE}' AND o.ordered_on = i.ordered_on
  LEFT JOIN volume v ON v.nm_id = i.nm_id
  LEFT JOIN paid p ON p.srid = i.srid
)
SELECT *, payout - delivery_cost AS earned FROM costed
"""


def _return_timing_sql() -> str:
    from sellerlens.operators.loaders import STORED_SALES_SQL

    return f"""
WITH sales AS (SELECT * FROM ({STORED_SALES_SQL}) WHERE srid IS NOT NULL AND date_on < DATE '{DEFAULT_AS_OF}'),
sold AS (
  SELECT srid, subject, CAST(date_on AS DATE) AS sold_on FROM sales WHERE sale_id LIKE 'S%'
  QUALIFY row_number() OVER (PARTITION BY srid ORDER BY date_on, arrival_id DESC) = 1
),
items AS (
  SELECT s.srid, s.subject, s.sold_on, min(CAST(r.date_on AS DATE)) AS back_on
  FROM sold s LEFT JOIN sales r ON r.srid = s.srid AND r.sale_id LIKE 'R%' AND CAST(r.date_on AS DATE) >= s.sold_on
  GROUP BY ALL
),
timed AS (SELECT subject, back_on, CAST(coalesce(back_on, DATE '{DEFAULT_AS_OF}' - 1) - sold_on AS INT) AS days FROM items),
steps AS (
  SELECT a.subject, a.days, (SELECT count(*) FROM timed b WHERE b.subject IS NOT DISTINCT FROM a.subject AND b.days >= a.days) AS at_risk,
         count(*) AS returned
  FROM timed a WHERE back_on IS NOT NULL GROUP BY a.subject, a.days
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY subject ORDER BY days) AS kept_share FROM steps
"""


ITEM_EARNINGS_SQL = _item_earnings_sql()
RETURN_TIMING_SQL = _return_timing_sql()
LIVE_ITEM_STATUS_SQL = """
WITH orders AS (
  SELECT * FROM order_feed WHERE srid IS NOT NULL QUALIFY row_number() OVER (PARTITION BY srid ORDER BY arrival_id DESC) = 1
),
sales AS (
  SELECT srid, arg_max(row(nm_id), arrival_id) AS product,
         arg_max(row(date), arrival_id) FILTER (sale_id LIKE 'S%') AS bought,
         arg_max(row(date), arrival_id) FILTER (sale_id LIKE 'R%') AS returned
  FROM sale_feed WHERE srid IS NOT NULL GROUP BY srid
),
now AS (SELECT max(loaded_at) AS at FROM (SELECT loaded_at FROM order_feed UNION ALL SELECT loaded_at FROM sale_feed))
SELECT srid, CASE WHEN o.arrival_id IS NOT NULL THEN o.nm_id ELSE s.product[1] END AS nm_id, o.date AS ordered_at,
       s.bought[1] AS bought_at, s.returned[1] AS returned_at,
       CASE WHEN s.returned IS NOT NULL THEN 'returned' WHEN s.bought IS NOT NULL THEN 'bought'
            WHEN o.is_cancel THEN 'cancelled' WHEN o.date < now.at - INTERVAL 30 DAY THEN 'overdue' ELSE 'open' END AS status
FROM orders o FULL JOIN sales s USING (srid) CROSS JOIN now
"""
