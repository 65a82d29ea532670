"""Demand for products: what it will be, what was lost without stock, and how it reacts to price."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.operators.orders import DEFAULT_AS_OF, latest_orders


def stockout_losses(stocks: DataFrame, fbs_stocks: DataFrame, outcomes: DataFrame, pace_days: int = 14) -> DataFrame:
    """When each product was out of stock, for how long, and how many orders that probably cost.

    Days are those of the marketplace snapshots. Stock is that of marketplace and seller
    warehouses together, and 0 where neither names the product. A spell is a run of
    snapshot days without stock after the first day with some. It would have seen orders at
    the pace of the last ``pace_days`` days with stock; those that came all the same are
    taken off.
    """
    per_day = stocks.select("nm_id", F.col("date_receiving").alias("day"), F.col("summ").alias("stock"), F.lit(0).alias("orders"))
    parts = per_day.unionByName(
        fbs_stocks.select("nm_id", F.col("date_on").alias("day"), F.col("quantity").alias("stock"), F.lit(0).alias("orders"))
    ).unionByName(outcomes.select("nm_id", F.col("date_on").alias("day"), F.lit(0).alias("stock"), F.col("count_orders").alias("orders")))
    seen = parts.where(F.col("nm_id").isNotNull()).groupBy("nm_id", "day").agg(
        F.coalesce(F.sum("stock"), F.lit(0)).alias("stock"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders")
    )
    snapshots = stocks.select(F.col("date_receiving").alias("day")).where("day IS NOT NULL").distinct()
    calendar = snapshots.agg(F.array_sort(F.collect_set("day")).alias("days"))  # one row
    first = seen.where("stock > 0").join(F.broadcast(snapshots), "day", "left_semi").groupBy("nm_id").agg(F.min("day").alias("first_day"))
    days = (
        first.join(F.broadcast(calendar))
        .select("nm_id", F.explode(F.filter("days", lambda day: day >= F.col("first_day"))).alias("day"), F.array_max("days").alias("last_snapshot"))
        .join(seen, ["nm_id", "day"], "left")
        .select("nm_id", "day", "last_snapshot", F.coalesce("stock", F.lit(0)).alias("stock"), F.coalesce("orders", F.lit(0)).alias("orders"))
    )
    in_stock = F.col("stock") > 0
    # Days with stock are numbered; a day without takes the number of the last one before it, which names its spell.
    numbered = days.withColumn("number", F.count(F.when(in_stock, 1)).over(Window.partitionBy("nm_id").orderBy("day")))
    recent = Window.partitionBy("nm_id").orderBy("number").rangeBetween(1 - pace_days, 0)
    paced = numbered.withColumn("pace", F.avg(F.when(in_stock, F.col("orders"))).over(recent))
    spells = paced.where(~in_stock).groupBy("nm_id", "number").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days_out"),
        F.max(F.col("day") == F.col("last_snapshot")).alias("ongoing"), F.max("pace").alias("pace"), F.sum("orders").alias("orders"),
    )
    lost = F.greatest(F.col("pace") * F.col("days_out") - F.col("orders"), F.lit(0.0))
    return spells.select("nm_id", "first_day", "last_day", "days_out", "ongoing", "pace", lost.alias("lost_units"))


def demand_forecast(
    outcomes: DataFrame, as_of: dt.date = DEFAULT_AS_OF, horizon: int = 14, level_days: int = 28, pattern_days: int = 56,
    pattern_weight: float = 8.0,
) -> DataFrame:
    """Expected orders per product and day from ``as_of`` on, beside a test of the model on the days before.

    A product's level is its mean over the last ``level_days`` days; its weekday pattern is
    that of the last ``pattern_days`` days. A weekday mean rests on few days, so it is drawn
    towards the level as if ``pattern_weight`` (above 0) more days had shown no pattern. The forecasts
    for the last ``horizon`` days (``held_back``) come from the days before them alone.
    """
    units = (
        outcomes.where(F.col("nm_id").isNotNull() & (F.col("date_on") < F.lit(as_of)) & (F.col("count_orders") > 0))
        .groupBy("nm_id", F.col("date_on").alias("day")).agg(F.sum("count_orders").alias("units"))
    )
    origins = F.array(F.lit(as_of - dt.timedelta(days=horizon)), F.lit(as_of))

    def weekday(day: Column) -> Column:
        return F.weekday(day)

    def sum_of(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("units"))), F.lit(0)).cast("double")

    age = F.date_diff("origin", "day")  # 1 for the last day that may be used
    learned = (
        units.select("nm_id", "day", "units", F.explode(origins).alias("origin"))
        .where(age.between(1, max(level_days, pattern_days)))
        .groupBy("nm_id", "origin")
        .agg(
            sum_of(age <= level_days).alias("in_level"),
            sum_of(age <= pattern_days).alias("in_pattern"),
            F.array(*(sum_of((age <= pattern_days) & (weekday(F.col("day")) == i)) for i in range(7))).alias("by_weekday"),
        )
    )
    products = units.groupBy("nm_id").agg(F.min("day").alias("first_day"))
    days = products.select("nm_id", "first_day", F.explode(origins).alias("origin")).select(
        "*", F.explode(F.sequence("origin", F.date_add("origin", horizon - 1))).alias("day")
    )
    known = F.date_diff("origin", "first_day")  # days since the product was first ordered
    of_level, of_pattern = (F.least(known, F.lit(n)) for n in (level_days, pattern_days))
    # The same weekday lies 1 to 7 days before the origin, and every 7 days before that.
    same_days = F.greatest(F.floor((of_pattern - F.pmod(F.date_diff("origin", "day") - 1, F.lit(7)) - 1) / 7) + 1, F.lit(0))
    level = F.when(of_level > 0, F.col("in_level") / of_level).otherwise(0.0)
    mean = F.when(of_pattern > 0, F.col("in_pattern") / of_pattern).otherwise(0.0)
    of_day = F.get("by_weekday", weekday(F.col("day")))
    factor = F.when(mean > 0, (of_day + pattern_weight * mean) / (same_days + pattern_weight) / mean).otherwise(1.0)
    held_back = F.col("origin") < F.lit(as_of)
    return (
        days.join(learned, ["nm_id", "origin"], "left")
        .join(units, ["nm_id", "day"], "left")
        .select(
            "nm_id", "day", held_back.alias("held_back"), F.when(held_back, F.coalesce("units", F.lit(0))).alias("units"),
            F.coalesce(level * factor, F.lit(0.0)).alias("forecast"),
        )
    )


def price_elasticity(orders: DataFrame, least_change: float = 1.001) -> DataFrame:
    """How strongly weekly orders react to price in each category, comparing every product only with itself.

    A regression of the logarithm of a product's weekly orders on that of its mean price,
    both less the product's own means. An elasticity of -2 means that a price 1 % higher
    goes with 2 % fewer orders. Weeks that the orders cover only in part are left out, and
    products whose price hardly changed.
    """
    items = latest_orders(orders, ("srid", "nm_id", "date_on", "subject", "price_with_disc")).where(
        "srid IS NOT NULL AND nm_id IS NOT NULL AND price_with_disc > 0 AND date_on IS NOT NULL"
    ).withColumn("day", F.to_date("date_on"))
    range_ = items.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))  # one row
    weeks = items.groupBy("subject", "nm_id", F.trunc("day", "week").alias("week")).agg(
        F.log(F.count("*")).alias("y"), F.avg("price_with_disc").alias("price")
    )
    whole = weeks.join(F.broadcast(range_)).where("week >= first_day AND date_add(week, 6) <= last_day")
    product = Window.partitionBy("subject", "nm_id")
    points = whole.withColumns({"least": F.min("price").over(product), "greatest": F.max("price").over(product), "x": F.log("price")}).where(
        F.col("greatest") >= least_change * F.col("least")
    )
    apart = points.select(
        "subject", "nm_id", (F.col("x") - F.avg("x").over(product)).alias("dx"), (F.col("y") - F.avg("y").over(product)).alias("dy")
    )
    # Sums of products merge, so a category with many products is reduced before the shuffle.
    by_product = apart.groupBy("subject", "nm_id").agg(
        F.count("*").alias("points"), F.sum(F.col("dx") * F.col("dx")).alias("xx"),
        F.sum(F.col("dx") * F.col("dy")).alias("xy"), F.sum(F.col("dy") * F.col("dy")).alias("yy"),
    )
    sums = by_product.groupBy("subject").agg(F.count("*").alias("products"), *(F.sum(c).alias(c) for c in ("points", "xx", "xy", "yy")))
    elasticity, free = F.col("xy") / F.col("xx"), F.col("points") - F.col("products") - 1
    # Rounding can leave a perfect fit with a sum just below 0.
    rest = F.greatest(F.col("yy") - elasticity * F.col("xy"), F.lit(0.0))
    error = F.when(free > 0, F.sqrt(rest / free / F.col("xx")))
    return sums.select("subject", "products", "points", elasticity.alias("elasticity"), error.alias("standard_error"))


# --------------------------------------------------------------------------
# The same in plain SQL over the landed tables (DuckDB dialect).
# --------------------------------------------------------------------------

def _price_elasticity_sql() -> str:
    from sellerlens.operators.loaders import STORED_ORDERS_SQL

    return f"""
WITH items AS (
  SELECT *, CAST(date_on AS DATE) AS day FROM (
    SELECT * FROM ({STORED_ORDERS_SQL}) WHERE srid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY srid ORDER BY last_change_date_on DESC NULLS FIRST, arrival_id DESC) = 1
  ) WHERE nm_id IS NOT NULL AND price_with_disc > 0 AND date_on IS NOT NULL
),
ends AS (SELECT min(day) AS first_day, max(day) AS last_day FROM items),
weeks AS (
  SELECT subject, nm_id, date_trunc('week', day) AS week, ln(count(*)) AS y, avg(price_with_disc) AS price, ln(avg(price_with_disc)) AS x
  FROM items GROUP BY subject, nm_id, date_trunc('week', day)
),
points AS (SELECT w.* FROM weeks w, ends WHERE week >= first_day AND week + INTERVAL 6 DAY <= last_day),
moved AS (SELECT * FROM points QUALIFY max(price) OVER (PARTITION BY subject, nm_id) >= 1.001 * min(price) OVER (PARTITION BY subject, nm_id)),
apart AS (
  SELECT subject, nm_id, x - avg(x) OVER (PARTITION BY subject, nm_id) AS dx, y - avg(y) OVER (PARTITION BY subject, nm_id) AS dy FROM moved
),
slopes AS (SELECT subject, count(DISTINCT nm_id) AS products, count(*) AS points, sum(dx * dy) / sum(dx * dx) AS elasticity FROM apart GROUP BY subject)
SELECT s.subject, s.products, s.points, s.elasticity,
       CASE WHEN s.points - s.products - 1 > 0
            THEN sqrt(sum((a.dy - s.elasticity * a.dx) ** 2) / (s.points - s.products - 1) / sum(a.dx ** 2)) END AS standard_error
FROM slopes s JOIN apart a ON a.subject IS NOT DISTINCT FROM s.subject
GROUP BY s.subject, s.products, s.points, s.elasticity
"""


def _stockout_losses_sql() -> str:
    from sellerlens.operators.orders import ORDER_OUTCOMES_SQL
    from sellerlens.operators.stocks import FBS_STOCKS_DAILY_SQL, STOCKS_DAILY_SQL

    return f"""
WITH stocks AS ({STOCKS_DAILY_SQL}), fbs AS ({FBS_STOCKS_DAILY_SQL}), outcomes AS ({ORDER_OUTCOMES_SQL}),
days AS (SELECT DISTINCT date_receiving AS day FROM stocks WHERE date_receiving IS NOT NULL),
products AS (SELECT nm_id FROM stocks UNION SELECT nm_id FROM fbs),
grid AS (
  SELECT p.nm_id, d.day, coalesce(s.summ, 0) + coalesce(f.quantity, 0) AS stock, coalesce(o.count_orders, 0) AS orders
  FROM products p CROSS JOIN days d
  LEFT JOIN stocks s ON s.nm_id = p.nm_id AND s.date_receiving = d.day
  LEFT JOIN fbs f ON f.nm_id = p.nm_id AND f.date_on = d.day
  LEFT JOIN outcomes o ON o.nm_id = p.nm_id AND o.date_on = d.day
  WHERE p.nm_id IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (stock > 0) OVER (PARTITION BY nm_id ORDER BY day) AS number FROM grid),
spells AS (
  SELECT nm_id, number, min(day) AS first_day, max(day) AS last_day, count(*) AS days_out,
         max(day) = (SELECT max(day) FROM days) AS ongoing, sum(orders) AS orders
  FROM numbered WHERE stock <= 0 AND number > 0 GROUP BY nm_id, number
),
paced AS (
  SELECT s.*, (SELECT avg(n.orders) FROM numbered n WHERE n.nm_id = s.nm_id AND n.stock > 0 AND n.number BETWEEN s.number - 13 AND s.number) AS pace
  FROM spells s
)
SELECT nm_id, first_day, last_day, days_out, ongoing, pace, greatest(pace * days_out - orders, 0) AS lost_units FROM paced
"""


PRICE_ELASTICITY_SQL = _price_elasticity_sql()
STOCKOUT_LOSSES_SQL = _stockout_losses_sql()
