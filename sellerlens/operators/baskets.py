"""Products that buyers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_products(orders: DataFrame) -> DataFrame:
    """Each product once per basket; orders without a basket number are left out."""
    return orders.where(F.col("nm_id").isNotNull() & F.col("g_number").rlike(r"\S")).select("g_number", "nm_id").distinct()


def bought_together(baskets: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Pairs of products that share at least ``min_baskets`` baskets, and how far beyond chance that is.

    ``share`` is the part of the first product's baskets that hold the other too,
    ``other_share`` the reverse; a ``lift`` of 2 means twice as many common baskets as two
    unrelated products would have. ``baskets`` is read several times and should be a stored
    table. Only products that stand in enough baskets themselves are paired, which leaves
    few pairs to count where most products are rare.
    """
    total = baskets.agg(F.count_distinct("g_number").alias("total"))  # one row
    counts = baskets.groupBy("nm_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_baskets)
    frequent = baskets.join(counts.select("nm_id"), "nm_id", "left_semi")
    other = frequent.select("g_number", F.col("nm_id").alias("other_nm_id"))
    pairs = (
        frequent.join(other, "g_number").where(F.col("nm_id") < F.col("other_nm_id"))
        .groupBy("nm_id", "other_nm_id").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= min_baskets)
    )
    n, other_n = F.col("n").cast("double"), F.col("other_n").cast("double")
    return (
        pairs.join(counts, "nm_id")
        .join(counts.toDF("other_nm_id", "other_n"), "other_nm_id")
        .join(F.broadcast(total))
        .select(
            "nm_id", "other_nm_id", "baskets", (F.col("baskets") / n).alias("share"), (F.col("baskets") / other_n).alias("other_share"),
            (F.col("baskets") * F.col("total") / (n * other_n)).alias("lift"),
        )
    )


def _bought_together_sql() -> str:
    from sellerlens.operators.loaders import STORED_ORDERS_SQL

    return f"""
WITH baskets AS (
  SELECT DISTINCT g_number, nm_id FROM ({STORED_ORDERS_SQL}) WHERE nm_id IS NOT NULL AND regexp_matches(g_number, '\\S')
),
counts AS (SELECT nm_id, count(*) AS n FROM baskets GROUP BY nm_id)
SELECT a.nm_id, b.nm_id AS other_nm_id, count(*) AS baskets, count(*) / any_value(m.n) AS share, count(*) / any_value(o.n) AS other_share,
       count(*) * (SELECT count(DISTINCT g_number) FROM baskets) / (any_value(m.n) * any_value(o.n)) AS lift
FROM baskets a JOIN baskets b ON a.g_number = b.g_number AND a.nm_id < b.nm_id
JOIN counts m ON m.nm_id = a.nm_id JOIN counts o ON o.nm_id = b.nm_id
GROUP BY a.nm_id, b.nm_id HAVING count(*) >= 5
"""


BOUGHT_TOGETHER_SQL = _bought_together_sql()
