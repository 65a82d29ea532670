"""Fee views: acceptance, paid storage and outbound logistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.columns import money_sum

# Warehouse types as the order feed names them, and the name prefix of the
# tariffs that price shipments from the seller's own warehouses.
SELLER_WAREHOUSE = "Склад продавца"
MARKETPLACE_WAREHOUSE = "Склад маркетплейса"
SELLER_TARIFF_PREFIX = "Маркетплейс"
# Flat fee of a return trip, charged on the share of orders not bought out.
RETURN_FEE = 50.0


def acceptance_daily(acceptance: DataFrame) -> DataFrame:
    """Units received and acceptance fee per scan day and product."""
    return acceptance.groupBy("nm_id", "shk_create_date_on").agg(
        F.sum("count").cast("bigint").alias("count"), money_sum("total").alias("total")
    ).select("shk_create_date_on", "nm_id", "count", "total")


def storage_daily(storage: DataFrame) -> DataFrame:
    """Paid storage per day, vendor code and product.

    Groups use the vendor code exactly as stored; the reported code is
    lower-cased and trimmed, so two spellings of one code give two rows.
    """
    return storage.groupBy("date_on", "vendor_code", "nm_id").agg(money_sum("warehouse_price").alias("summ")).select(
        "date_on", F.trim(F.lower(F.col("vendor_code"))).alias("vendor_code"), "nm_id", "summ"
    )


def logistics_by_warehouse(
    warehouse_rows: DataFrame,
    volume: DataFrame,
    rolling: DataFrame,
    tariffs: DataFrame,
    seller_type: str = SELLER_WAREHOUSE,
    marketplace_type: str = MARKETPLACE_WAREHOUSE,
    seller_prefix: str = SELLER_TARIFF_PREFIX,
    return_fee: float = RETURN_FEE,
) -> DataFrame:
    """Outbound logistics cost of each warehouse-level order group.

    The delivery tariff is the first found of: (1) for the seller's own
    warehouses, every same-day tariff whose name starts with
    ``seller_prefix`` (each match gives its own row); (2) for marketplace
    warehouses, the same-day tariff of that warehouse; (3) that warehouse's
    mean tariff over all days. Cost = (base + per-litre x extra litres +
    return fee x (1 - rolling buyout rate)) x orders; any missing operand
    leaves the cost NULL.
    """
    w = warehouse_rows.alias("w")
    seller = F.col("w.warehouse_type") == F.lit(seller_type)
    market = F.col("w.warehouse_type") == F.lit(marketplace_type)
    t1 = tariffs.where(F.col("warehouse_name").startswith(seller_prefix)).select(
        F.col("upload_at").alias("t1_date"),
        F.col("box_delivery_base").alias("t1_base"),
        F.col("box_delivery_liter").alias("t1_liter"),
    )
    t2 = tariffs.select(
        F.col("upload_at").alias("t2_date"),
        F.col("warehouse_name").alias("t2_name"),
        F.col("box_delivery_base").alias("t2_base"),
        F.col("box_delivery_liter").alias("t2_liter"),
    )
    t3 = tariffs.groupBy(F.col("warehouse_name").alias("t3_name")).agg(
        F.avg("box_delivery_base").alias("t3_base"), F.avg("box_delivery_liter").alias("t3_liter")
    )
    v = volume.select(F.col("nm_id").alias("v_nm_id"), "total_volume_by_item", "volume_add_liter")
    r = rolling.select(
        F.col("nm_id").alias("r_nm_id"), F.col("date_on").alias("r_date"),
        F.col("redemption_percentage").alias("rolling_rate"),
    )
    joined = (
        w.join(v, F.col("w.nm_id") == F.col("v_nm_id"), "left")
        .join(r, (F.col("w.nm_id") == F.col("r_nm_id")) & (F.col("w.date") == F.col("r_date")), "left")
        .join(t1, seller & (F.col("w.date") == F.col("t1_date")), "left")
        .join(t2, market & (F.col("w.date") == F.col("t2_date")) & (F.col("w.warehouse_name") == F.col("t2_name")),
              "left")
        .join(t3, market & (F.col("w.warehouse_name") == F.col("t3_name")), "left")
    )
    base = F.coalesce("t1_base", "t2_base", "t3_base")
    liter = F.coalesce("t1_liter", "t2_liter", "t3_liter")
    reverse = F.lit(return_fee) * (F.lit(1.0) - F.col("rolling_rate"))
    return joined.select(
        F.col("w.date").alias("date_on"),
        F.col("w.supplierarticle").alias("sa_article"),
        F.col("w.nm_id").alias("nm_id"),
        F.col("w.warehouse_name").alias("warehouse_name"),
        F.col("w.warehouse_type").alias("warehouse_type"),
        F.col("w.count_orders").alias("count_orders"),
        F.col("w.count_cancel_orders").alias("count_cancel_orders"),
        F.col("w.count_sales").alias("count_sales"),
        F.col("w.count_return_sales").alias("count_return_sales"),
        "total_volume_by_item", "volume_add_liter",
        base.alias("box_delivery_base"),
        liter.alias("box_delivery_liter"),
        reverse.alias("reverse_logistics"),
        ((base + liter * F.col("volume_add_liter") + reverse) * F.col("w.count_orders")).alias("all_logistics"),
    )


def logistics_daily(logistics: DataFrame, lagged: DataFrame) -> DataFrame:
    """Logistics cost, sales, returns and orders per day, article and product, with the lagged rate."""
    daily = logistics.groupBy("date_on", "sa_article", "nm_id").agg(
        money_sum("all_logistics").alias("all_logistics"),
        F.sum("count_sales").alias("count_sales"),
        F.sum("count_return_sales").alias("count_return_sales"),
        F.sum("count_orders").alias("count_orders"),
    )
    rate = lagged.select(F.col("nm_id").alias("l_nm_id"), "redemption_percentage")
    return daily.join(rate, daily.nm_id == rate.l_nm_id, "left").select(
        "date_on", "sa_article", "nm_id", "all_logistics", "count_sales", "count_return_sales", "count_orders",
        "redemption_percentage",
    )


# --------------------------------------------------------------------------
# The same views in plain SQL over the landed tables (DuckDB dialect).
# --------------------------------------------------------------------------

def _acceptance_daily_sql() -> str:
    from sellerlens.operators.loaders import STORED_ACCEPTANCE_SQL

    return f"""
WITH acceptance_reports AS ({STORED_ACCEPTANCE_SQL})
SELECT shk_create_date_on, nm_id, CAST(sum(count) AS BIGINT) AS count,
       CAST(sum(CAST(total AS DECIMAL(38,10))) AS DOUBLE) AS total
FROM acceptance_reports GROUP BY shk_create_date_on, nm_id
"""


def _storage_daily_sql() -> str:
    from sellerlens.operators.loaders import STORED_STORAGE_SQL

    return f"""
WITH paid_storage AS ({STORED_STORAGE_SQL}),
grouped AS (
  SELECT date_on, vendor_code AS raw_code, nm_id, CAST(sum(CAST(warehouse_price AS DECIMAL(38,10))) AS DOUBLE) AS summ
  FROM paid_storage GROUP BY date_on, vendor_code, nm_id
)
SELECT date_on, trim(lower(raw_code)) AS vendor_code, nm_id, summ FROM grouped
"""


ACCEPTANCE_DAILY_SQL = _acceptance_daily_sql()
STORAGE_DAILY_SQL = _storage_daily_sql()
