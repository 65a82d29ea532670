"""The product-by-day mart: every view joined onto the funnel, one row per product and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.latest import keep_latest
from sellerlens.operators.orders import DEFAULT_AS_OF

KEY = ["nm_rep_nm_id", "nm_rep_date_on"]

MART_COLUMNS = (
    "sa_name", "nm_rep_nm_id", "nm_rep_date_on", "nm_rep_open_card_count", "nm_rep_add_to_cart_count",
    "nm_rep_orders_count", "nm_rep_orders_sum_rub", "adv_fs_sum", "stk_date_on", "stk_summ",
    "stk_in_way_to_client", "stk_in_way_from_client", "stk_quantity_full", "stkf_date_on", "stkf_quantity",
    "sl_date_on", "sl_all_logistics", "sl_redemption_percentage", "psl_date_on", "psl_summ", "ar_date_on",
    "ar_count", "ar_total", "tc_paid_storage_kgvp", "tc_subject_name", "ozon_commission",
    "fs_count_cancel_orders", "fs_sum_cancel_orders", "fs_count_return_sales", "fs_sum_return_sales",
    "fs_count_item_in_way", "fs_sum_item_in_way", "fs_count_sales", "fs_sum_sales", "fs_sum_orders_after_spp",
    "fs_sum_sales_after_spp", "fs_count_orders_oper", "fs_sum_orders_oper", "sl_base_logistics_tariff_no_avg_coef",
    "brand_name", "stk_quantity_full_at_end_week", "stk_quantity_full_at_end_month", "stkf_quantity_at_end_week",
    "stkf_quantity_at_end_month",
)


def _keyed(df: DataFrame, nm: str, day: str, **columns: Column | str) -> DataFrame:
    """A right-hand side renamed to the mart key, with its output columns."""
    return df.select(
        F.col(nm).alias("nm_rep_nm_id"),
        F.col(day).alias("nm_rep_date_on"),
        *[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()],
    )


def _period_end(value: Column, as_of: dt.date, by: str) -> Column:
    d = F.col("nm_rep_date_on")
    last_load_day = d == F.date_sub(F.lit(as_of), 1)
    period_end = (F.dayofweek(d) == 1) if by == "week" else (d == F.last_day(d))
    return F.when(period_end | last_load_day, value).otherwise(F.lit(0).cast("bigint"))


def period_end_columns(as_of: dt.date) -> dict[str, Column]:
    """Stock on Sundays (week), month ends (month) and the day before ``as_of`` (both); else 0."""
    return {
        "stk_quantity_full_at_end_week": _period_end(F.col("stk_quantity_full"), as_of, "week"),
        "stk_quantity_full_at_end_month": _period_end(F.col("stk_quantity_full"), as_of, "month"),
        "stkf_quantity_at_end_week": _period_end(F.col("stkf_quantity"), as_of, "week"),
        "stkf_quantity_at_end_month": _period_end(F.col("stkf_quantity"), as_of, "month"),
    }


def product_day_mart(
    stitched: DataFrame,
    allocation: DataFrame,
    stocks: DataFrame,
    fbs_stocks: DataFrame,
    logistics: DataFrame,
    rolling: DataFrame,
    storage: DataFrame,
    acceptance: DataFrame,
    commissions: DataFrame,
    outcomes: DataFrame,
    card: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """One row per product-day of the stitched funnel, with every view left-joined on product and day.

    Every right-hand side is first reduced to one row per (product, day), so
    the joins never multiply funnel rows. All of them join on the same two
    columns, so the funnel side keeps its hash partitioning from one join to
    the next; only the incoming side is shuffled (or broadcast when adaptive
    execution finds it small). The joins on the card and on its category come last.
    """
    base = stitched.groupBy(F.col("nm_id").alias("nm_rep_nm_id"), F.col("dt_on").alias("nm_rep_date_on")).agg(
        F.sum("open_card_count").cast("bigint").alias("nm_rep_open_card_count"),
        F.sum("add_to_cart_count").cast("bigint").alias("nm_rep_add_to_cart_count"),
        F.sum("orders_count").cast("bigint").alias("nm_rep_orders_count"),
        F.sum("orders_sum_rub").cast("bigint").alias("nm_rep_orders_sum_rub"),
    )
    logistics_day = logistics.groupBy("nm_id", "date_on").agg(
        F.sum(F.col("all_logistics").cast("decimal(38,10)")).cast("double").alias("all_logistics")
    )
    storage_day = storage.groupBy("nm_id", "date_on").agg(
        F.sum(F.col("summ").cast("decimal(38,10)")).cast("double").alias("summ")
    )
    # Rates belong to a category and a day; products meet them through the category of their card.
    category_day = keep_latest(
        commissions, ["subject_name", "upload_at"], ("subject_id", "parent_id"),
        ("subject_name", "upload_at", "paid_storage_kgvp"), lowest=True,
    ).toDF("tc_subject_name", "tc_upload_at", "tc_paid_storage_kgvp")
    sides = [
        _keyed(allocation, "nm_id", "date_at", adv_fs_sum="stat_cost_real"),
        _keyed(stocks, "nm_id", "date_receiving", stk_date_on="date_receiving", stk_summ="summ",
               stk_in_way_to_client="in_way_to_client", stk_in_way_from_client="in_way_from_client",
               stk_quantity_full="quantity_full"),
        _keyed(fbs_stocks, "nm_id", "date_on", stkf_date_on="date_on", stkf_quantity="quantity"),
        _keyed(logistics_day, "nm_id", "date_on", sl_date_on="date_on", sl_all_logistics="all_logistics"),
        _keyed(rolling, "nm_id", "date_on", sl_redemption_percentage="redemption_percentage"),
        _keyed(storage_day, "nm_id", "date_on", psl_date_on="date_on", psl_summ="summ"),
        _keyed(acceptance, "nm_id", "shk_create_date_on", ar_date_on="shk_create_date_on", ar_count="count",
               ar_total="total"),
        _keyed(outcomes, "nm_id", "date_on",
               fs_count_cancel_orders="count_cancel_orders", fs_sum_cancel_orders="sum_cancel_orders",
               fs_count_return_sales="count_return_sales", fs_sum_return_sales="sum_return_sales",
               fs_count_item_in_way="count_item_in_way", fs_sum_item_in_way="sum_item_in_way",
               fs_count_sales="count_sales", fs_sum_sales="sum_sales",
               fs_sum_orders_after_spp="sum_orders_after_spp", fs_sum_sales_after_spp="sum_sales_after_spp",
               fs_count_orders_oper="count_orders", fs_sum_orders_oper="sum_orders"),
    ]
    mart = base
    for side in sides:
        mart = mart.join(side, KEY, "left")
    names = card.select(
        F.col("nm_id").alias("c_nm_id"), F.col("title").alias("sa_name"), F.upper("brand").alias("brand_name"),
        F.col("subject_name").alias("c_subject_name"),
    )
    mart = mart.join(names, mart.nm_rep_nm_id == names.c_nm_id, "left")
    same_category_day = (F.col("c_subject_name") == F.col("tc_subject_name")) & (
        F.col("nm_rep_date_on") == F.col("tc_upload_at")
    )
    mart = mart.join(category_day, same_category_day, "left")
    mart = mart.withColumns(
        {
            "ozon_commission": F.lit(0.0),
            "sl_base_logistics_tariff_no_avg_coef": F.lit(0.0),
            **period_end_columns(as_of),
        }
    )
    return mart.select(*MART_COLUMNS)


PERIOD_END_COLUMNS = (
    "nm_id", "date_on", "stk_quantity_full_at_end_week", "stk_quantity_full_at_end_month",
    "stkf_quantity_at_end_week", "stkf_quantity_at_end_month",
)


def period_end_stock(mart: DataFrame) -> DataFrame:
    """The mart's week- and month-end stock columns per product-day."""
    return mart.select(
        F.col("nm_rep_nm_id").alias("nm_id"), F.col("nm_rep_date_on").alias("date_on"), *PERIOD_END_COLUMNS[2:]
    )
