"""Checks on the data behind the reports: refused records, figures the mart leaves out, and restated days."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

_MONEY = "decimal(38,10)"


def rejected_records(ad_costs: DataFrame, ad_stats: DataFrame, history_lines: DataFrame, archives: DataFrame) -> DataFrame:
    """Every refused record of the feeds that validate their input, with the reason.

    Takes what the loaders of ad bills, ad statistics and the funnel history
    refuse, and the archives that cannot be read. A record is its landing
    position, for a line of an archive with the line's number. Copies of a
    record give one row.
    """
    no_line = F.lit(None).cast("int").alias("line_no")

    def refused(feed: str, rows: DataFrame, record: str, line: Column = no_line) -> DataFrame:
        return rows.select(F.lit(feed).alias("source"), F.col(record).alias("record_id"), line, "reason")

    return (
        refused("ad_cost_feed", ad_costs, "arrival_id")
        .unionByName(refused("ad_stat_feed", ad_stats, "arrival_id"))
        .unionByName(refused("funnel_archive", history_lines, "archive_id", F.col("line_no")))
        .unionByName(refused("funnel_archive", archives.withColumnRenamed("problem", "reason"), "archive_id"))
        .groupBy("source", "record_id", "line_no")
        .agg(F.min("reason").alias("reason"))
    )


# What the mart takes from each view: the measure's name here, the view, its day and its figure.
COVERED_MEASURES = (
    ("ad_spend", "ad_cost_allocation", "date_at", "stat_cost_real"),
    ("logistics", "logistics_daily", "date_on", "all_logistics"),
    ("storage", "storage_daily", "date_on", "summ"),
    ("acceptance", "acceptance_daily", "shk_create_date_on", "total"),
    ("orders", "order_outcomes", "date_on", "count_orders"),
    ("fbo_stock", "stocks_daily", "date_receiving", "quantity_full"),
    ("fbs_stock", "fbs_stocks_daily", "date_on", "quantity"),
)


def mart_coverage(mart: DataFrame, views: Mapping[str, DataFrame]) -> DataFrame:
    """Per day and measure: the whole figure of a view, and the part whose product and day the mart lacks.

    The mart has a row only where the sales funnel has one, so costs, orders
    and stock of other products never reach a report. Figures are summed per
    product and day before they meet the mart, whose other columns are not read.
    """
    figures = None
    for measure, view, day, value in COVERED_MEASURES:
        rows = views[view].select(
            F.lit(measure).alias("measure"), F.col("nm_id").cast("bigint").alias("nm_id"),
            F.col(day).cast("date").alias("date_on"), F.col(value).cast(_MONEY).alias("value"),
        )
        figures = rows if figures is None else figures.unionByName(rows)
    products = figures.groupBy("nm_id", "date_on", "measure").agg(F.sum("value").alias("value"))
    present = mart.select(F.col("nm_rep_nm_id").alias("nm_id"), F.col("nm_rep_date_on").alias("date_on")).distinct()
    judged = products.join(present.withColumn("present", F.lit(True)), ["nm_id", "date_on"], "left")
    missing = F.col("present").isNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value).cast("double"), F.lit(0.0))

    return judged.groupBy("date_on", "measure").agg(
        total(F.col("value")).alias("source_total"),
        total(F.when(missing, F.col("value"))).alias("missing_total"),
        F.count(F.when(missing, F.lit(1))).alias("missing_products"),
    )


RESTATED_MEASURES = (
    "nm_rep_open_card_count", "nm_rep_add_to_cart_count", "nm_rep_orders_count", "nm_rep_orders_sum_rub",
    "adv_fs_sum", "sl_all_logistics", "psl_summ", "ar_total", "fs_count_sales", "fs_count_cancel_orders",
    "fs_count_return_sales",
)


def mart_restatements(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """How the days of an earlier mart read now: per day and measure, both sums and how many products changed.

    Both marts have one row per product and day, so one grouping of their
    union lines them up; an absent product or a NULL counts as 0. Counts are summed
    as the whole numbers they are: turning a double into a decimal costs far more.
    """
    day = F.col("nm_rep_date_on").alias("date_on")
    types = {m: "long" if earlier.schema[m].dataType == current.schema[m].dataType == LongType() else "double" for m in RESTATED_MEASURES}

    def rows(mart: DataFrame, is_earlier: bool) -> DataFrame:
        values = [F.coalesce(F.col(m), F.lit(0)).cast(types[m]) for m in RESTATED_MEASURES]
        none = [F.lit(0).cast(types[m]) for m in RESTATED_MEASURES]
        return mart.select(
            day, F.col("nm_rep_nm_id").alias("nm_id"), F.lit(is_earlier).alias("reported"),
            *[v.alias(f"before_{m}") for m, v in zip(RESTATED_MEASURES, values if is_earlier else none)],
            *[v.alias(f"after_{m}") for m, v in zip(RESTATED_MEASURES, none if is_earlier else values)],
        )

    products = rows(earlier, True).unionByName(rows(current, False)).groupBy("nm_id", "date_on").agg(
        F.max("reported").alias("reported"),
        *[F.sum(f"{side}_{m}").alias(f"{side}_{m}") for m in RESTATED_MEASURES for side in ("before", "after")],
    )

    def changes(m: str) -> Column:
        before, after = F.col(f"before_{m}"), F.col(f"after_{m}")
        exact = "long" if types[m] == "long" else _MONEY
        return F.struct(
            F.lit(m).alias("measure"),
            F.sum(before.cast(exact)).cast("double").alias("before"),
            F.sum(after.cast(exact)).cast("double").alias("after"),
            F.count(F.when(F.abs(after - before) > 1e-6, F.lit(1))).alias("products_changed"),
        )

    days = products.groupBy("date_on").agg(
        F.max("reported").alias("reported"), F.array(*[changes(m) for m in RESTATED_MEASURES]).alias("measures")
    )
    return days.where("reported").select("date_on", F.explode("measures").alias("m")).select("date_on", "m.*")
