"""Reports on the product-day mart: filters, KPIs, daily unit economics and stock tables.

Everything here starts from a mart slice and stays lazy. Per-day frames are
bounded by the number of calendar days in the slice, not by the data size;
only :func:`metric_matrix` needs those day labels on the driver, to name
its pivot columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.columns import nz, round_half_even

SLICE_COLUMNS = (
    "sa_name", "nm_rep_nm_id", "nm_rep_date_on", "nm_rep_open_card_count", "nm_rep_add_to_cart_count",
    "nm_rep_orders_count", "nm_rep_orders_sum_rub", "adv_fs_sum", "stk_date_on", "stk_summ",
    "stk_in_way_to_client", "stk_in_way_from_client", "stk_quantity_full", "stkf_date_on_data", "stkf_quantity",
    "sl_date_on_data", "sl_all_logistics", "sl_redemption_percentage", "psl_date_on_data", "psl_summ_data",
    "ar_date_on_data", "ar_count", "ar_total", "tc_paid_storage_kgvp", "tc_subject_name",
    "fs_count_cancel_orders", "fs_count_orders_oper", "fs_sum_cancel_orders", "fs_count_return_sales",
    "fs_sum_return_sales", "fs_count_item_in_way", "fs_sum_item_in_way", "fs_count_sales", "fs_sum_sales",
    "fs_sum_orders_after_spp", "fs_sum_sales_after_spp", "brand_name", "stk_quantity_full_at_end_week",
    "stk_quantity_full_at_end_month", "stkf_quantity_at_end_week", "stkf_quantity_at_end_month",
)
_SLICE_RENAMES = {
    "stkf_date_on_data": "stkf_date_on",
    "sl_date_on_data": "sl_date_on",
    "psl_date_on_data": "psl_date_on",
    "psl_summ_data": "psl_summ",
    "ar_date_on_data": "ar_date_on",
}

_MONEY = "decimal(38,10)"


def _zsum(c: str, typ: str = "bigint") -> Column:
    """Sum treating NULL as 0; 0 over no rows."""
    return F.coalesce(F.sum(F.col(c)).cast(typ), F.lit(0).cast(typ))


def _zmoney(c: str | Column) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(x.cast(_MONEY)).cast("double"), F.lit(0.0))


def mart_slice(
    mart: DataFrame,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    brands: Sequence[str] = (),
    subjects: Sequence[str] = (),
) -> DataFrame:
    """The mart rows a report works on, newest day first.

    Dates are inclusive (default: the mart's whole range); a non-empty
    ``brands`` or ``subjects`` list keeps only rows whose value is in it.
    The filters are plain column predicates, so they reach the Parquet scan
    of a published mart; on a mart read with its ``month`` partition column
    the date range also prunes whole month folders.
    """
    cond = F.col("nm_rep_date_on").isNotNull()
    by_month = "month" in mart.columns
    if date_from is not None:
        cond = cond & (F.col("nm_rep_date_on") >= F.lit(date_from))
        if by_month:
            cond = cond & (F.col("month") >= F.lit(f"{date_from:%Y-%m}"))
    if date_to is not None:
        cond = cond & (F.col("nm_rep_date_on") <= F.lit(date_to))
        if by_month:
            cond = cond & (F.col("month") <= F.lit(f"{date_to:%Y-%m}"))
    if brands:
        cond = cond & F.col("brand_name").isin(list(brands))
    if subjects:
        cond = cond & F.col("tc_subject_name").isin(list(subjects))
    return (
        mart.where(cond)
        .select(*[F.col(_SLICE_RENAMES.get(c, c)).alias(c) for c in SLICE_COLUMNS])
        .orderBy(F.col("nm_rep_date_on").desc())
    )


def filter_facets(mart: DataFrame, default_days: int = 30, default_brand_count: int = 5) -> DataFrame:
    """The report's filter choices: date bounds and default start, brands, categories, default brands.

    Brands and categories are reduced to their distinct values (with each
    brand's latest day) before the one final aggregate that builds the lists.
    """
    date = F.col("nm_rep_date_on")
    brands = mart.where(F.col("brand_name").isNotNull()).groupBy("brand_name").agg(F.max(date).alias("last_day"))
    subjects = mart.where(F.col("tc_subject_name").isNotNull()).select("tc_subject_name").distinct()
    days = mart.agg(F.min(date).alias("lo"), F.max(date).alias("hi"), F.count(F.lit(1)).alias("n"))
    null_date = F.lit(None).cast("date")
    null_str = F.lit(None).cast("string")
    rows = (
        brands.select(F.lit("brand").alias("kind"), F.col("brand_name").alias("name"), F.col("last_day"),
                      null_date.alias("lo"), null_date.alias("hi"), F.lit(None).cast("bigint").alias("n"))
        .unionByName(subjects.select(F.lit("subject").alias("kind"), F.col("tc_subject_name").alias("name"),
                                     null_date.alias("last_day"), null_date.alias("lo"), null_date.alias("hi"),
                                     F.lit(None).cast("bigint").alias("n")))
        .unionByName(days.select(F.lit("days").alias("kind"), null_str.alias("name"), null_date.alias("last_day"),
                                 "lo", "hi", "n"))
    )
    is_brand = F.col("kind") == "brand"
    ranked = F.sort_array(
        F.collect_list(F.when(is_brand, F.struct((-F.unix_date("last_day")).alias("k"), F.col("name").alias("name"))))
    )
    out = rows.agg(
        F.max("lo").alias("min_date"),
        F.max("hi").alias("max_date"),
        F.max("n").alias("n"),
        F.sort_array(F.collect_list(F.when(is_brand, F.col("name")))).alias("brands"),
        F.sort_array(F.collect_list(F.when(F.col("kind") == "subject", F.col("name")))).alias("subjects"),
        F.transform(F.slice(ranked, 1, default_brand_count), lambda x: x["name"]).alias("default_brands"),
    )
    return out.where(F.col("n") > 0).select(
        "min_date", "max_date",
        F.greatest(F.col("min_date"), F.date_sub(F.col("max_date"), default_days)).alias("default_start"),
        "brands", "subjects", "default_brands",
    )


KPI_COLUMNS = (
    "open_cards", "add_to_cart", "orders", "revenue", "adv_spend", "stock_value", "stock_qty", "returns",
    "returns_sum", "cancels", "cancels_sum", "avg_price", "cart_conversion_pct", "order_conversion_pct",
)


def kpi_summary(slice_: DataFrame) -> DataFrame:
    """Headline figures of a slice in one row (also for an empty slice)."""
    sums = slice_.agg(
        _zsum("nm_rep_open_card_count").alias("open_cards"),
        _zsum("nm_rep_add_to_cart_count").alias("add_to_cart"),
        _zsum("nm_rep_orders_count").alias("orders"),
        _zsum("nm_rep_orders_sum_rub").alias("revenue"),
        _zmoney("adv_fs_sum").alias("adv_spend"),
        _zsum("stk_summ").alias("stock_value"),
        _zsum("stk_quantity_full").alias("stock_qty"),
        _zsum("fs_count_return_sales").alias("returns"),
        _zmoney("fs_sum_return_sales").alias("returns_sum"),
        _zsum("fs_count_cancel_orders").alias("cancels"),
        _zmoney("fs_sum_cancel_orders").alias("cancels_sum"),
    )
    opens = F.greatest(F.col("open_cards"), F.lit(1)).cast("double")
    return sums.select(
        *KPI_COLUMNS[:11],
        F.when(F.col("orders") == 0, F.lit(0.0))
        .otherwise(F.col("revenue").cast("double") / F.col("orders").cast("double")).alias("avg_price"),
        (F.col("add_to_cart").cast("double") / opens * 100).alias("cart_conversion_pct"),
        (F.col("orders").cast("double") / opens * 100).alias("order_conversion_pct"),
    )


def daily_trend(slice_: DataFrame) -> DataFrame:
    """Orders, revenue, card opens, carts and ad spend per day."""
    return slice_.groupBy(F.col("nm_rep_date_on").alias("date")).agg(
        _zsum("nm_rep_orders_count").alias("orders"),
        _zsum("nm_rep_orders_sum_rub").alias("revenue"),
        _zsum("nm_rep_open_card_count").alias("opens"),
        _zsum("nm_rep_add_to_cart_count").alias("carts"),
        _zmoney("adv_fs_sum").alias("adv_spend"),
    )


def kpi_vs_previous(slice_: DataFrame) -> DataFrame:
    """Figures of the second-latest day, and whole-period revenue and order deltas against it.

    The slice is reduced to one row per day; the latest and second-latest
    days come from one-row aggregates (broadcast, a single row whatever the
    data size) and the previous day's figures from an equi-join on its date,
    so no list of days is gathered into one row.
    """
    daily = daily_trend(slice_)
    totals = daily.agg(
        F.max("date").alias("last_day"), _zsum("revenue").alias("revenue"), _zsum("orders").alias("orders")
    )
    earlier = daily.join(F.broadcast(totals.select("last_day")), F.col("date") < F.col("last_day"), "inner")
    prev_day = earlier.agg(F.max("date").alias("prev_date"), F.max("last_day").alias("prev_of"))
    prev = daily.join(F.broadcast(prev_day), daily.date == prev_day.prev_date, "inner").select(
        F.col("prev_of").alias("last_day"), "prev_date",
        *[F.col(c).alias(f"{c}_prev") for c in ("opens", "carts", "orders", "revenue", "adv_spend")],
    )
    row = totals.join(prev, "last_day", "left")

    def z(name: str, typ: str) -> Column:
        return F.coalesce(F.col(name).cast(typ), F.lit(0).cast(typ))

    revenue_prev = z("revenue_prev", "bigint")
    orders_prev = z("orders_prev", "bigint")

    def pct(delta: Column, base: Column) -> Column:
        return F.when(base == 0, F.lit(0.0)).otherwise(delta / base.cast("double") * 100)

    delta_revenue = (F.col("revenue") - revenue_prev).cast("double")
    delta_orders = (F.col("orders") - orders_prev).cast("double")
    return row.select(
        "prev_date",
        z("opens_prev", "bigint").alias("opens_prev"),
        z("carts_prev", "bigint").alias("carts_prev"),
        orders_prev.alias("orders_prev"),
        revenue_prev.alias("revenue_prev"),
        z("adv_spend_prev", "double").alias("adv_spend_prev"),
        F.when(orders_prev == 0, F.lit(0.0))
        .otherwise(revenue_prev.cast("double") / orders_prev.cast("double")).alias("avg_price_prev"),
        delta_revenue.alias("delta_revenue"),
        pct(delta_revenue, revenue_prev).alias("delta_revenue_pct"),
        delta_orders.alias("delta_orders"),
        pct(delta_orders, orders_prev).alias("delta_orders_pct"),
    )


EXPECTED_SALES_SUMS = (
    "nm_rep_open_card_count", "nm_rep_add_to_cart_count", "nm_rep_orders_count", "nm_rep_orders_sum_rub",
    "fs_count_return_sales", "fs_sum_return_sales", "fs_count_cancel_orders", "fs_sum_cancel_orders",
    "adv_fs_sum", "sl_all_logistics", "psl_summ_data", "ar_total", "stk_quantity_full", "stkf_quantity",
    "fs_sum_orders_after_spp", "fs_count_orders_oper",
)


def _z(c: str) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def _expected_sums() -> tuple[Column, Column, Column]:
    """Units and revenue that buyers are expected to keep, and the commission on them.

    Weighting is per product row (each product's own buyout rate), never by totals.
    """
    rate = _z("sl_redemption_percentage")
    revenue = rate * _z("nm_rep_orders_sum_rub")
    return _zmoney(rate * _z("nm_rep_orders_count")), _zmoney(revenue), _zmoney((_z("tc_paid_storage_kgvp") / 100) * revenue)


def daily_expected_sales(slice_: DataFrame) -> DataFrame:
    """Per day: funnel, fee and stock sums, plus redemption-weighted units, revenue, commission and turnover base."""
    units, revenue, commission = _expected_sums()
    return slice_.groupBy(F.col("nm_rep_date_on").alias("date_on")).agg(
        *[_zmoney(_z(c)).alias(c) for c in EXPECTED_SALES_SUMS],
        units.alias("redemption_weighted_orders"),
        revenue.alias("redemption_weighted_revenue"),
        commission.alias("commission_amount"),
        _zmoney(_z("stk_quantity_full") + _z("stk_in_way_from_client")).alias("fbo_turnover"),
    )


def product_profitability(slice_: DataFrame) -> DataFrame:
    """What each product of a slice earned after fees (margin1) and after ads too (margin2); nothing is rounded."""
    units, revenue, commission = _expected_sums()
    products = slice_.groupBy(F.col("nm_rep_nm_id").alias("nm_id")).agg(
        F.max("sa_name").alias("title"), F.max("brand_name").alias("brand"),
        _zsum("nm_rep_orders_count").alias("orders"), _zsum("nm_rep_orders_sum_rub").alias("revenue"),
        units.alias("expected_units"), revenue.alias("expected_revenue"),
        _zmoney("sl_all_logistics").alias("logistics"), _zmoney("psl_summ_data").alias("storage"),
        _zmoney("ar_total").alias("acceptance"), commission.alias("commission"), _zmoney("adv_fs_sum").alias("ad_spend"),
    )
    fees = F.col("logistics") + F.col("storage") + F.col("acceptance") + F.col("commission")
    return (
        products.withColumn("margin1", F.col("expected_revenue") - fees)
        .withColumn("margin2", F.col("margin1") - F.col("ad_spend"))
        .withColumn("margin2_pct", F.col("margin2") / nz("expected_revenue") * 100)
    )


def product_classes(slice_: DataFrame) -> DataFrame:
    """Class products by their share of revenue (A, B, C) and by how steadily they are ordered from week to week (X, Y, Z).

    A products hold the first 80 % of all revenue, B products the next 15 %. Steadiness is the
    standard deviation of weekly orders over their mean (``variation``), over the whole weeks of
    the slice: X up to 0.1, Y up to 0.25. It is NULL, and the class Z, without orders or whole weeks.

    Revenue is run up in two steps, over bands of like revenue and then within each band, so no
    task has to sort all products.
    """
    day = F.col("nm_rep_date_on")
    ends = slice_.agg(F.min(day).alias("first"), F.max(day).alias("last"))  # one row
    whole_weeks = ends.select(
        F.date_add("first", F.pmod(-F.weekday("first"), F.lit(7))).alias("from_monday"),
        F.trunc(F.date_add("last", 1), "week").alias("to_monday"),
    ).withColumn("weeks", F.greatest(F.floor(F.date_diff("to_monday", "from_monday") / 7), F.lit(0)))
    counted = (F.col("week") >= F.col("from_monday")) & (F.col("week") < F.col("to_monday"))
    products = (
        slice_.where(F.col("nm_rep_nm_id").isNotNull())
        .groupBy(F.col("nm_rep_nm_id").alias("nm_id"), F.trunc(day, "week").alias("week"))
        .agg(_zsum("nm_rep_orders_count").alias("orders"), _zsum("nm_rep_orders_sum_rub").alias("revenue"))
        .join(F.broadcast(whole_weeks))
        .groupBy("nm_id").agg(
            F.sum("revenue").cast("bigint").alias("revenue"), F.max("weeks").alias("weeks"),
            F.coalesce(F.sum(F.when(counted, F.col("orders"))), F.lit(0)).alias("orders"),
            F.coalesce(F.sum(F.when(counted, F.col("orders") * F.col("orders"))), F.lit(0)).alias("squares"),
        )
    )
    banded = products.withColumn("band", F.floor(F.signum("revenue") * F.log1p(F.abs("revenue")) * 32))
    band_sums = banded.groupBy("band").agg(F.sum("revenue").alias("of_band"))  # at most some thousand rows
    greater = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = band_sums.select(
        "band", F.coalesce(F.sum("of_band").over(greater), F.lit(0)).alias("in_greater_bands"),
        F.sum("of_band").over(Window.partitionBy()).alias("total"),
    )
    # Products without revenue add nothing to each other and need no order.
    within = Window.partitionBy("band", F.when(F.col("revenue") == 0, F.col("nm_id"))).orderBy(F.desc("revenue"), "nm_id")
    before = F.col("in_greater_bands") + F.sum("revenue").over(within) - F.col("revenue")
    variation = F.when(F.col("orders") > 0, F.sqrt(F.col("weeks") * F.col("squares") - F.col("orders") * F.col("orders")) / F.col("orders"))
    return (
        banded.join(F.broadcast(bands), "band")
        .withColumn("before", before)
        .withColumn("variation", variation)
        .select(
            "nm_id", "revenue",
            F.when((F.col("total") > 0) & (F.col("before") * 100 < F.col("total") * 80), "A")
            .when((F.col("total") > 0) & (F.col("before") * 100 < F.col("total") * 95), "B").otherwise("C").alias("revenue_class"),
            "variation", F.when(F.col("variation") <= 0.1, "X").when(F.col("variation") <= 0.25, "Y").otherwise("Z").alias("order_class"),
        )
    )


# The 32 daily unit-economics metrics in display order, with the rule that
# totals each over the period.
METRICS: tuple[tuple[str, str], ...] = (
    ("opens", "sum"), ("cart_conversion_pct", "mean"), ("carts", "sum"), ("order_conversion_pct", "mean"),
    ("orders", "sum"), ("revenue", "sum"), ("buyout_conversion_pct", "mean"), ("expected_units", "sum"),
    ("expected_revenue", "sum"), ("avg_price", "sum"), ("avg_price_after_spp", "sum"),
    ("spp_discount_pct", "mean"), ("logistics", "sum"), ("logistics_pct", "mean"), ("storage", "sum"),
    ("storage_pct", "mean"), ("acceptance", "sum"), ("acceptance_pct", "mean"), ("commission", "sum"),
    ("commission_pct", "mean"), ("margin1", "sum"), ("margin1_pct", "mean"), ("ad_spend", "sum"),
    ("ad_share_of_sales_pct", "mean"), ("ad_share_of_orders_pct", "mean"), ("margin2", "sum"),
    ("margin2_per_unit", "sum"), ("margin2_pct", "mean"), ("fbo_stock", "sum"), ("fbo_turnover_days", "mean"),
    ("fbs_stock", "sum"), ("fbs_turnover_days", "mean"),
)
METRIC_NAMES = tuple(m for m, _ in METRICS)


def daily_unit_economics(daily: DataFrame) -> DataFrame:
    """The 32 daily funnel, price, fee, margin and turnover metrics.

    Rounding is half to even on the scaled double, and zero denominators
    are replaced by 1, as in the spreadsheet the figures are compared with.
    """
    O, C, N, V = (F.col(c) for c in EXPECTED_SALES_SUMS[:4])
    EU, ER = F.col("redemption_weighted_orders"), F.col("redemption_weighted_revenue")
    L, S, A = F.col("sl_all_logistics"), F.col("psl_summ_data"), F.col("ar_total")
    K, D = F.col("commission_amount"), F.col("adv_fs_sum")
    P = V / nz(N)
    Q = F.col("fs_sum_orders_after_spp") / nz(F.col("fs_count_orders_oper"))

    def r0(x: Column) -> Column:
        return round_half_even(x, 0)

    def r1(x: Column) -> Column:
        return round_half_even(x, 1)

    def pct(a: Column, b: Column) -> Column:
        return r1(a / nz(b) * 100)

    margin1 = r0(ER - (L + S + A + K))
    margin2 = r0(margin1 - D)
    metrics = {
        "opens": r0(O),
        "cart_conversion_pct": pct(C, O),
        "carts": r0(C),
        "order_conversion_pct": pct(N, C),
        "orders": r0(N),
        "revenue": r0(V),
        "buyout_conversion_pct": pct(EU, N),
        "expected_units": r0(EU),
        "expected_revenue": r0(ER),
        "avg_price": r0(P),
        "avg_price_after_spp": r0(Q),
        "spp_discount_pct": r1(F.try_divide(P - Q, F.when(P != 0, P)) * 100),
        "logistics": r0(L),
        "logistics_pct": pct(L, ER),
        "storage": r0(S),
        "storage_pct": pct(S, ER),
        "acceptance": r0(A),
        "acceptance_pct": pct(A, ER),
        "commission": r0(K),
        "commission_pct": pct(K, ER),
        "margin1": margin1,
        "margin1_pct": pct(margin1, ER),
        "ad_spend": r0(D),
        "ad_share_of_sales_pct": pct(D, ER),
        "ad_share_of_orders_pct": pct(D, V),
        "margin2": margin2,
        "margin2_per_unit": r0(margin2 / nz(EU)),
        "margin2_pct": pct(margin2, ER),
        "fbo_stock": r0(F.col("stk_quantity_full")),
        "fbo_turnover_days": r1(F.col("fbo_turnover") / nz(N)),
        "fbs_stock": r0(F.col("stkf_quantity")),
        "fbs_turnover_days": r1(F.col("stkf_quantity") / nz(N)),
    }
    return daily.select("date_on", *[metrics[m].cast("double").alias(m) for m in METRIC_NAMES])


def metric_long(economics: DataFrame) -> DataFrame:
    """The daily metrics in long form: one row per day and metric, labelled dd.MM.yyyy."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(i + 1).alias("position"), F.lit(m).alias("metric"), F.col(m).alias("value"))
                for i, m in enumerate(METRIC_NAMES)
            ]
        )
    ).alias("m")
    return economics.select("date_on", stacked).select(
        "date_on",
        F.date_format("date_on", "dd.MM.yyyy").alias("label"),
        F.col("m.position").cast("int").alias("position"),
        F.col("m.metric").alias("metric"),
        F.col("m.value").alias("value"),
    )


def period_totals(economics: DataFrame) -> DataFrame:
    """One total per metric: the mean or the sum of its rounded daily values (NULLs skipped)."""
    rules = {m: r for m, r in METRICS}
    long = metric_long(economics)
    rule = F.element_at(F.create_map(*[x for m in METRIC_NAMES for x in (F.lit(m), F.lit(rules[m]))]), F.col("metric"))
    per_metric = long.groupBy("position", "metric").agg(
        F.avg(F.col("value").cast(_MONEY)).cast("double").alias("mean"),
        F.coalesce(F.sum(F.col("value").cast(_MONEY)).cast("double"), F.lit(0.0)).alias("total_sum"),
    )
    # Metrics over an empty slice still get their row.
    all_metrics = economics.sparkSession.createDataFrame(
        [(i + 1, m, r) for i, (m, r) in enumerate(METRICS)], "position INT, metric STRING, rule STRING"
    )
    joined = all_metrics.join(per_metric.drop("position"), "metric", "left")
    return joined.select(
        "position", "metric", "rule",
        F.when(F.col("rule") == "mean", F.col("mean"))
        .otherwise(F.coalesce(F.col("total_sum"), F.lit(0.0))).alias("total"),
    ).orderBy("position")


def metric_matrix(economics: DataFrame) -> DataFrame:
    """Metrics as rows in display order, one dd.MM.yyyy column per day (newest first), the period total last.

    ``rule`` says how the total sums up a metric.
    """
    long = metric_long(economics)
    days = [r["date_on"] for r in long.select("date_on").distinct().orderBy(F.col("date_on").desc()).collect()]
    labels = [d.strftime("%d.%m.%Y") for d in days]
    wide = long.groupBy("position", "metric").pivot("label", labels).agg(F.first("value"))
    totals = period_totals(economics)
    return totals.join(wide.drop("position"), "metric", "left").select(
        "position", "metric", "rule", *[F.col(f"`{lb}`") for lb in labels], "total"
    ).orderBy("position")


def last_day_rows(slice_: DataFrame) -> DataFrame:
    """Rows of the slice's last day (the greatest date present)."""
    last = slice_.agg(F.max("nm_rep_date_on").alias("last_day"))
    return slice_.join(F.broadcast(last), slice_.nm_rep_date_on == last.last_day, "left_semi")


def stock_summary(slice_: DataFrame) -> DataFrame:
    """Stock on the slice's last day: full quantity, to and from clients, in transit, stock value."""
    sums = last_day_rows(slice_).agg(
        _zsum("stk_quantity_full").alias("quantity_full"),
        _zsum("stk_in_way_to_client").alias("in_way_to_client"),
        _zsum("stk_in_way_from_client").alias("in_way_from_client"),
        _zsum("stk_summ").alias("stock_value"),
    )
    entries = [
        ("quantity_full", F.col("quantity_full")),
        ("in_way_to_client", F.col("in_way_to_client")),
        ("in_way_from_client", F.col("in_way_from_client")),
        ("in_way_total", F.col("in_way_to_client") + F.col("in_way_from_client")),
        ("stock_value", F.col("stock_value")),
    ]
    return sums.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("metric"), v.cast("double").alias("value")) for n, v in entries])
        ).alias("e")
    ).select("e.metric", "e.value")


def stock_by_article(slice_: DataFrame, limit: int = 1000) -> DataFrame:
    """Last-day stock per product title, the ``limit`` titles with the least stock."""
    return (
        last_day_rows(slice_)
        .where(F.col("sa_name").isNotNull())
        .groupBy("sa_name")
        .agg(_zsum("stk_quantity_full").alias("stk_quantity_full"), _zsum("stk_summ").alias("stk_summ"))
        .orderBy("stk_quantity_full", "sa_name")
        .limit(limit)
    )


ROLLUP_SUMS = {
    "orders": "nm_rep_orders_count", "revenue": "nm_rep_orders_sum_rub", "logistics": "sl_all_logistics", "storage": "psl_summ_data",
    "acceptance": "ar_total", "ad_spend": "adv_fs_sum",
}


def sales_rollup(slice_: DataFrame) -> DataFrame:
    """Orders, revenue and costs by brand, category and week at once, with all subtotals and the grand total.

    ``level`` names the columns that a row is for; the others are NULL. Rows are first
    reduced to one per product, category and week, so the eight levels repeat only those.
    """
    names = ("brand", "subject", "week")
    keys = {"brand": F.col("brand_name"), "subject": F.col("tc_subject_name"), "week": F.trunc("nm_rep_date_on", "week")}
    exact = {name: F.col(c) if name in ("orders", "revenue") else F.col(c).cast(_MONEY) for name, c in ROLLUP_SUMS.items()}
    products = slice_.groupBy(*(key.alias(name) for name, key in keys.items()), F.col("nm_rep_nm_id").alias("nm_id")).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in exact.items())
    )
    sums = products.cube(*names).agg(
        F.grouping_id().alias("left_out"), F.count_distinct("nm_id").alias("products"), *(F.sum(name).alias(name) for name in exact)
    )
    parts = F.array_compact(F.array(*(F.when(F.col("left_out").bitwiseAND(4 >> i) == 0, name) for i, name in enumerate(names))))
    level = F.when(F.size(parts) == 0, "total").otherwise(F.array_join(parts, "+"))
    # Without rows there is no grand total either.
    return sums.where(F.col("orders").isNotNull()).select(
        level.alias("level"), "brand", "subject", F.col("week").alias("week_start"), "products",
        *(F.col(name).cast("bigint" if name in ("orders", "revenue") else "double").alias(name) for name in exact),
    )


def stock_turnover_by_product(mart: DataFrame, days: int = 7) -> DataFrame:
    """Per product and day: stock on hand over the average daily orders of the last ``days`` days.

    ``avg_daily_orders`` averages the funnel's orders over that day and the
    ``days - 1`` before it (days without a mart row count as no orders);
    turnover days are stock divided by it, NULL without orders. Computed with
    a range window per product, whose rows are bounded by the calendar.
    """
    w = Window.partitionBy("nm_rep_nm_id").orderBy(F.unix_date("nm_rep_date_on")).rangeBetween(-(days - 1), 0)
    orders = F.coalesce(F.sum(F.coalesce(F.col("nm_rep_orders_count"), F.lit(0))).over(w), F.lit(0))
    avg_daily = orders.cast("double") / days
    base = mart.where(F.col("nm_rep_nm_id").isNotNull() & F.col("nm_rep_date_on").isNotNull())
    with_avg = base.select(
        F.col("nm_rep_nm_id").alias("nm_id"), F.col("nm_rep_date_on").alias("date_on"),
        F.col("stk_quantity_full").alias("fbo_stock"), F.col("stkf_quantity").alias("fbs_stock"),
        avg_daily.alias("avg_daily_orders"),
    )
    per_day = F.when(F.col("avg_daily_orders") > 0, F.col("avg_daily_orders"))
    return with_avg.select(
        "nm_id", "date_on", "fbo_stock", "fbs_stock", "avg_daily_orders",
        F.try_divide(F.col("fbo_stock").cast("double"), per_day).alias("fbo_turnover_days"),
        F.try_divide(F.col("fbs_stock").cast("double"), per_day).alias("fbs_turnover_days"),
    )
