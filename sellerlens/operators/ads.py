"""Advertising views: billed spend allocated to products, and the funnel beside ad statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.columns import round_half_up
from sellerlens.operators.funnel import FUNNEL_MEASURES

_MONEY = "decimal(38,10)"


def ad_cost_allocation(stats: DataFrame, costs: DataFrame) -> DataFrame:
    """Billed spend per product and day.

    Each campaign-day's bill is split over its products in proportion to
    the spend the statistics report for them, rounded to cents; without a
    bill (or with a zero total) the reported spend stands. Then summed over
    campaigns per product and day.
    """
    spend = stats.groupBy(F.to_date("date_at").alias("day"), "advert_id", "nm_id").agg(
        F.sum(F.col("sum").cast(_MONEY)).alias("spend")
    )
    total = F.sum("spend").over(Window.partitionBy("day", "advert_id"))
    spend = spend.withColumn("total", total)
    bills = costs.groupBy(F.to_date("upd_time_at").alias("b_day"), F.col("advert_id").alias("b_advert_id")).agg(
        F.sum("upd_sum").alias("bill")
    )
    joined = spend.join(
        bills, (spend.day == bills.b_day) & (spend.advert_id == bills.b_advert_id), "left"
    )
    share = F.col("bill").cast("double") * F.col("spend").cast("double") / F.col("total").cast("double")
    allocated = F.when(
        F.col("bill").isNotNull() & F.col("total").isNotNull() & (F.col("total") != 0),
        round_half_up(share, 2).cast(_MONEY),
    ).otherwise(F.col("spend"))
    return joined.groupBy("nm_id", F.col("day").alias("date_at")).agg(
        F.sum(allocated).cast("double").alias("stat_cost_real")
    ).select("date_at", "nm_id", "stat_cost_real")


FUNNEL_WITH_ADS_COLUMNS = (
    "nm_id", "dt_on", *FUNNEL_MEASURES, "buyout_percent", "add_to_cart_conversion", "cart_to_order_conversion",
    "adv_nm_id", "date_fullstats", "item_name", "views", "clicks", "ctr", "cpc", "sum", "atbs", "orders", "cr",
    "shks", "sum_price", "avg_position", "name", "barcode", "prime_price", "card_nm_id",
)


def funnel_with_ads(stitched: DataFrame, stats: DataFrame, cards: DataFrame) -> DataFrame:
    """Funnel per product and day beside that day's ad statistics and every card row of the product.

    Both sides are aggregated to their grain before joining; the output
    repeats a product-day once per ad item name and card row.
    """
    funnel = stitched.groupBy("nm_id", "dt_on").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in FUNNEL_MEASURES]
    )
    ads = stats.groupBy(
        F.col("nm_id").alias("adv_nm_id"), F.to_date("date_at").alias("date_fullstats"),
        F.col("name").alias("item_name"),
    ).agg(
        F.sum("views").cast("bigint").alias("views"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.avg("ctr").alias("ctr"),
        F.avg("cpc").alias("cpc"),
        F.sum(F.col("sum").cast(_MONEY)).cast("double").alias("sum"),
        F.sum("atbs").cast("bigint").alias("atbs"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.avg("cr").alias("cr"),
        F.sum("shks").cast("bigint").alias("shks"),
        F.sum(F.col("sum_price").cast(_MONEY)).cast("double").alias("sum_price"),
        F.avg("avg_position").alias("avg_position"),
    )
    card_rows = cards.where(F.col("nm_id").isNotNull()).select(
        F.col("title").alias("name"), "barcode", F.col("nm_id").alias("card_nm_id")
    )
    joined = funnel.join(
        ads, (funnel.nm_id == ads.adv_nm_id) & (funnel.dt_on == ads.date_fullstats), "left"
    ).join(card_rows, funnel.nm_id == card_rows.card_nm_id, "left")
    null_double = F.lit(None).cast("double")
    return joined.select(
        *[
            null_double.alias(c)
            if c in ("buyout_percent", "add_to_cart_conversion", "cart_to_order_conversion", "prime_price")
            else F.col(c)
            for c in FUNNEL_WITH_ADS_COLUMNS
        ]
    )


CAMPAIGN_DAY_COLUMNS = (
    "date_on", "advert_id", "views", "clicks", "atbs", "orders", "shks", "sum_price", "reported_spend",
    "billed_spend", "spend", "ctr_pct", "cpc", "cost_per_order", "drr_pct",
)


def campaign_daily_efficiency(stats: DataFrame, costs: DataFrame) -> DataFrame:
    """Per campaign and day: reach, clicks, orders and what they cost, before spend is spread over products.

    ``spend`` is the day's bill when there is one, else the spend the
    statistics report. Ratios are NULL when their base is zero: ``ctr_pct``
    = clicks / views x 100, ``cpc`` = spend / clicks, ``cost_per_order`` =
    spend / orders, ``drr_pct`` = spend / ordered value x 100 (the ad cost
    share of sales).
    """
    day_stats = stats.groupBy("advert_id", F.to_date("date_at").alias("date_on")).agg(
        F.sum("views").cast("bigint").alias("views"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("atbs").cast("bigint").alias("atbs"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("shks").cast("bigint").alias("shks"),
        F.sum(F.col("sum_price").cast(_MONEY)).cast("double").alias("sum_price"),
        F.sum(F.col("sum").cast(_MONEY)).cast("double").alias("reported_spend"),
    )
    bills = costs.groupBy(F.col("advert_id").alias("b_advert_id"), F.to_date("upd_time_at").alias("b_date")).agg(
        F.sum("upd_sum").cast("double").alias("billed_spend")
    )
    joined = day_stats.join(
        bills, (day_stats.advert_id == bills.b_advert_id) & (day_stats.date_on == bills.b_date), "left"
    )
    spend = F.coalesce(F.col("billed_spend"), F.col("reported_spend"))

    def ratio(num, den, scale: float = 1.0):
        return F.try_divide(num * F.lit(scale), F.when(den != 0, den.cast("double")))

    return joined.withColumn("spend", spend).select(
        "date_on", "advert_id", "views", "clicks", "atbs", "orders", "shks", "sum_price", "reported_spend",
        "billed_spend", "spend",
        ratio(F.col("clicks").cast("double"), F.col("views"), 100.0).alias("ctr_pct"),
        ratio(F.col("spend"), F.col("clicks")).alias("cpc"),
        ratio(F.col("spend"), F.col("orders")).alias("cost_per_order"),
        ratio(F.col("spend"), F.col("sum_price"), 100.0).alias("drr_pct"),
    )
