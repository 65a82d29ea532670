"""Quantiles of any period, from stored summaries of single days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.operators.orders import latest_orders

# Ranks are off by about 1 in 500 with this size; a summary holds some thousand values at most.
SKETCH_SIZE = 2_000


def daily_summaries(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Per order day, category and measure the exact number of items and a sketch of their values.

    Measures are the price and the days from the order to its first sale. Summaries of
    several days can be merged, so a day is computed once, whatever periods are asked for.
    """
    items = latest_orders(orders, ("srid", "date_on", "subject", "price_with_disc")).where("srid IS NOT NULL AND date_on IS NOT NULL")
    sold = sales.where(F.col("srid").isNotNull() & F.col("sale_id").startswith("S")).groupBy(F.col("srid").alias("sold_srid")).agg(
        F.min("date_on").alias("sold_at")
    )
    micros = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("sold_at", "date_on"))
    days = (next(micros) - next(micros)) / F.lit(86_400_000_000.0)
    values = F.explode(F.array(
        F.struct(F.lit("price").alias("measure"), F.col("price_with_disc").alias("value")),
        F.struct(F.lit("delivery_days").alias("measure"), days.alias("value")),
    ))
    return (
        items.join(sold, F.col("srid") == F.col("sold_srid"), "left")
        .select(F.to_date("date_on").alias("day"), "subject", values.alias("of")).select("day", "subject", "of.*")
        .where(F.col("value").isNotNull())
        .groupBy("day", "subject", "measure")
        .agg(F.count("*").alias("items"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
    )


def period_quantiles(
    summaries: DataFrame, date_from: dt.date | None = None, date_to: dt.date | None = None, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Typical and extreme values per category and measure over the days from ``date_from`` to ``date_to``.

    Reads stored ``daily_summaries`` alone. ``items`` is exact, ``value`` approximate: its rank
    is off by less than one per cent of the items.
    """
    if date_from is not None:
        summaries = summaries.where(F.col("day") >= F.lit(date_from))
    if date_to is not None:
        summaries = summaries.where(F.col("day") <= F.lit(date_to))
    merged = summaries.groupBy("subject", "measure").agg(F.sum("items").alias("items"), F.kll_merge_agg_double("sketch").alias("sketch"))
    asked = F.array(*(
        F.struct(F.lit(int(p)).alias("percentile"), F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100.0)).alias("value"))
        for p in percentiles
    ))
    return merged.select("subject", "measure", "items", F.explode(asked).alias("of")).select(
        "subject", "measure", "of.percentile", "items", "of.value"
    )
