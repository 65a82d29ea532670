"""Funnel views: one funnel history stitched from the recent feed and archived reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FUNNEL_MEASURES = (
    "open_card_count", "add_to_cart_count", "orders_count", "orders_sum_rub", "buyouts_count", "buyouts_sum_rub",
)
STITCHED_COLUMNS = ("dt_on", "nm_id", *FUNNEL_MEASURES)


def funnel_stitched(recent: DataFrame, history: DataFrame) -> DataFrame:
    """All recent funnel days, plus history strictly before the earliest recent day.

    The cut-off is one global date. It is computed as a one-row aggregate and
    broadcast (a single row, whatever the data size), so the history is
    filtered without a shuffle. An empty recent table gives no rows.
    """
    first_recent = recent.agg(F.min("dt_on").alias("first_recent_day"))
    older = history.join(F.broadcast(first_recent), F.col("dt_on") < F.col("first_recent_day"), "inner")
    return recent.select(*STITCHED_COLUMNS).unionByName(older.select(*STITCHED_COLUMNS))
