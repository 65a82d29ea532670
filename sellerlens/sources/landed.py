"""Landed API responses: unwrap each feed's envelope into one row per record.

Responses land as JSON text with their arrival position (``response_id``).
Each feed wraps its records differently; the records are the elements of
the envelope array. Bodies are parsed once into Spark's VARIANT type, which
keeps the JSON kinds (number, string, array, object) exact and lets the
envelope be taken apart on the JVM without a Python round trip.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.columns import spread_for_cpu

# Where each feed keeps its records inside the response body.
ENVELOPES: dict[str, str] = {
    "campaigns": "$.adverts",
    "fbs_stocks": "$.stocks",
    "fbs_warehouses": "$",
    "box_tariffs": "$.response.data.warehouseList",
    "commissions": "$.report",
}

RECORD_COLUMNS = ["response_id", "loaded_at", "feed", "request", "position", "record"]


def _envelope(feeds: Iterable[str]) -> Column:
    body = F.try_parse_json(F.col("body"))
    branches = None
    for feed in feeds:
        arr = F.try_variant_get(body, ENVELOPES[feed], "array<variant>")
        branches = (F.when(F.col("feed") == feed, arr) if branches is None
                    else branches.when(F.col("feed") == feed, arr))
    return branches


def read_feed(landed: DataFrame, feeds: Iterable[str] | None = None) -> DataFrame:
    """One row per envelope element: response_id, loaded_at, feed, request, position, record.

    ``position`` is the 0-based index in the envelope array and ``record``
    the element as JSON text. Bodies that are not JSON, or whose envelope
    is missing or not an array, give no rows (see :func:`rejected_responses`).
    """
    feeds = list(feeds or ENVELOPES)
    # Replayed landing files are exact copies sharing a response_id, so they meet in one task.
    asked = landed.where(F.col("feed").isin(feeds)).select("response_id", "loaded_at", "feed", "request", "body")
    unique = spread_for_cpu(asked, "response_id").distinct()
    return unique.select(
        "response_id", "loaded_at", "feed", "request",
        F.posexplode(_envelope(feeds)).alias("position", "element"),
    ).select(
        "response_id", "loaded_at", "feed", "request",
        F.col("position").cast("int").alias("position"),
        F.to_json(F.col("element")).alias("record"),
    )


def read_feed_variant(landed: DataFrame, feed: str) -> DataFrame:
    """Like :func:`read_feed` for one feed, with the record kept as a VARIANT value.

    Records of replayed responses come again: the merge by key that follows keeps
    one of them, so no shuffle of whole bodies is spent on finding copies.
    """
    return spread_for_cpu(landed.where(F.col("feed") == feed)).select(
        "response_id", "loaded_at", "request",
        F.posexplode(_envelope([feed])).alias("position", "record"),
    )


def rejected_responses(landed: DataFrame, feeds: Iterable[str] | None = None) -> DataFrame:
    """Responses of known feeds that yield nothing, with the reason."""
    feeds = list(feeds or ENVELOPES)
    parsed = F.try_parse_json(F.col("body"))
    return spread_for_cpu(landed.where(F.col("feed").isin(feeds))).select(
        "response_id", "loaded_at", "feed",
        F.when(parsed.isNull(), F.lit("body is not valid JSON"))
        .when(_envelope(feeds).isNull(), F.lit("envelope missing or not an array"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull()).distinct()
