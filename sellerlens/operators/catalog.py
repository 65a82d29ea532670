"""Product catalogue views: the newest card rows, package volume and commission rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.columns import newest_first_key
from sellerlens.functions.latest import keep_latest

LATEST_CARD_BY_BARCODE_COLUMNS = (
    "nm_id", "subject_id", "subject_name", "vendor_code", "brand", "title", "barcode", "tech_size",
    "length", "width", "height",
)
LATEST_CARD_COLUMNS = (
    "nm_id", "subject_id", "subject_name", "vendor_code", "brand", "title", "length", "width", "height",
)

# Newest card first: greatest updated_at, an undated row counting as newest,
# then the greater size id.
def _card_order() -> tuple:
    return (newest_first_key("updated_at"), "chrt_id")


def latest_card_by_barcode(cards: DataFrame) -> DataFrame:
    """The newest card row per (barcode, nm_id); sizes without a barcode share one group per product."""
    return keep_latest(cards, ["barcode", "nm_id"], _card_order(), LATEST_CARD_BY_BARCODE_COLUMNS)


def latest_card(cards: DataFrame) -> DataFrame:
    """The newest card row per product, without size detail."""
    return keep_latest(cards, ["nm_id"], _card_order(), LATEST_CARD_COLUMNS)


def product_volume(cards: DataFrame) -> DataFrame:
    """Package volume in litres per product, and the litres above the first one.

    Each barcode is first given to its newest card row across all products
    (all undated barcodes form one group), so a barcode moved between
    products counts only for its current owner.
    """
    per_barcode = keep_latest(
        cards, ["barcode"], (*_card_order(), "nm_id"), ("nm_id", "length", "width", "height")
    )
    volume = (F.avg("length") * F.avg("width") * F.avg("height")) / F.lit(1000.0)
    return (
        per_barcode.groupBy("nm_id")
        .agg(volume.alias("total_volume_by_item"))
        .withColumn("volume_add_liter", F.col("total_volume_by_item") - F.lit(1.0))
    )


CARD_FACTS = ("title", "brand", "subject_name", "vendor_code", "length", "width", "height")


def card_history(card_feed: DataFrame) -> DataFrame:
    """Every version of each product card with the days it was valid, from the landed cards.

    The last card that landed on a day is that day's state. A version lasts while nothing
    in ``CARD_FACTS`` changes (NULL equals NULL), from ``valid_from`` up to, but not
    including, ``valid_to``, which is NULL for the current one. Cards without sizes count.
    """
    landed = card_feed.select(
        "nm_id", F.to_date("loaded_at").alias("valid_from"), "arrival_id", "title", "brand", "subject_name", "vendor_code",
        "dimensions.length", "dimensions.width", "dimensions.height",
    )
    states = keep_latest(landed, ["nm_id", "valid_from"], ["arrival_id"], ("nm_id", "valid_from", *CARD_FACTS))
    by_day = Window.partitionBy("nm_id").orderBy("valid_from")
    facts = F.struct(*CARD_FACTS)
    changed = states.withColumn("same", F.lag(facts).over(by_day).eqNullSafe(facts)).where(~F.col("same"))
    return changed.withColumn("valid_to", F.lead("valid_from").over(by_day)).select(
        "nm_id", "valid_from", "valid_to", *CARD_FACTS
    )


PRODUCT_COMMISSION_COLUMNS = (
    "upload_at", "kgvp_marketplace", "kgvp_supplier", "kgvp_supplier_express", "paid_storage_kgvp",
    "parent_id", "parent_name", "subject_id", "subject_name", "nm_id",
)


def product_commission(commissions: DataFrame, cards: DataFrame) -> DataFrame:
    """Every dated commission rate of each product's current category.

    The category comes from the product's newest card; products and rates
    without a partner are absent.
    """
    products = latest_card(cards).where(F.col("nm_id").isNotNull()).select("nm_id", "subject_name")
    rates = commissions.drop("response_id")
    return rates.join(products, "subject_name", "inner").select(*PRODUCT_COMMISSION_COLUMNS)


# --------------------------------------------------------------------------
# The same views in plain SQL over the landed tables (DuckDB dialect).
# --------------------------------------------------------------------------

CARD_HISTORY_SQL = """
WITH states AS (
  SELECT nm_id, CAST(loaded_at AS DATE) AS day, title, brand, subject_name, vendor_code,
         dimensions.length AS length, dimensions.width AS width, dimensions.height AS height
  FROM (SELECT DISTINCT ON (arrival_id) * FROM card_feed)
  QUALIFY row_number() OVER (PARTITION BY nm_id, CAST(loaded_at AS DATE) ORDER BY arrival_id DESC) = 1
),
versions AS (
  SELECT *, row(title, brand, subject_name, vendor_code, length, width, height) AS facts FROM states
),
starts AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY nm_id ORDER BY day) = 1
    OR facts IS DISTINCT FROM lag(facts) OVER (PARTITION BY nm_id ORDER BY day)
)
SELECT nm_id, day AS valid_from, lead(day) OVER (PARTITION BY nm_id ORDER BY day) AS valid_to,
       title, brand, subject_name, vendor_code, length, width, height
FROM starts
"""


def _cards_sql() -> str:
    from sellerlens.operators.loaders import STORED_CARDS_SQL

    return f"nmids_list AS ({STORED_CARDS_SQL})"


LATEST_CARD_BY_BARCODE_SQL = f"""
WITH {_cards_sql()}
SELECT nm_id, subject_id, subject_name, vendor_code, brand, title, barcode, tech_size, length, width, height
FROM nmids_list
QUALIFY row_number() OVER (PARTITION BY barcode, nm_id ORDER BY updated_at DESC NULLS FIRST, chrt_id DESC NULLS LAST) = 1
"""

LATEST_CARD_SQL = f"""
WITH {_cards_sql()}
SELECT nm_id, subject_id, subject_name, vendor_code, brand, title, length, width, height
FROM nmids_list
QUALIFY row_number() OVER (PARTITION BY nm_id ORDER BY updated_at DESC NULLS FIRST, chrt_id DESC NULLS LAST) = 1
"""

PRODUCT_VOLUME_SQL = f"""
WITH {_cards_sql()},
per_barcode AS (
  SELECT * FROM nmids_list
  QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY updated_at DESC NULLS FIRST, chrt_id DESC NULLS LAST,
                                                           nm_id DESC NULLS LAST) = 1
)
SELECT nm_id, avg(length) * avg(width) * avg(height) / 1000.0 AS total_volume_by_item,
       avg(length) * avg(width) * avg(height) / 1000.0 - 1.0 AS volume_add_liter
FROM per_barcode GROUP BY nm_id
"""


def _product_commission_sql() -> str:
    from sellerlens.operators.loaders import STORED_COMMISSIONS_SQL

    return f"""
WITH {_cards_sql()}, tariffs_commission AS ({STORED_COMMISSIONS_SQL}),
latest AS (
  SELECT nm_id, subject_name FROM nmids_list
  QUALIFY row_number() OVER (PARTITION BY nm_id ORDER BY updated_at DESC NULLS FIRST, chrt_id DESC NULLS LAST) = 1
)
SELECT c.upload_at, c.kgvp_marketplace, c.kgvp_supplier, c.kgvp_supplier_express, c.paid_storage_kgvp,
       c.parent_id, c.parent_name, c.subject_id, c.subject_name, l.nm_id
FROM tariffs_commission c JOIN latest l ON c.subject_name = l.subject_name
WHERE l.nm_id IS NOT NULL
"""


PRODUCT_COMMISSION_SQL = _product_commission_sql()
