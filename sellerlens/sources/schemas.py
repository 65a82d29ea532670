"""Explicit schemas of the landed feed tables.

Feeds are always read with these schemas, never inferred: a landed file that
drifts from them fails loudly (or yields NULLs for missing columns) instead of
silently changing the types of the stored tables.
"""

from __future__ import annotations



def _schema(ddl: str) -> str:
    """Schemas are kept as DDL text; readers accept it directly."""
    return ddl


_ORDER_COMMON = (
    "warehouse_name STRING, warehouse_type STRING, country_name STRING, oblast_okrug_name STRING, "
    "region_name STRING, supplier_article STRING, nm_id BIGINT, barcode STRING, category STRING, "
    "subject STRING, brand STRING, tech_size STRING, income_id BIGINT, is_supply BOOLEAN, "
    "is_realization BOOLEAN, total_price DOUBLE, discount_percent INT, spp DOUBLE"
)

FEED_SCHEMAS: dict[str, str] = {
    "order_feed": _schema(
        "arrival_id BIGINT, loaded_at TIMESTAMP_NTZ, date TIMESTAMP_NTZ, last_change_date TIMESTAMP_NTZ, "
        + _ORDER_COMMON
        + ", finished_price DOUBLE, price_with_disc DOUBLE, is_cancel BOOLEAN, cancel_date TIMESTAMP_NTZ, "
        "order_type STRING, sticker STRING, g_number STRING, srid STRING"
    ),
    "sale_feed": _schema(
        "arrival_id BIGINT, loaded_at TIMESTAMP_NTZ, date TIMESTAMP_NTZ, last_change_date TIMESTAMP_NTZ, "
        + _ORDER_COMMON
        + ", payment_sale_amount INT, for_pay DOUBLE, finished_price DOUBLE, price_with_disc DOUBLE, "
        "sale_id STRING, order_type STRING, sticker STRING, g_number STRING, srid STRING"
    ),
    "stock_feed": _schema(
        "arrival_id BIGINT, loaded_at TIMESTAMP_NTZ, last_change_date TIMESTAMP_NTZ, warehouse_name STRING, "
        "supplier_article STRING, nm_id BIGINT, barcode STRING, quantity INT, in_way_to_client INT, "
        "in_way_from_client INT, quantity_full INT, category STRING, subject STRING, brand STRING, "
        "tech_size STRING, price DOUBLE, discount DOUBLE, is_supply BOOLEAN, is_realization BOOLEAN, "
        "sc_code STRING"
    ),
    "storage_feed": _schema(
        "arrival_id BIGINT, loaded_at TIMESTAMP_NTZ, date DATE, log_warehouse_coef DOUBLE, office_id BIGINT, "
        "warehouse STRING, warehouse_coef DOUBLE, gi_id BIGINT, chrt_id BIGINT, size STRING, barcode STRING, "
        "subject STRING, brand STRING, vendor_code STRING, nm_id BIGINT, volume DOUBLE, calc_type STRING, "
        "warehouse_price DOUBLE, barcodes_count INT, pallet_place_code INT, pallet_count DOUBLE, "
        "original_date DATE"
    ),
    "acceptance_feed": _schema(
        "arrival_id BIGINT, loaded_at TIMESTAMP_NTZ, income_id BIGINT, nm_id BIGINT, shk_create_date DATE, "
        "count INT, gi_create_date DATE, subject_name STRING, total DOUBLE"
    ),
    "card_feed": _schema(
        "arrival_id BIGINT, loaded_at TIMESTAMP_NTZ, nm_id BIGINT, imt_id BIGINT, nm_uuid STRING, "
        "subject_id STRING, subject_name STRING, vendor_code STRING, brand STRING, title STRING, "
        "dimensions STRUCT<length: INT, width: INT, height: INT>, "
        "sizes ARRAY<STRUCT<chrt_id: BIGINT, tech_size: STRING, market_size: STRING, skus: ARRAY<STRING>>>, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "funnel_feed": _schema(
        "arrival_id BIGINT, loaded_at TIMESTAMP_NTZ, nm_id BIGINT, imt_name STRING, vendor_code STRING, "
        "history ARRAY<STRUCT<dt: DATE, open_card_count: INT, add_to_cart_count: INT, orders_count: INT, "
        "orders_sum_rub: BIGINT, buyouts_count: INT, buyouts_sum_rub: BIGINT, buyout_percent: INT, "
        "add_to_cart_conversion: DOUBLE, cart_to_order_conversion: INT>>"
    ),
    "funnel_archive": _schema(
        "archive_id BIGINT, loaded_at TIMESTAMP_NTZ, file_name STRING, content BINARY"
    ),
    "ad_cost_feed": _schema(
        "arrival_id BIGINT, loaded_at TIMESTAMP_NTZ, upd_num BIGINT, upd_time STRING, upd_sum BIGINT, "
        "advert_id BIGINT, camp_name STRING, advert_type INT, payment_type STRING, advert_status INT"
    ),
    "ad_stat_feed": _schema("arrival_id BIGINT, loaded_at TIMESTAMP_NTZ, body STRING"),
    "landed_responses": _schema(
        "response_id BIGINT, loaded_at TIMESTAMP_NTZ, feed STRING, request STRING, body STRING"
    ),
}

FEED_NAMES = tuple(FEED_SCHEMAS)
