"""Feed loaders: type and flatten each landed feed into its stored table's rows.

Every loader is described by a :class:`Loader`: the feed it reads, a pure
``prepare`` function from the landed rows to typed rows (plus the ordering
columns that decide which arrival wins), the merge key and the stored
columns. Merging onto the stored table is the same for all of them
(:func:`sellerlens.functions.latest.merge_latest`): per key, NULL matching
NULL, the greatest arrival wins; nothing is deleted.

Loaders that can reject input also expose a ``rejects`` function giving the
rejected rows with their reason, so they can be quarantined.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.columns import (
    DECIMAL_NUMBER,
    INTEGER_LITERAL,
    ISO_DATE,
    decimal_comma_to_double,
    keep_where,
    parse_iso_utc,
    spread_for_cpu,
)
from sellerlens.sources.archives import read_csv_lines
from sellerlens.sources.landed import read_feed_variant


@dataclass(frozen=True)
class Loader:
    name: str
    table: str
    feed: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    columns: tuple[str, ...]
    prepare: Callable[[DataFrame], DataFrame]
    rejects: Callable[[DataFrame], DataFrame] | None = None
    keep_latest_non_null: tuple[str, ...] = field(default_factory=tuple)
    date_column: str | None = None


def _cols(ddl: str) -> tuple[str, ...]:
    return tuple(part.strip().split(" ")[0] for part in ddl.split(","))


# --------------------------------------------------------------------------
# Plain feeds: rename and copy.
# --------------------------------------------------------------------------

ORDER_COLUMNS = _cols(
    "arrival_id bigint, date_on timestamp_ntz, last_change_date_on timestamp_ntz, warehouse_name string, "
    "warehouse_type string, country_name string, oblast_okrug_name string, region_name string, "
    "supplier_article string, nm_id bigint, barcode string, category string, subject string, brand string, "
    "tech_size string, income_id bigint, is_supply boolean, is_realization boolean, total_price double, "
    "discount_percent int, spp double, finished_price double, price_with_disc double, is_cancel boolean, "
    "cancel_date_at timestamp_ntz, order_type string, sticker string, g_number string, srid string"
)


def prepare_orders(feed: DataFrame) -> DataFrame:
    return feed.withColumnsRenamed(
        {"date": "date_on", "last_change_date": "last_change_date_on", "cancel_date": "cancel_date_at"}
    ).select(*ORDER_COLUMNS)


SALE_COLUMNS = _cols(
    "arrival_id bigint, date_on timestamp_ntz, last_change_date_at timestamp_ntz, warehouse_name string, "
    "warehouse_type string, country_name string, oblast_okrug_name string, region_name string, "
    "supplier_article string, nm_id bigint, barcode string, category string, subject string, brand string, "
    "tech_size string, income_id bigint, is_supply boolean, is_realization boolean, total_price double, "
    "discount_percent int, spp double, payment_sale_amount int, for_pay double, finished_price double, "
    "price_with_disc double, sale_id string, order_type string, sticker string, g_number string, srid string"
)


def prepare_sales(feed: DataFrame) -> DataFrame:
    return feed.withColumnsRenamed({"date": "date_on", "last_change_date": "last_change_date_at"}).select(
        *SALE_COLUMNS
    )


STOCK_COLUMNS = _cols(
    "arrival_id bigint, date_receiving date, last_change_date_at timestamp_ntz, warehouse_name string, "
    "supplier_article string, nm_id bigint, barcode string, quantity int, in_way_to_client int, "
    "in_way_from_client int, quantity_full int, category string, subject string, brand string, "
    "tech_size string, price double, discount double, is_supply boolean, is_realization boolean, sc_code string"
)


def prepare_stocks(feed: DataFrame) -> DataFrame:
    """The snapshot date is the calendar date of the load."""
    return (
        feed.withColumn("date_receiving", F.to_date("loaded_at"))
        .withColumnRenamed("last_change_date", "last_change_date_at")
        .select(*STOCK_COLUMNS)
    )


STORAGE_COLUMNS = _cols(
    "arrival_id bigint, date_on date, log_warehouse_coef double, office_id bigint, warehouse string, "
    "warehouse_coef double, gi_id bigint, chrt_id bigint, size string, barcode string, subject string, "
    "brand string, vendor_code string, nm_id bigint, volume double, calc_type string, warehouse_price double, "
    "barcodes_count int, pallet_place_code int, pallet_count double, original_date_on date"
)


def prepare_storage(feed: DataFrame) -> DataFrame:
    return feed.withColumnsRenamed({"date": "date_on", "original_date": "original_date_on"}).select(
        *STORAGE_COLUMNS
    )


ACCEPTANCE_COLUMNS = _cols(
    "arrival_id bigint, income_id bigint, nm_id bigint, shk_create_date_on date, count int, "
    "gi_create_date_on date, subject_name string, total double"
)


def prepare_acceptance(feed: DataFrame) -> DataFrame:
    return feed.withColumnsRenamed(
        {"shk_create_date": "shk_create_date_on", "gi_create_date": "gi_create_date_on"}
    ).select(*ACCEPTANCE_COLUMNS)


# --------------------------------------------------------------------------
# Ad bills: the charge time must parse.
# --------------------------------------------------------------------------

AD_COST_COLUMNS = _cols(
    "arrival_id bigint, upd_num bigint, upd_time_at timestamp_ntz, upd_sum bigint, advert_id bigint, "
    "camp_name string, advert_type int, payment_type string, advert_status int"
)


def _typed_ad_costs(feed: DataFrame) -> DataFrame:
    return feed.withColumn("upd_time_at", parse_iso_utc("upd_time"))


def prepare_ad_costs(feed: DataFrame) -> DataFrame:
    return keep_where(_typed_ad_costs(feed), F.col("upd_time_at").isNotNull(), AD_COST_COLUMNS)


def reject_ad_costs(feed: DataFrame) -> DataFrame:
    return (
        _typed_ad_costs(feed)
        .where(F.col("upd_time_at").isNull())
        .select(
            "arrival_id", "loaded_at", "advert_id", "upd_time",
            F.when(F.col("upd_time").isNull(), F.lit("charge time is NULL"))
            .otherwise(F.lit("charge time is not ISO 8601"))
            .alias("reason"),
        )
    )


# --------------------------------------------------------------------------
# Nested feeds: cards and the recent funnel.
# --------------------------------------------------------------------------

CARD_COLUMNS = _cols(
    "arrival_id bigint, nm_id bigint, imt_id bigint, nm_uuid string, subject_id string, subject_name string, "
    "vendor_code string, brand string, title string, barcode string, chrt_id bigint, tech_size string, "
    "market_size string, length int, width int, height int, created_at timestamp_ntz, updated_at timestamp_ntz"
)


def prepare_cards(feed: DataFrame) -> DataFrame:
    """One row per size; the barcode is the size's first SKU; cards without sizes give none."""
    sized = feed.select("*", F.posexplode("sizes").alias("size_pos", "size"))
    return sized.select(
        "arrival_id", "nm_id", "imt_id", "nm_uuid", "subject_id", "subject_name", "vendor_code", "brand",
        "title",
        F.get(F.col("size.skus"), 0).alias("barcode"),
        F.col("size.chrt_id").alias("chrt_id"),
        F.col("size.tech_size").alias("tech_size"),
        F.col("size.market_size").alias("market_size"),
        F.col("dimensions.length").alias("length"),
        F.col("dimensions.width").alias("width"),
        F.col("dimensions.height").alias("height"),
        "created_at", "updated_at",
        F.col("size_pos").cast("int").alias("size_pos"),
    )


FUNNEL_METRICS = (
    "open_card_count", "add_to_cart_count", "orders_count", "orders_sum_rub", "buyouts_count",
    "buyouts_sum_rub", "buyout_percent", "add_to_cart_conversion", "cart_to_order_conversion",
)
FUNNEL_COLUMNS = ("arrival_id", "nm_id", "imt_name", "vendor_code", "dt_on", *FUNNEL_METRICS)


def prepare_funnel(feed: DataFrame) -> DataFrame:
    """One row per product and history day."""
    days = feed.select(
        "arrival_id", "nm_id", "imt_name", "vendor_code", F.posexplode("history").alias("day_pos", "day")
    )
    return days.select(
        "arrival_id", "nm_id", "imt_name", "vendor_code",
        F.col("day.dt").alias("dt_on"),
        *[F.col(f"day.{m}").alias(m) for m in FUNNEL_METRICS],
        F.col("day_pos").cast("int").alias("day_pos"),
    )


# --------------------------------------------------------------------------
# Historical funnel from zipped CSV reports.
# --------------------------------------------------------------------------

# CSV header fields of the historical funnel report and their stored names.
HISTORY_INT_FIELDS = {
    "openCardCount": ("open_card_count", "int"),
    "addToCartCount": ("add_to_cart_count", "int"),
    "ordersCount": ("orders_count", "int"),
    "ordersSumRub": ("orders_sum_rub", "bigint"),
    "buyoutsCount": ("buyouts_count", "int"),
    "buyoutsSumRub": ("buyouts_sum_rub", "bigint"),
    "cancelCount": ("cancel_count", "int"),
    "cancelSumRub": ("cancel_sum_rub", "bigint"),
    "buyoutPercent": ("buyout_percent", "int"),
}
HISTORY_DOUBLE_FIELDS = {
    "addToCartConversion": "add_to_cart_conversion",
    "cartToOrderConversion": "cart_to_order_conversion",
}
HISTORY_COLUMNS = (
    "archive_id", "nm_id", "dt_on", "open_card_count", "add_to_cart_count", "orders_count", "orders_sum_rub",
    "buyouts_count", "buyouts_sum_rub", "cancel_count", "cancel_sum_rub", "buyout_percent",
    "add_to_cart_conversion", "cart_to_order_conversion",
)


def _typed_history(archives: DataFrame) -> DataFrame:
    """Each CSV line typed field by field, with the first reason to drop it (NULL to keep).

    The cells are first lifted into one column per field, so each cell is
    looked up once and the typing below works on plain columns.
    """
    fields = ["nmID", "dt", *HISTORY_INT_FIELDS, *HISTORY_DOUBLE_FIELDS]
    lifted = read_csv_lines(archives).select(
        "archive_id", "line_no",
        *[(F.array_position(F.col("fields"), f) > 0).alias(f"has_{f}") for f in fields],
        *[F.trim(F.get(F.col("cells"), (F.array_position(F.col("fields"), f) - 1).cast("int"))).alias(f"val_{f}")
          for f in fields],
    )
    out: list[Column] = [F.col("archive_id"), F.col("line_no")]
    problems: list[tuple[str, str]] = [("nm_id", "nmID is not an integer"), ("dt_on", "dt is not a date")]

    nm = F.col("val_nmID")
    out.append(F.when(F.coalesce(nm.rlike(INTEGER_LITERAL), F.lit(False)), nm.try_cast("bigint")).alias("nm_id"))
    day = F.col("val_dt")
    out.append(F.when(F.coalesce(day.rlike(ISO_DATE), F.lit(False)), day.try_cast("date")).alias("dt_on"))

    for field, (name, typ) in [*HISTORY_INT_FIELDS.items(), *[(f, (n, "double")) for f, n in HISTORY_DOUBLE_FIELDS.items()]]:
        present, text = F.col(f"has_{field}"), F.col(f"val_{field}")
        numeric = F.coalesce(text.rlike(DECIMAL_NUMBER), F.lit(False))
        # Fractions in integer metrics are truncated toward zero: 12.7 gives 12.
        cast = text.try_cast("double") if typ == "double" else text.try_cast("decimal(38,10)").try_cast(typ)
        out.append(F.when(~present, F.lit(0).cast(typ)).when(numeric, cast).alias(name))
        problems.append((name, f"{field} is not a number"))

    typed = lifted.select(*out)
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(msg)) for c, msg in problems])
    return typed.withColumn("reason", reason)


def prepare_funnel_history(archives: DataFrame) -> DataFrame:
    typed = _typed_history(archives)
    return keep_where(typed, F.col("reason").isNull(), [*HISTORY_COLUMNS, "line_no"])


def reject_funnel_history(archives: DataFrame) -> DataFrame:
    return keep_where(_typed_history(archives), F.col("reason").isNotNull(), ["archive_id", "line_no", "reason"])


# --------------------------------------------------------------------------
# Landed JSON responses (read through their envelopes).
# --------------------------------------------------------------------------


def _v(record: Column, path: str, typ: str) -> Column:
    """A typed leaf of a VARIANT record: read as text, then cast, NULL on mismatch."""
    text = F.try_variant_get(record, path, "string")
    if typ in ("int", "bigint"):
        return text.try_cast("decimal(38,10)").try_cast(typ)
    return text.try_cast(typ)


FBS_STOCK_COLUMNS = ("response_id", "date_on", "warehouse_id", "amount", "sku")


def prepare_fbs_stocks(landed: DataFrame) -> DataFrame:
    rec = read_feed_variant(landed, "fbs_stocks")
    return rec.select(
        "response_id",
        F.to_date("loaded_at").alias("date_on"),
        F.get_json_object("request", "$.warehouseId").try_cast("bigint").alias("warehouse_id"),
        _v(F.col("record"), "$.amount", "int").alias("amount"),
        F.try_variant_get("record", "$.sku", "string").alias("sku"),
        F.col("position").cast("int").alias("position"),
    )


FBS_WAREHOUSE_COLUMNS = ("response_id", "name", "office_id", "warehouse_id", "cargo_type", "delivery_type")


def prepare_fbs_warehouses(landed: DataFrame) -> DataFrame:
    rec = read_feed_variant(landed, "fbs_warehouses")
    r = F.col("record")
    return rec.select(
        "response_id",
        F.try_variant_get(r, "$.name", "string").alias("name"),
        _v(r, "$.officeId", "bigint").alias("office_id"),
        _v(r, "$.id", "bigint").alias("warehouse_id"),
        _v(r, "$.cargoType", "int").alias("cargo_type"),
        _v(r, "$.deliveryType", "int").alias("delivery_type"),
        F.col("position").cast("int").alias("position"),
    )


CAMPAIGN_COLUMNS = ("response_id", "advert_type", "advert_status", "advert_count", "advert_id", "change_time_at")


def _campaign_elements(landed: DataFrame) -> DataFrame:
    groups = read_feed_variant(landed, "campaigns")
    g = F.col("record")
    elements = groups.select(
        "response_id", "loaded_at",
        F.col("position").cast("int").alias("group_pos"),
        _v(g, "$.type", "int").alias("advert_type"),
        _v(g, "$.status", "int").alias("advert_status"),
        _v(g, "$.count", "int").alias("advert_count"),
        F.posexplode(F.try_variant_get(g, "$.advert_list", "array<variant>")).alias("element_pos", "element"),
    )
    e = F.col("element")
    return elements.select(
        "response_id", "loaded_at", "group_pos", F.col("element_pos").cast("int").alias("element_pos"),
        "advert_type", "advert_status", "advert_count",
        _v(e, "$.advertId", "bigint").alias("advert_id"),
        F.try_variant_get(e, "$.changeTime", "string").alias("change_time"),
        parse_iso_utc(F.try_variant_get(e, "$.changeTime", "string")).alias("change_time_at"),
    )


def prepare_campaigns(landed: DataFrame) -> DataFrame:
    return keep_where(
        _campaign_elements(landed), F.col("change_time_at").isNotNull(), [*CAMPAIGN_COLUMNS, "group_pos", "element_pos"]
    )


def reject_campaigns(landed: DataFrame) -> DataFrame:
    return _campaign_elements(landed).where(F.col("change_time_at").isNull()).select(
        "response_id", "group_pos", "element_pos", "advert_id", "change_time",
        F.lit("changeTime is not ISO 8601").alias("reason"),
    )


BOX_TARIFF_FIELDS = {
    "boxDeliveryAndStorageExpr": "box_delivery_and_storage_expr",
    "boxDeliveryBase": "box_delivery_base",
    "boxDeliveryLiter": "box_delivery_liter",
    "boxStorageBase": "box_storage_base",
    "boxStorageLiter": "box_storage_liter",
}
BOX_TARIFF_COLUMNS = ("response_id", "upload_at", "warehouse_name", *BOX_TARIFF_FIELDS.values())


def prepare_box_tariffs(landed: DataFrame) -> DataFrame:
    rec = read_feed_variant(landed, "box_tariffs")
    r = F.col("record")
    return rec.select(
        "response_id",
        F.to_date("loaded_at").alias("upload_at"),
        F.try_variant_get(r, "$.warehouseName", "string").alias("warehouse_name"),
        *[
            decimal_comma_to_double(F.try_variant_get(r, f"$.{src}", "string")).alias(dst)
            for src, dst in BOX_TARIFF_FIELDS.items()
        ],
        F.col("position").cast("int").alias("position"),
    )


COMMISSION_COLUMNS = (
    "response_id", "upload_at", "kgvp_marketplace", "kgvp_supplier", "kgvp_supplier_express",
    "paid_storage_kgvp", "parent_id", "parent_name", "subject_id", "subject_name",
)


def prepare_commissions(landed: DataFrame) -> DataFrame:
    rec = read_feed_variant(landed, "commissions")
    r = F.col("record")
    return rec.select(
        "response_id",
        F.to_date("loaded_at").alias("upload_at"),
        _v(r, "$.kgvpMarketplace", "double").alias("kgvp_marketplace"),
        _v(r, "$.kgvpSupplier", "double").alias("kgvp_supplier"),
        _v(r, "$.kgvpSupplierExpress", "double").alias("kgvp_supplier_express"),
        _v(r, "$.paidStorageKgvp", "double").alias("paid_storage_kgvp"),
        _v(r, "$.parentID", "int").alias("parent_id"),
        F.try_variant_get(r, "$.parentName", "string").alias("parent_name"),
        _v(r, "$.subjectID", "int").alias("subject_id"),
        F.try_variant_get(r, "$.subjectName", "string").alias("subject_name"),
        F.col("position").cast("int").alias("position"),
    )


# --------------------------------------------------------------------------
# Ad statistics: validate each campaign object, then flatten.
# --------------------------------------------------------------------------

AD_STAT_INT_FIELDS = ("views", "clicks", "atbs", "orders", "shks", "canceled")
AD_STAT_FLOAT_FIELDS = ("ctr", "cpc", "sum", "cr", "sum_price")
AD_STAT_COLUMNS = _cols(
    "arrival_id bigint, date_at timestamp_ntz, app_type int, name string, nm_id bigint, views int, clicks int, "
    "ctr double, cpc double, sum double, atbs int, orders int, cr double, shks int, sum_price double, "
    "avg_position int, advert_id bigint, canceled int"
)

# Patterns used inside SQL text, written without backslashes (SQL string
# literals would consume them).
_INTEGRAL_TEXT = "^ *[+-]?[0-9]+([.]0*)? *$"
_NUMBER_TEXT = "^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *$"


def _kind(x: str) -> str:
    return f"regexp_extract(schema_of_variant({x}), '^[A-Z]+', 0)"


def _int_ok(x: str) -> str:
    """Text of an integer field: an integer, an integral number, or a string of one."""
    return f"({x} IS NULL OR {x} RLIKE '{_INTEGRAL_TEXT}')"


def _float_ok(x: str) -> str:
    """Text of a float field: a number or a numeric string."""
    return f"({x} IS NULL OR {x} RLIKE '{_NUMBER_TEXT}')"


def _str_ok(x: str) -> str:
    """A VARIANT leaf that must hold a string."""
    return f"({x} IS NULL OR {_kind(x)} IN ('VOID', 'STRING'))"


# The campaign object's shape. Casting a body to it fails (gives NULL) exactly
# when a container has the wrong kind: the body or an element is not an
# object, or days, apps, nms or boosterStats is not an array. Numeric leaves
# are read as their text (a JSON number and a numeric string give the same
# text, anything else fails the patterns below); date and name leaves stay
# VARIANT so their kind can be checked.
_METRICS = ", ".join(f"`{f}`: string" for f in (*AD_STAT_INT_FIELDS, *AD_STAT_FLOAT_FIELDS))
_NM_SHAPE = f"struct<name: variant, nmId: string, {_METRICS}>"
AD_STAT_SHAPE = (
    f"struct<advertId: string, {_METRICS}, "
    f"days: array<struct<date: variant, {_METRICS}, apps: array<struct<appType: string, {_METRICS}, "
    f"nms: array<{_NM_SHAPE}>>>>>, "
    "boosterStats: array<struct<date: variant, nm: string, avg_position: string>>>"
)


def _ad_stat_leaves_sql() -> str:
    """SQL predicate over the shaped campaign ``c``: every leaf has an acceptable kind."""

    def metrics(level: str) -> list[str]:
        return [_int_ok(f"{level}.`{f}`") for f in AD_STAT_INT_FIELDS] + [
            _float_ok(f"{level}.`{f}`") for f in AD_STAT_FLOAT_FIELDS
        ]

    nm_checks = " AND ".join([_str_ok("n.name"), _int_ok("n.nmId"), *metrics("n")])
    app_checks = " AND ".join(
        [_int_ok("a.appType"), *metrics("a"), f"forall(coalesce(a.nms, array()), n -> n IS NULL OR ({nm_checks}))"]
    )
    day_checks = " AND ".join(
        [_str_ok("d.date"), *metrics("d"), f"forall(coalesce(d.apps, array()), a -> a IS NULL OR ({app_checks}))"]
    )
    booster_checks = " AND ".join([_str_ok("b.date"), _int_ok("b.nm"), _float_ok("b.avg_position")])
    return " AND ".join(
        [
            _int_ok("c.advertId"),
            *metrics("c"),
            f"forall(coalesce(c.days, array()), d -> d IS NULL OR ({day_checks}))",
            f"forall(coalesce(c.boosterStats, array()), b -> b IS NULL OR ({booster_checks}))",
        ]
    )


def _leaf(c: Column, typ: str) -> Column:
    """The text of a numeric leaf as a typed value, NULL on mismatch."""
    text = F.trim(c)
    if typ in ("int", "bigint"):
        return text.try_cast("decimal(38,10)").try_cast(typ)
    return text.try_cast(typ)


def _parse_day(text: Column) -> Column:
    """A day or booster date: ISO date-time (shifted to UTC) or a bare date."""
    t = F.trim(text)
    return F.when(t.rlike(ISO_DATE), t.try_cast("date").cast("timestamp_ntz")).otherwise(parse_iso_utc(t))


def _checked_ad_stats(feed: DataFrame) -> DataFrame:
    parsed = spread_for_cpu(feed).select("arrival_id", "loaded_at", "body", F.try_parse_json("body").alias("v"))
    shaped = parsed.withColumn("c", F.try_variant_get("v", "$", AD_STAT_SHAPE))
    return shaped.withColumn(
        "reason",
        F.when(F.col("v").isNull(), F.lit("body is not valid JSON"))
        .when(F.col("c").isNull(), F.lit("an object or array has the wrong kind"))
        .when(~F.coalesce(F.expr(_ad_stat_leaves_sql()), F.lit(False)), F.lit("a field has the wrong kind")),
    )


def _entries() -> Column:
    """Every product entry and every booster entry of a campaign object, as one array.

    Product entries carry their day's date and app type and their positions;
    booster entries their product, date, position and average position.
    Exploding this one array keeps each object's parsing and validation to a
    single pass.
    """
    empty = F.array()
    null_text = F.lit(None).cast("string")
    null_int = F.lit(None).cast("int")

    def product(d: Column, di: Column, a: Column, ai: Column, n: Column, ni: Column) -> Column:
        return F.named_struct(
            F.lit("kind"), F.lit(0), F.lit("day_pos"), di, F.lit("app_pos"), ai, F.lit("nm_pos"), ni,
            F.lit("date_text"), F.try_variant_get(d["date"], "$", "string"), F.lit("app_type"), a["appType"],
            F.lit("nm"), n, F.lit("b_nm"), null_text, F.lit("b_date"), null_text, F.lit("b_avg"), null_text,
        )

    def booster(b: Column, bi: Column) -> Column:
        return F.named_struct(
            F.lit("kind"), F.lit(1), F.lit("day_pos"), bi, F.lit("app_pos"), null_int, F.lit("nm_pos"), null_int,
            F.lit("date_text"), null_text, F.lit("app_type"), null_text, F.lit("nm"), F.lit(None).cast(_NM_SHAPE),
            F.lit("b_nm"), b["nm"], F.lit("b_date"), F.try_variant_get(b["date"], "$", "string"),
            F.lit("b_avg"), b["avg_position"],
        )

    products = F.flatten(F.flatten(F.transform(
        F.coalesce(F.col("c.days"), empty),
        lambda d, di: F.transform(
            F.coalesce(d["apps"], empty),
            lambda a, ai: F.transform(
                F.coalesce(a["nms"], empty), lambda n, ni: product(d, di, a, ai, n, ni)
            ),
        ),
    )))
    boosters = F.transform(F.coalesce(F.col("c.boosterStats"), empty), booster)
    return F.concat(products, boosters)


def prepare_ad_stats(feed: DataFrame) -> DataFrame:
    """One row per product of each valid campaign object, with its booster position.

    Products and booster entries of an object come out of one explode; the
    booster position of a product and day is then the one of its last
    booster entry, found with a window over (object, product, day), so the
    cost stays linear in the entries and each object is parsed once.
    """
    valid = keep_where(_checked_ad_stats(feed), F.col("reason").isNull(), ["arrival_id", "c"])
    rows = valid.select(
        "arrival_id", _leaf(F.col("c.advertId"), "bigint").alias("advert_id"), F.explode(_entries()).alias("e")
    )
    is_product = F.col("e.kind") == 0
    date_text = F.col("e.date_text")
    typed = rows.select(
        "arrival_id", "advert_id", is_product.alias("is_product"),
        F.col("e.day_pos").alias("day_pos"), F.col("e.app_pos").alias("app_pos"), F.col("e.nm_pos").alias("nm_pos"),
        (date_text.isNotNull() & (F.trim(date_text) != "")).alias("dated"),
        F.when(is_product, _parse_day(date_text)).otherwise(_parse_day(F.col("e.b_date"))).alias("date_at"),
        F.when(is_product, _leaf(F.col("e.nm.nmId"), "bigint")).otherwise(_leaf(F.col("e.b_nm"), "bigint"))
        .alias("nm_id"),
        F.round(_leaf(F.col("e.b_avg"), "double"), 0).try_cast("int").alias("b_avg_position"),
        _leaf(F.col("e.app_type"), "int").alias("app_type"),
        F.try_variant_get("e.nm.name", "$", "string").alias("name"),
        *[_leaf(F.col(f"e.nm.`{f}`"), "int").alias(f) for f in AD_STAT_INT_FIELDS],
        *[_leaf(F.col(f"e.nm.`{f}`"), "double").alias(f) for f in AD_STAT_FLOAT_FIELDS],
        F.col("e.nm").isNotNull().alias("has_nm"),
    )
    same_product_day = Window.partitionBy("arrival_id", "nm_id", "date_at")
    booster_entry = ~F.col("is_product") & F.col("nm_id").isNotNull() & F.col("date_at").isNotNull()
    last_position = F.max_by(
        F.when(booster_entry, F.col("b_avg_position")), F.when(booster_entry, F.col("day_pos"))
    ).over(same_product_day)
    # Product rows of dated days only; days without a date are skipped.
    with_positions = typed.withColumn("avg_position", last_position).where(
        F.col("is_product") & F.col("has_nm") & F.col("dated") & F.col("date_at").isNotNull()
    )
    return with_positions.select(
        *AD_STAT_COLUMNS,
        F.col("day_pos").cast("int").alias("day_pos"),
        F.col("app_pos").cast("int").alias("app_pos"),
        F.col("nm_pos").cast("int").alias("nm_pos"),
    )


def reject_ad_stats(feed: DataFrame) -> DataFrame:
    """Campaign objects that are rejected whole, and those with days that cannot be stored for lack of a readable date."""

    def unreadable(day: Column) -> Column:
        text = F.try_variant_get(day["date"], "$", "string")
        return text.isNotNull() & (F.trim(text) != "") & _parse_day(text).isNull()

    lost_days = F.coalesce(F.exists("c.days", unreadable), F.lit(False))
    checked = _checked_ad_stats(feed).withColumn(
        "reason", F.coalesce("reason", F.when(lost_days, F.lit("the date of a day cannot be read; its other days are stored")))
    )
    return keep_where(checked, F.col("reason").isNotNull(), ["arrival_id", "loaded_at", "reason", "body"])


# --------------------------------------------------------------------------
# The fifteen stored tables.
# --------------------------------------------------------------------------

LOADERS: dict[str, Loader] = {
    loader.name: loader
    for loader in [
        Loader("load_orders", "supplier_orders", "order_feed", ("srid", "nm_id"), ("arrival_id",),
               ORDER_COLUMNS, prepare_orders, date_column="date_on"),
        Loader("load_sales", "supplier_sales", "sale_feed", ("sale_id", "srid", "nm_id"), ("arrival_id",),
               SALE_COLUMNS, prepare_sales, date_column="date_on"),
        Loader("load_stocks", "supplier_stocks", "stock_feed",
               ("nm_id", "barcode", "warehouse_name", "date_receiving"), ("arrival_id",),
               STOCK_COLUMNS, prepare_stocks, date_column="date_receiving"),
        Loader("load_fbs_stocks", "stat_stocks_fbs", "landed_responses", ("sku", "date_on", "warehouse_id"),
               ("response_id", "position"), FBS_STOCK_COLUMNS, prepare_fbs_stocks),
        Loader("load_fbs_warehouses", "stat_fbs_warehouses", "landed_responses",
               ("warehouse_id", "delivery_type", "cargo_type", "office_id"), ("response_id", "position"),
               FBS_WAREHOUSE_COLUMNS, prepare_fbs_warehouses),
        Loader("load_cards", "nmids_list", "card_feed", ("nm_id", "chrt_id"), ("arrival_id", "size_pos"),
               CARD_COLUMNS, prepare_cards),
        Loader("load_campaigns", "advert_list", "landed_responses", ("advert_id",),
               ("response_id", "group_pos", "element_pos"), CAMPAIGN_COLUMNS, prepare_campaigns,
               rejects=reject_campaigns, date_column="change_time_at"),
        Loader("load_ad_costs", "advert_costs", "ad_cost_feed", ("advert_id", "upd_time_at", "upd_num", "payment_type"),
               ("arrival_id",), AD_COST_COLUMNS, prepare_ad_costs, rejects=reject_ad_costs,
               date_column="upd_time_at"),
        Loader("load_ad_stats", "advert_full_stats", "ad_stat_feed", ("app_type", "advert_id", "nm_id", "date_at"),
               ("arrival_id", "day_pos", "app_pos", "nm_pos"), AD_STAT_COLUMNS, prepare_ad_stats,
               rejects=reject_ad_stats, keep_latest_non_null=("avg_position",), date_column="date_at"),
        Loader("load_funnel", "advert_nm_report", "funnel_feed", ("nm_id", "dt_on"), ("arrival_id", "day_pos"),
               FUNNEL_COLUMNS, prepare_funnel, date_column="dt_on"),
        Loader("load_funnel_history", "advert_nm_report_extended", "funnel_archive", ("nm_id", "dt_on"),
               ("archive_id", "line_no"), HISTORY_COLUMNS, prepare_funnel_history, rejects=reject_funnel_history,
               date_column="dt_on"),
        Loader("load_storage", "paid_storage", "storage_feed",
               ("office_id", "gi_id", "chrt_id", "calc_type", "nm_id", "date_on", "original_date_on"),
               ("arrival_id",), STORAGE_COLUMNS, prepare_storage, date_column="date_on"),
        Loader("load_acceptance", "acceptance_reports", "acceptance_feed", ("income_id", "nm_id", "shk_create_date_on"),
               ("arrival_id",), ACCEPTANCE_COLUMNS, prepare_acceptance, date_column="shk_create_date_on"),
        Loader("load_box_tariffs", "tariffs_box", "landed_responses", ("warehouse_name", "upload_at"),
               ("response_id", "position"), BOX_TARIFF_COLUMNS, prepare_box_tariffs, date_column="upload_at"),
        Loader("load_commissions", "tariffs_commission", "landed_responses", ("parent_id", "subject_id", "upload_at"),
               ("response_id", "position"), COMMISSION_COLUMNS, prepare_commissions, date_column="upload_at"),
    ]
}

LOADERS_BY_TABLE: dict[str, Loader] = {loader.table: loader for loader in LOADERS.values()}


# --------------------------------------------------------------------------
# The stored tables restated in plain SQL over the landed tables (DuckDB
# dialect), as an independent statement of each loader's result.
# --------------------------------------------------------------------------

STORED_ORDERS_SQL = """
SELECT arrival_id, date AS date_on, last_change_date AS last_change_date_on, warehouse_name, warehouse_type,
       country_name, oblast_okrug_name, region_name, supplier_article, nm_id, barcode, category, subject, brand,
       tech_size, income_id, is_supply, is_realization, total_price, discount_percent, spp, finished_price,
       price_with_disc, is_cancel, cancel_date AS cancel_date_at, order_type, sticker, g_number, srid
FROM order_feed
QUALIFY row_number() OVER (PARTITION BY srid, nm_id ORDER BY arrival_id DESC) = 1
"""

STORED_SALES_SQL = """
SELECT arrival_id, date AS date_on, last_change_date AS last_change_date_at, warehouse_name, warehouse_type,
       country_name, oblast_okrug_name, region_name, supplier_article, nm_id, barcode, category, subject, brand,
       tech_size, income_id, is_supply, is_realization, total_price, discount_percent, spp, payment_sale_amount,
       for_pay, finished_price, price_with_disc, sale_id, order_type, sticker, g_number, srid
FROM sale_feed
QUALIFY row_number() OVER (PARTITION BY sale_id, srid, nm_id ORDER BY arrival_id DESC) = 1
"""

STORED_STOCKS_SQL = """
SELECT arrival_id, CAST(loaded_at AS DATE) AS date_receiving, last_change_date AS last_change_date_at,
       warehouse_name, supplier_article, nm_id, barcode, quantity, in_way_to_client, in_way_from_client,
       quantity_full, category, subject, brand, tech_size, price, discount, is_supply, is_realization, sc_code
FROM stock_feed
QUALIFY row_number() OVER (PARTITION BY nm_id, barcode, warehouse_name, CAST(loaded_at AS DATE)
                           ORDER BY arrival_id DESC) = 1
"""

STORED_STORAGE_SQL = """
SELECT arrival_id, date AS date_on, log_warehouse_coef, office_id, warehouse, warehouse_coef, gi_id, chrt_id, size,
       barcode, subject, brand, vendor_code, nm_id, volume, calc_type, warehouse_price, barcodes_count,
       pallet_place_code, pallet_count, original_date AS original_date_on
FROM storage_feed
QUALIFY row_number() OVER (PARTITION BY office_id, gi_id, chrt_id, calc_type, nm_id, date, original_date
                           ORDER BY arrival_id DESC) = 1
"""

STORED_ACCEPTANCE_SQL = """
SELECT arrival_id, income_id, nm_id, shk_create_date AS shk_create_date_on, count,
       gi_create_date AS gi_create_date_on, subject_name, total
FROM acceptance_feed
QUALIFY row_number() OVER (PARTITION BY income_id, nm_id, shk_create_date ORDER BY arrival_id DESC) = 1
"""

STORED_AD_COSTS_SQL = r"""
WITH parts AS (
  SELECT *,
         regexp_matches(upd_time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') AS ok,
         regexp_extract(upd_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$', 1)
           || ' ' ||
         regexp_extract(upd_time, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$', 2)
           AS local_text,
         regexp_extract(upd_time, '(Z|[+-]\d{2}:\d{2})$', 1) AS zone
  FROM ad_cost_feed
), typed AS (
  SELECT *,
         CASE WHEN ok THEN
           try_cast(local_text AS TIMESTAMP)
           - to_minutes(CASE WHEN zone IN ('', 'Z') THEN 0
                             ELSE (CASE WHEN zone LIKE '-%' THEN -1 ELSE 1 END)
                                  * (CAST(substr(zone, 2, 2) AS INT) * 60 + CAST(substr(zone, 5, 2) AS INT)) END)
         END AS upd_time_at
  FROM parts
)
SELECT arrival_id, upd_num, upd_time_at, upd_sum, advert_id, camp_name, advert_type, payment_type, advert_status
FROM typed
WHERE upd_time_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY advert_id, upd_time_at, upd_num, payment_type ORDER BY arrival_id DESC) = 1
"""

STORED_CARDS_SQL = """
WITH sized AS (
  SELECT *, unnest(sizes) AS size, generate_subscripts(sizes, 1) AS size_pos FROM card_feed
)
SELECT arrival_id, nm_id, imt_id, nm_uuid, subject_id, subject_name, vendor_code, brand, title,
       size.skus[1] AS barcode, size.chrt_id AS chrt_id, size.tech_size AS tech_size,
       size.market_size AS market_size, dimensions.length AS length, dimensions.width AS width,
       dimensions.height AS height, created_at, updated_at
FROM sized
QUALIFY row_number() OVER (PARTITION BY nm_id, size.chrt_id ORDER BY arrival_id DESC, size_pos DESC) = 1
"""

STORED_FUNNEL_SQL = """
WITH days AS (
  SELECT arrival_id, nm_id, imt_name, vendor_code, unnest(history) AS d, generate_subscripts(history, 1) AS day_pos
  FROM funnel_feed
)
SELECT arrival_id, nm_id, imt_name, vendor_code, d.dt AS dt_on, d.open_card_count AS open_card_count,
       d.add_to_cart_count AS add_to_cart_count, d.orders_count AS orders_count, d.orders_sum_rub AS orders_sum_rub,
       d.buyouts_count AS buyouts_count, d.buyouts_sum_rub AS buyouts_sum_rub, d.buyout_percent AS buyout_percent,
       d.add_to_cart_conversion AS add_to_cart_conversion, d.cart_to_order_conversion AS cart_to_order_conversion
FROM days
QUALIFY row_number() OVER (PARTITION BY nm_id, d.dt ORDER BY arrival_id DESC, day_pos DESC) = 1
"""


def _landed_records_sql(feed: str, path: str) -> str:
    """Envelope elements of one landed feed, one row per element with its 0-based position."""
    return f"""
    SELECT response_id, loaded_at, request, pos - 1 AS position, rec
    FROM (
      SELECT response_id, loaded_at, request,
             unnest(CAST(json_extract(body, '{path}') AS JSON[])) AS rec,
             generate_subscripts(CAST(json_extract(body, '{path}') AS JSON[]), 1) AS pos
      FROM (SELECT * FROM landed_responses WHERE feed = '{feed}' AND json_valid(body)
            QUALIFY row_number() OVER (PARTITION BY response_id) = 1)
      WHERE json_type(json_extract(body, '{path}')) = 'ARRAY'
    )
    """


STORED_FBS_STOCKS_SQL = f"""
SELECT response_id, CAST(loaded_at AS DATE) AS date_on,
       TRY_CAST(json_extract_string(request, '$.warehouseId') AS BIGINT) AS warehouse_id,
       TRY_CAST(json_extract_string(rec, '$.amount') AS INT) AS amount,
       json_extract_string(rec, '$.sku') AS sku
FROM ({_landed_records_sql('fbs_stocks', '$.stocks')})
QUALIFY row_number() OVER (
  PARTITION BY json_extract_string(rec, '$.sku'), CAST(loaded_at AS DATE),
               TRY_CAST(json_extract_string(request, '$.warehouseId') AS BIGINT)
  ORDER BY response_id DESC, position DESC) = 1
"""

STORED_FBS_WAREHOUSES_SQL = f"""
SELECT response_id, name, office_id, warehouse_id, cargo_type, delivery_type FROM (
  SELECT response_id, position,
         json_extract_string(rec, '$.name') AS name,
         TRY_CAST(json_extract_string(rec, '$.officeId') AS BIGINT) AS office_id,
         TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS warehouse_id,
         TRY_CAST(json_extract_string(rec, '$.cargoType') AS INT) AS cargo_type,
         TRY_CAST(json_extract_string(rec, '$.deliveryType') AS INT) AS delivery_type
  FROM ({_landed_records_sql('fbs_warehouses', '$')})
)
QUALIFY row_number() OVER (PARTITION BY warehouse_id, delivery_type, cargo_type, office_id
                           ORDER BY response_id DESC, position DESC) = 1
"""

_DECIMAL_COMMA_SQL = (
    "coalesce(CASE WHEN regexp_matches(trim(replace(json_extract_string(rec, '$.{0}'), ',', '.')), "
    r"'^[+-]?(\d+(\.\d*)?|\.\d+)$') "
    "THEN TRY_CAST(trim(replace(json_extract_string(rec, '$.{0}'), ',', '.')) AS DOUBLE) END, 0.0) AS {1}"
)

STORED_BOX_TARIFFS_SQL = f"""
SELECT response_id, upload_at, warehouse_name, box_delivery_and_storage_expr, box_delivery_base,
       box_delivery_liter, box_storage_base, box_storage_liter FROM (
  SELECT response_id, position, CAST(loaded_at AS DATE) AS upload_at,
         json_extract_string(rec, '$.warehouseName') AS warehouse_name,
         {_DECIMAL_COMMA_SQL.format('boxDeliveryAndStorageExpr', 'box_delivery_and_storage_expr')},
         {_DECIMAL_COMMA_SQL.format('boxDeliveryBase', 'box_delivery_base')},
         {_DECIMAL_COMMA_SQL.format('boxDeliveryLiter', 'box_delivery_liter')},
         {_DECIMAL_COMMA_SQL.format('boxStorageBase', 'box_storage_base')},
         {_DECIMAL_COMMA_SQL.format('boxStorageLiter', 'box_storage_liter')}
  FROM ({_landed_records_sql('box_tariffs', '$.response.data.warehouseList')})
)
QUALIFY row_number() OVER (PARTITION BY warehouse_name, upload_at ORDER BY response_id DESC, position DESC) = 1
"""

STORED_COMMISSIONS_SQL = f"""
SELECT response_id, upload_at, kgvp_marketplace, kgvp_supplier, kgvp_supplier_express, paid_storage_kgvp,
       parent_id, parent_name, subject_id, subject_name FROM (
  SELECT response_id, position, CAST(loaded_at AS DATE) AS upload_at,
         TRY_CAST(json_extract_string(rec, '$.kgvpMarketplace') AS DOUBLE) AS kgvp_marketplace,
         TRY_CAST(json_extract_string(rec, '$.kgvpSupplier') AS DOUBLE) AS kgvp_supplier,
         TRY_CAST(json_extract_string(rec, '$.kgvpSupplierExpress') AS DOUBLE) AS kgvp_supplier_express,
         TRY_CAST(json_extract_string(rec, '$.paidStorageKgvp') AS DOUBLE) AS paid_storage_kgvp,
         TRY_CAST(json_extract_string(rec, '$.parentID') AS INT) AS parent_id,
         json_extract_string(rec, '$.parentName') AS parent_name,
         TRY_CAST(json_extract_string(rec, '$.subjectID') AS INT) AS subject_id,
         json_extract_string(rec, '$.subjectName') AS subject_name
  FROM ({_landed_records_sql('commissions', '$.report')})
)
QUALIFY row_number() OVER (PARTITION BY parent_id, subject_id, upload_at ORDER BY response_id DESC, position DESC) = 1
"""


def _iso_utc_sql(text: str) -> str:
    """DuckDB expression: ISO 8601 text to a zoneless UTC timestamp, NULL when it does not parse."""
    t = text
    pattern = r"'^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$'"
    zone = f"regexp_extract({t}, {pattern}, 4)"
    return (
        f"CASE WHEN regexp_matches({t}, {pattern}) THEN "
        f"try_cast(regexp_extract({t}, {pattern}, 1) || ' ' || regexp_extract({t}, {pattern}, 2) AS TIMESTAMP) "
        f"- to_minutes(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN {zone} LIKE '-%' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INT) * 60 + CAST(substr({zone}, 5, 2) AS INT)) END) END"
    )


STORED_CAMPAIGNS_SQL = f"""
WITH groups AS ({_landed_records_sql('campaigns', '$.adverts')}),
elements AS (
  SELECT response_id, position AS group_pos,
         TRY_CAST(json_extract_string(rec, '$.type') AS INT) AS advert_type,
         TRY_CAST(json_extract_string(rec, '$.status') AS INT) AS advert_status,
         TRY_CAST(json_extract_string(rec, '$.count') AS INT) AS advert_count,
         unnest(CAST(json_extract(rec, '$.advert_list') AS JSON[])) AS e,
         generate_subscripts(CAST(json_extract(rec, '$.advert_list') AS JSON[]), 1) AS element_pos
  FROM groups
  WHERE json_type(json_extract(rec, '$.advert_list')) = 'ARRAY'
),
typed AS (
  SELECT response_id, group_pos, element_pos, advert_type, advert_status, advert_count,
         TRY_CAST(json_extract_string(e, '$.advertId') AS BIGINT) AS advert_id,
         {_iso_utc_sql("json_extract_string(e, '$.changeTime')")} AS change_time_at
  FROM elements
)
SELECT response_id, advert_type, advert_status, advert_count, advert_id, change_time_at
FROM typed
WHERE change_time_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY response_id DESC, group_pos DESC, element_pos DESC) = 1
"""
