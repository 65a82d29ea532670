"""The analytical views and the mart, composed over one set of stored tables.

Each view is built once per :class:`Views` object and reused by every view
that depends on it, so a mart plan mentions each view's sub-plan once and
Spark can reuse its shuffles.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from sellerlens.operators import ads, audit, catalog, costs, funnel, mart, orders, stocks
from sellerlens.operators.orders import DEFAULT_AS_OF, WAREHOUSE_CUTOFF
from sellerlens.plans.tables import Tables

# Views exposed to SQL users, in dependency order.
VIEW_NAMES = (
    "acceptance_daily", "ad_cost_allocation", "latest_card_by_barcode", "latest_card", "order_outcomes",
    "storage_daily", "warehouse_outcomes", "redemption_lagged", "redemption_rolling", "stocks_daily",
    "fbs_stocks_daily", "product_commission", "product_volume", "logistics_by_warehouse", "logistics_daily",
    "funnel_stitched", "funnel_with_ads",
)


class Views:
    def __init__(self, tables: Tables, as_of: dt.date = DEFAULT_AS_OF, cutoff: dt.datetime = WAREHOUSE_CUTOFF):
        self.t = tables
        self.as_of = as_of
        self.cutoff = cutoff

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def acceptance_daily(self) -> DataFrame:
        return costs.acceptance_daily(self.t["acceptance_reports"])

    @cached_property
    def ad_cost_allocation(self) -> DataFrame:
        return ads.ad_cost_allocation(self.t["advert_full_stats"], self.t["advert_costs"])

    @cached_property
    def latest_card_by_barcode(self) -> DataFrame:
        return catalog.latest_card_by_barcode(self.t["nmids_list"])

    @cached_property
    def latest_card(self) -> DataFrame:
        return catalog.latest_card(self.t["nmids_list"])

    @cached_property
    def order_outcomes(self) -> DataFrame:
        return orders.order_outcomes(self.t["supplier_orders"], self.t["supplier_sales"])

    @cached_property
    def storage_daily(self) -> DataFrame:
        return costs.storage_daily(self.t["paid_storage"])

    @cached_property
    def warehouse_outcomes(self) -> DataFrame:
        return orders.warehouse_outcomes(self.t["supplier_orders"], self.t["supplier_sales"], self.cutoff)

    @cached_property
    def returns_by_warehouse(self) -> DataFrame:
        return orders.returns_by_warehouse(self.warehouse_outcomes)

    @cached_property
    def redemption_lagged(self) -> DataFrame:
        return orders.redemption_lagged(self.warehouse_outcomes, self.as_of)

    @cached_property
    def redemption_rolling(self) -> DataFrame:
        return orders.redemption_rolling(self.order_outcomes)

    @cached_property
    def stocks_daily(self) -> DataFrame:
        return stocks.stocks_daily(self.t["supplier_stocks"])

    @cached_property
    def fbs_stocks_daily(self) -> DataFrame:
        return stocks.fbs_stocks_daily(self.t["stat_stocks_fbs"], self.latest_card_by_barcode)

    @cached_property
    def product_commission(self) -> DataFrame:
        return catalog.product_commission(self.t["tariffs_commission"], self.t["nmids_list"])

    @cached_property
    def product_volume(self) -> DataFrame:
        return catalog.product_volume(self.t["nmids_list"])

    @cached_property
    def logistics_by_warehouse(self) -> DataFrame:
        return costs.logistics_by_warehouse(
            self.warehouse_outcomes, self.product_volume, self.redemption_rolling, self.t["tariffs_box"]
        )

    @cached_property
    def logistics_daily(self) -> DataFrame:
        return costs.logistics_daily(self.logistics_by_warehouse, self.redemption_lagged)

    @cached_property
    def campaign_daily_efficiency(self) -> DataFrame:
        return ads.campaign_daily_efficiency(self.t["advert_full_stats"], self.t["advert_costs"])

    @cached_property
    def funnel_stitched(self) -> DataFrame:
        return funnel.funnel_stitched(self.t["advert_nm_report"], self.t["advert_nm_report_extended"])

    @cached_property
    def funnel_with_ads(self) -> DataFrame:
        return ads.funnel_with_ads(self.funnel_stitched, self.t["advert_full_stats"], self.t["nmids_list"])

    @cached_property
    def product_day_mart(self) -> DataFrame:
        return mart.product_day_mart(
            self.funnel_stitched,
            self.ad_cost_allocation,
            self.stocks_daily,
            self.fbs_stocks_daily,
            self.logistics_daily,
            self.redemption_rolling,
            self.storage_daily,
            self.acceptance_daily,
            self.t["tariffs_commission"],
            self.order_outcomes,
            self.latest_card,
            self.as_of,
        )

    @cached_property
    def mart_coverage(self) -> DataFrame:
        return audit.mart_coverage(self.product_day_mart, self)

    @cached_property
    def period_end_stock(self) -> DataFrame:
        return mart.period_end_stock(self.product_day_mart)
