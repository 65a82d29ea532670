"""Each job against an independent SQL statement of its result, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from sellerlens.operators import baskets, catalog, costs, demand, items, keysets, loaders, orders, stocks
from sellerlens.plans import jobs
from tests.compare import assert_same_rows, duckdb_result

STATEMENTS = {
    "load_orders": (jobs.load_orders, loaders.STORED_ORDERS_SQL),
    "load_sales": (jobs.load_sales, loaders.STORED_SALES_SQL),
    "load_stocks": (jobs.load_stocks, loaders.STORED_STOCKS_SQL),
    "load_storage": (jobs.load_storage, loaders.STORED_STORAGE_SQL),
    "load_acceptance": (jobs.load_acceptance, loaders.STORED_ACCEPTANCE_SQL),
    "load_ad_costs": (jobs.load_ad_costs, loaders.STORED_AD_COSTS_SQL),
    "load_cards": (jobs.load_cards, loaders.STORED_CARDS_SQL),
    "load_funnel": (jobs.load_funnel, loaders.STORED_FUNNEL_SQL),
    "load_fbs_stocks": (jobs.load_fbs_stocks, loaders.STORED_FBS_STOCKS_SQL),
    "load_fbs_warehouses": (jobs.load_fbs_warehouses, loaders.STORED_FBS_WAREHOUSES_SQL),
    "load_box_tariffs": (jobs.load_box_tariffs, loaders.STORED_BOX_TARIFFS_SQL),
    "load_commissions": (jobs.load_commissions, loaders.STORED_COMMISSIONS_SQL),
    "load_campaigns": (jobs.load_campaigns, loaders.STORED_CAMPAIGNS_SQL),
    "active_campaigns": (jobs.active_campaigns, keysets.ACTIVE_CAMPAIGNS_SQL),
    "upsert": (jobs.upsert, loaders.STORED_ORDERS_SQL),
    "stream_order_merge": (jobs.stream_order_merge, loaders.STORED_ORDERS_SQL),
    "order_outcomes": (jobs.order_outcomes, orders.ORDER_OUTCOMES_SQL),
    "warehouse_outcomes": (jobs.warehouse_outcomes, orders.WAREHOUSE_OUTCOMES_SQL),
    "returns_by_warehouse": (jobs.returns_by_warehouse, orders.RETURNS_BY_WAREHOUSE_SQL),
    "redemption_lagged": (jobs.redemption_lagged, orders.REDEMPTION_LAGGED_SQL),
    "redemption_rolling": (jobs.redemption_rolling, orders.REDEMPTION_ROLLING_SQL),
    "latest_card_by_barcode": (jobs.latest_card_by_barcode, catalog.LATEST_CARD_BY_BARCODE_SQL),
    "latest_card": (jobs.latest_card, catalog.LATEST_CARD_SQL),
    "product_volume": (jobs.product_volume, catalog.PRODUCT_VOLUME_SQL),
    "product_commission": (jobs.product_commission, catalog.PRODUCT_COMMISSION_SQL),
    "acceptance_daily": (jobs.acceptance_daily, costs.ACCEPTANCE_DAILY_SQL),
    "storage_daily": (jobs.storage_daily, costs.STORAGE_DAILY_SQL),
    "stocks_daily": (jobs.stocks_daily, stocks.STOCKS_DAILY_SQL),
    "fbs_stocks_daily": (jobs.fbs_stocks_daily, stocks.FBS_STOCKS_DAILY_SQL),
    "replenishment_plan": (jobs.replenishment_plan, stocks.REPLENISHMENT_PLAN_SQL),
    "stock_balance": (jobs.stock_balance, stocks.STOCK_BALANCE_SQL),
    "product_universe": (jobs.product_universe, keysets.PRODUCT_UNIVERSE_SQL),
    "fbs_stock_targets": (jobs.fbs_stock_targets, keysets.FBS_STOCK_TARGETS_SQL),
    "item_earnings": (jobs.item_earnings, items.ITEM_EARNINGS_SQL),
    "return_timing": (jobs.return_timing, items.RETURN_TIMING_SQL),
    "card_history": (jobs.card_history, catalog.CARD_HISTORY_SQL),
    "stockout_losses": (jobs.stockout_losses, demand.STOCKOUT_LOSSES_SQL),
    "price_elasticity": (jobs.price_elasticity, demand.PRICE_ELASTICITY_SQL),
    "bought_together": (jobs.bought_together, baskets.BOUGHT_TOGETHER_SQL),
    "live_item_status": (jobs.live_item_status, items.LIVE_ITEM_STATUS_SQL),
}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(spark, sf001, name):
    job, sql = STATEMENTS[name]
    assert_same_rows(job(spark, sf001), duckdb_result(sf001, sql))


@pytest.mark.parametrize("name", ["load_orders", "order_outcomes", "warehouse_outcomes", "latest_card",
                                  "product_volume", "fbs_stocks_daily", "load_cards", "load_box_tariffs",
                                  "returns_by_warehouse", "replenishment_plan", "item_earnings", "return_timing",
                                  "card_history", "live_item_status", "stockout_losses", "price_elasticity",
                                  "bought_together", "stock_balance"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = STATEMENTS[name]
    assert_same_rows(job(spark, odd_dir), duckdb_result(odd_dir, sql))
