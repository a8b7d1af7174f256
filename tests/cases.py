"""Jobs paired with their reference SQL."""

from stockcast.operators import cleaning, customers, panel, ranking, replenishment, rotation, sales, stock
from stockcast.operators.forecast import baselines
from stockcast.plans import jobs

ORACLE_CASES = {
    "clean_products": (jobs.clean_products_job, cleaning.CLEAN_PRODUCTS_SQL),
    "product_rejects": (jobs.product_rejects_job, cleaning.PRODUCT_REJECTS_SQL),
    "duplicate_product_ids": (jobs.duplicate_product_ids_job, cleaning.DUPLICATE_PRODUCT_IDS_SQL),
    "order_lines": (jobs.order_lines_job, sales.ORDER_LINES_SQL),
    "movement_rejects": (jobs.movement_rejects_job, sales.MOVEMENT_REJECTS_SQL),
    "duplicate_movements": (jobs.duplicate_movements_job, sales.DUPLICATE_MOVEMENTS_SQL),
    "split_order_lines": (jobs.split_order_lines_job, sales.SPLIT_ORDER_LINES_SQL),
    "weekly_sales": (jobs.weekly_sales_job, sales.WEEKLY_SALES_SQL),
    "weekly_sales_calendar_year": (jobs.weekly_sales_calendar_year_job, sales.WEEKLY_SALES_CALENDAR_YEAR_SQL),
    "week_buckets": (jobs.week_buckets_job, sales.WEEK_BUCKETS_SQL),
    "classify_rotation": (jobs.classify_rotation_job, rotation.CLASSIFY_ROTATION_SQL),
    "classify_rotation_as_of": (jobs.classify_rotation_as_of_job, rotation.classify_rotation_as_of_sql(jobs.DEFAULT_AS_OF)),
    "class_transitions": (jobs.class_transitions_job, rotation.class_transitions_sql(jobs.DEFAULT_BEFORE, jobs.DEFAULT_AS_OF)),
    "lapsed_buyers": (jobs.lapsed_buyers_job, customers.LAPSED_BUYERS_SQL),
    "last_sale": (jobs.last_sale_job, rotation.LAST_SALE_SQL),
    "consolidate_stock": (jobs.consolidate_stock_job, rotation.CONSOLIDATE_STOCK_SQL),
    "reorder_points": (jobs.reorder_points_job, replenishment.REORDER_POINTS_SQL),
    "replenishment_replay": (jobs.replenishment_replay_job, replenishment.REPLENISHMENT_REPLAY_SQL),
    "rotation_report": (jobs.rotation_report_job, rotation.ROTATION_REPORT_SQL),
    "rotation_report_legacy": (jobs.rotation_report_legacy_job, rotation.ROTATION_REPORT_LEGACY_SQL),
    "dead_stock": (jobs.dead_stock_job, rotation.DEAD_STOCK_SQL),
    "rotation_summary": (jobs.rotation_summary_job, rotation.ROTATION_SUMMARY_SQL),
    "top_sales": (jobs.top_sales_job, ranking.TOP_SALES_SQL),
    "product_parameters": (jobs.product_parameters_job, ranking.PRODUCT_PARAMETERS_SQL),
    "uncatalogued_sales": (jobs.uncatalogued_sales_job, ranking.UNCATALOGUED_SALES_SQL),
    "warehouse_stock": (jobs.warehouse_stock_job, stock.WAREHOUSE_STOCK_SQL),
    "stock_by_warehouse": (jobs.stock_by_warehouse_job, stock.STOCK_BY_WAREHOUSE_SQL),
    "uncatalogued_stock": (jobs.uncatalogued_stock_job, stock.UNCATALOGUED_STOCK_SQL),
    "sales_calendar_bounds": (jobs.sales_calendar_bounds_job, panel.SALES_CALENDAR_BOUNDS_SQL),
    "demand_panel": (jobs.demand_panel_job, panel.DEMAND_PANEL_SQL),
    "packed_series": (jobs.packed_series_job, panel.PACKED_SERIES_SQL),
    "chart_history": (jobs.chart_history_job, panel.CHART_HISTORY_SQL),
    "demand_features": (jobs.demand_features_job, panel.DEMAND_FEATURES_SQL),
    "forecast_moving_average": (jobs.forecast_moving_average_job, baselines.FORECAST_MOVING_AVERAGE_SQL),
    "forecast_ewm": (jobs.forecast_ewm_job, baselines.FORECAST_EWM_SQL),
    "backtest_scores_baselines": (jobs.backtest_scores_baselines_job, baselines.BACKTEST_SCORES_BASELINES_SQL),
    "holdout_predictions_baselines": (jobs.holdout_predictions_baselines_job, baselines.HOLDOUT_PREDICTIONS_BASELINES_SQL),
    "demand_forecast_baselines": (jobs.demand_forecast_baselines_job, baselines.DEMAND_FORECAST_BASELINES_SQL),
    "forecast_coverage": (jobs.forecast_coverage_job, baselines.FORECAST_COVERAGE_SQL),
    "forecast_chart_baselines": (jobs.forecast_chart_baselines_job, baselines.FORECAST_CHART_BASELINES_SQL),
}
