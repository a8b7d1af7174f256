"""One job per report or data-quality view: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``products``, ``movements`` and ``inventory`` as Parquet.
Jobs return lazy DataFrames; the caller decides whether to write, count or
collect them. Those with a ``weekly_table`` can take weekly sales from the
table that ``store_weekly_table`` wrote instead of deriving them from movements.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators import approx, cleaning, customers, ranking, rebalancing, replenishment, rotation, sales, stock
from stockcast.operators import panel as panel_ops
from stockcast.operators.forecast import accuracy, baselines, chart, selection, slow_movers
from stockcast.plans.inputs import Inputs
from stockcast.sources.reports import write_quarantine, write_report
from stockcast.sources.tables import read_forecasts
from stockcast.sources.weekly_table import read_weekly_table, write_weekly_table

# Past Monday used by the as-of classification job unless another is given.
DEFAULT_AS_OF = "2026-05-04"
# Earlier Monday the class-transition job compares against (26 weeks before the as-of week).
DEFAULT_BEFORE = "2025-11-03"
# Past Monday after which the slow-mover job forecasts unless another is given; its four weeks have sales.
DEFAULT_SLOW_AS_OF = "2026-10-05"
# Publication date of the forecast run unless another is given.
DEFAULT_PUBLISHED = "2026-11-06"


def clean_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).clean


def _quarantine(spark: SparkSession, df: DataFrame, name: str, quarantine_dir: str | None) -> DataFrame:
    """Write rejected rows to the quarantine table ``name`` and return the table as written."""
    from stockcast.session import scratch_path

    path = os.path.join(quarantine_dir, name) if quarantine_dir else scratch_path(spark, f"quarantine-{name}")
    write_quarantine(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _published(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None, keep: bool = True) -> DataFrame:
    """Write ``df`` as the CSV report ``name`` and return it as computed, in its order.

    Without ``out_dir`` the report goes to a fresh folder under the shared
    checkpoint folder. With ``keep=False`` the result is not stored for reuse,
    as reading the raw table again costs no more.
    """
    from stockcast.session import reuse, scratch_path

    df = reuse(df) if keep else df
    write_report(df, os.path.join(out_dir or scratch_path(spark, "reports"), name))
    return df


def product_rejects_job(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Catalogue rows that cleaning removes, written to the quarantine table ``product_rejects``."""
    return _quarantine(spark, cleaning.product_rejects(Inputs(spark, data_dir).products), "product_rejects", quarantine_dir)


def duplicate_product_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_product_ids(Inputs(spark, data_dir).products)


def order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).lines


def movement_rejects_job(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Movement rows that cannot reach weekly sales, written to the quarantine table ``movement_rejects``."""
    return _quarantine(spark, sales.movement_rejects(Inputs(spark, data_dir).movements), "movement_rejects", quarantine_dir)


def duplicate_movements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.duplicate_movements(Inputs(spark, data_dir).movements)


def split_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.split_order_lines(Inputs(spark, data_dir).movements)


def weekly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).weekly.drop("lines")


def store_weekly_table(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Write weekly sales with their customer sketches, a folder for each week, and return the path.

    The path must not exist yet; by default it is a fresh one under the shared checkpoint folder.
    """
    from stockcast.session import scratch_path

    path = path or scratch_path(spark, "weekly")
    write_weekly_table(customers.weekly_summary(Inputs(spark, data_dir).lines), path)
    return path


def customer_reach_trend_job(spark: SparkSession, data_dir: str, weekly_table: str | None = None) -> DataFrame:
    """Distinct customers of each product over the 25 weeks up to each recent week, from the stored weekly table."""
    return customers.customer_reach(read_weekly_table(spark, weekly_table or store_weekly_table(spark, data_dir)))


def lapsed_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular customers of a product who have been silent for longer than ever before."""
    return customers.lapsed_buyers(Inputs(spark, data_dir).lines)


def weekly_sales_calendar_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir, year="calendar").weekly.drop("lines")


def week_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.week_buckets(Inputs(spark, data_dir).movements)


def classify_rotation_job(spark: SparkSession, data_dir: str, weekly_table: str | None = None) -> DataFrame:
    return Inputs(spark, data_dir, weekly_table=weekly_table).rotation


def classify_rotation_as_of_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rotation.classify_rotation_as_of(Inputs(spark, data_dir).weekly, as_of)


def class_transitions_job(spark: SparkSession, data_dir: str, before: str = DEFAULT_BEFORE, after: str = DEFAULT_AS_OF) -> DataFrame:
    return rotation.class_transitions(Inputs(spark, data_dir).weekly, before, after)


def last_sale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rotation.last_sale(Inputs(spark, data_dir).weekly)


def consolidate_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rotation.consolidate_stock(Inputs(spark, data_dir).inventory)


def rotation_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, weekly_table: str | None = None) -> DataFrame:
    i = Inputs(spark, data_dir, weekly_table=weekly_table)
    return _published(spark, rotation.rotation_report(i.weekly, i.inventory, i.clean), "rotation", out_dir)


def rotation_report_legacy_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    i = Inputs(spark, data_dir, year="calendar")
    report = rotation.rotation_report(i.weekly, i.inventory, i.clean, average="active_weeks")
    return _published(spark, report, "rotation_legacy", out_dir)


def dead_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return rotation.dead_stock(i.weekly, i.inventory)


def rotation_summary_job(spark: SparkSession, data_dir: str, weekly_table: str | None = None) -> DataFrame:
    return rotation.rotation_summary(Inputs(spark, data_dir, weekly_table=weekly_table).rotation)


def top_sales_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, weekly_table: str | None = None) -> DataFrame:
    i = Inputs(spark, data_dir, weekly_table=weekly_table)
    return _published(spark, ranking.top_sales(i.weekly, i.clean), "ventas_top", out_dir)


def product_parameters_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _published(spark, ranking.product_parameters(Inputs(spark, data_dir).clean), "productos_params", out_dir, keep=False)


def warehouse_stock_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _published(spark, stock.warehouse_stock(Inputs(spark, data_dir).inventory), "stock_almacen", out_dir, keep=False)


def stock_by_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stock_by_warehouse(Inputs(spark, data_dir).inventory)


def uncatalogued_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return ranking.uncatalogued_sales(i.weekly, i.products, i.clean)


def uncatalogued_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return stock.uncatalogued_stock(i.inventory, i.products, i.clean)


def sales_calendar_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return panel_ops.sales_calendar_bounds(i.weekly)


def demand_panel_job(spark: SparkSession, data_dir: str, weekly_table: str | None = None) -> DataFrame:
    return panel_ops.unpack_series(Inputs(spark, data_dir, weekly_table=weekly_table).packed)


def packed_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).packed


def demand_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.demand_features(panel_ops.unpack_series(Inputs(spark, data_dir).packed))


def chart_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return panel_ops.chart_history(i.weekly)


def forecast_moving_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.forecast_moving_average(Inputs(spark, data_dir).packed)


def forecast_ewm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.forecast_ewm(Inputs(spark, data_dir).packed)


def backtest_scores_baselines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.backtest_scores_baselines(Inputs(spark, data_dir).packed)


def holdout_predictions_baselines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.holdout_predictions_baselines(Inputs(spark, data_dir).packed)


def demand_forecast_baselines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.demand_forecast_baselines(Inputs(spark, data_dir).packed)


def forecast_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    packed = Inputs(spark, data_dir).packed
    enough = F.col("weeks") >= baselines.N_TEST + baselines.MIN_EXTRA_WEEKS
    return packed.agg(
        F.count_distinct(F.when(enough, F.col("product_id"))).alias("forecast_products"),
        F.count_distinct(F.when(~enough, F.col("product_id"))).alias("skipped_products"),
    )


def forecast_chart_baselines_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    i = Inputs(spark, data_dir)
    history = panel_ops.chart_history(i.weekly)
    return _published(spark, chart.forecast_chart(history, selection.demand_forecast_baselines(i.packed), i.clean), "forecast_chart", out_dir)


def _features(i: Inputs) -> DataFrame:
    return panel_ops.demand_features(panel_ops.unpack_series(i.packed))


def backtest_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return selection.backtest_scores(i.packed, _features(i))


def demand_forecast_job(spark: SparkSession, data_dir: str, weekly_table: str | None = None) -> DataFrame:
    i = Inputs(spark, data_dir, weekly_table=weekly_table)
    return selection.demand_forecast(i.packed, _features(i))


def model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return selection.model_selection(i.packed, _features(i))


def forecast_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five forecast rows; only the products that these come from are fitted."""
    packed = selection.first_products(Inputs(spark, data_dir).packed)
    features = panel_ops.demand_features(panel_ops.unpack_series(packed))
    return selection.forecast_preview(selection.demand_forecast(packed, features))


def forecast_holt_winters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return selection.forecast_single_model(i.packed, _features(i), "HW")


def forecast_arima_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return selection.forecast_single_model(i.packed, _features(i), "ARIMA")


def forecast_boosted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return selection.forecast_single_model(i.packed, _features(i), "XGB")


def forecast_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    history = panel_ops.chart_history(i.weekly)
    return chart.forecast_chart(history, selection.demand_forecast(i.packed, _features(i)), i.clean)


def boosting_feature_choice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which demand features the boosted model should use per product, by a holdout without later knowledge."""
    i = Inputs(spark, data_dir)
    return selection.compare_features(i.packed, _features(i))


def forecast_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How past published forecasts turned out, per product and model."""
    return accuracy.forecast_accuracy(read_forecasts(spark, data_dir), Inputs(spark, data_dir).weekly)


def publish_forecast_job(spark: SparkSession, data_dir: str, published: str = DEFAULT_PUBLISHED, out_dir: str | None = None) -> DataFrame:
    """Add the five-model forecast to the log of published forecasts and return the new log.

    The new log is written as ``forecasts.parquet`` in ``out_dir`` (by default a
    fresh folder under the shared checkpoint folder), which must not hold one
    yet. The log in ``data_dir`` is only read, so a run that stops leaves it whole.
    """
    from stockcast.session import scratch_path

    i = Inputs(spark, data_dir)
    log = accuracy.publish_run(read_forecasts(spark, data_dir), selection.demand_forecast(i.packed, _features(i)), published)
    out_dir = out_dir or scratch_path(spark, "published")
    log.write.parquet(os.path.join(out_dir, "forecasts.parquet"))
    return read_forecasts(spark, out_dir)


def warehouse_rebalance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each product's free stock should be spread over the warehouses to match where it sells."""
    from stockcast.session import reuse

    i = Inputs(spark, data_dir)
    return rebalancing.warehouse_rebalance(reuse(rebalancing.warehouse_sales(i.lines)), i.inventory)


def replenishment_proposal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to order now, per product with a forecast and a clean catalogue row."""
    i = Inputs(spark, data_dir)
    return replenishment.replenishment_proposal(selection.demand_forecast(i.packed, _features(i)), i.clean, i.inventory)


def reorder_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock level at which to reorder each A/B product, from its past demand over the lead time."""
    i = Inputs(spark, data_dir)
    return replenishment.reorder_points(i.packed, i.clean)


def replenishment_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much past demand of each A/B product restocking would have served, at several levels of extra stock."""
    i = Inputs(spark, data_dir)
    return replenishment.replenishment_replay(i.packed, i.clean)


def slow_mover_forecast_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_SLOW_AS_OF, weekly_table: str | None = None) -> DataFrame:
    """Expected sales of each C/D product in the four weeks after a Monday, next to what was sold."""
    return slow_movers.slow_mover_forecast(Inputs(spark, data_dir, weekly_table=weekly_table).weekly, as_of)


def approx_weekly_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_weekly_customers(Inputs(spark, data_dir).lines)


def approx_recent_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    usable = i.movements.na.drop(subset=["so", "customer_id", "product_id"])  # a line has the date of its last move
    return approx.approx_recent_customers(i.lines, last_day=usable.agg(F.max("date")).scalar())


def weekly_sales_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.weekly_sales_quantiles(Inputs(spark, data_dir).weekly)


def refresh_reports_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all five reports from the raw tables of ``data_dir``; rows written per report.

    Without ``out_dir`` the reports go to a fresh folder under the session's
    checkpoint folder.
    """
    from stockcast.plans.refresh import refresh_reports
    from stockcast.session import scratch_path

    return refresh_reports(spark, data_dir, out_dir or scratch_path(spark, "reports"))
