"""Model choice per product and the published forecast.

The winner is the model with the lowest unrounded holdout MSE; ties go to the
simpler model in the order MA, EWM, HW, ARIMA, XGB. Only the winner is refit
on the whole series. A failed refit falls back to the moving average while
keeping the winner's name and error (the ``fallback`` flag says so).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.measures import finalize_forecast, finalize_mse
from stockcast.operators.forecast.baselines import (
    EWM_SPAN,
    HORIZON,
    MA_WINDOW,
    N_TEST,
    backtest_scores_baselines,
    flat_mse,
    horizon_rows,
    long_enough,
    recursive_level,
    tail_mean,
    test_part,
    train_part,
)
from stockcast.operators.panel import FEATURES
from stockcast.session import reuse

MODEL_ORDER = ("MA", "EWM", "HW", "ARIMA", "XGB")
#: Named lists of demand features to choose from for the boosted model.
FEATURE_LISTS = {"all": FEATURES, "history": FEATURES[:5], "season": (*FEATURES[:5], "iso_week", "month")}


def model_priority():
    expr = None
    for i, name in enumerate(MODEL_ORDER):
        expr = F.when(F.col("model") == name, F.lit(i)) if expr is None else expr.when(F.col("model") == name, F.lit(i))
    return expr.otherwise(F.lit(len(MODEL_ORDER)))


def best_model(scores: DataFrame) -> DataFrame:
    """Per product, the lowest-MSE model (NaN scores as +inf), ties by model order."""
    mse = F.when(F.isnan("mse") | F.col("mse").isNull(), F.lit(float("inf"))).otherwise(F.col("mse"))
    ranked = scores.select("product_id", "model", mse.alias("mse"), model_priority().alias("priority"))
    pick = F.min_by(F.struct("model", "mse"), F.struct("mse", "priority"))
    return ranked.groupBy("product_id").agg(pick.alias("best")).select("product_id", "best.model", "best.mse")


def baseline_value(model_col: str = "model", span: int = EWM_SPAN, k: int = MA_WINDOW):
    """Whole-series refit of a baseline winner: tail mean for 'MA', recursive level for 'EWM'."""
    sales = F.col("sales")
    return F.when(F.col(model_col) == "EWM", recursive_level(sales, span)).otherwise(tail_mean(sales, k))


def publish(forecast: DataFrame) -> DataFrame:
    """Final report values: forecast one decimal and non-negative, MSE two decimals."""
    return forecast.select(
        "product_id",
        "week",
        finalize_forecast("forecast").alias("forecast"),
        "model",
        finalize_mse("mse").alias("mse"),
    )


def demand_forecast_baselines(packed: DataFrame, horizon: int = HORIZON, n_test: int = N_TEST) -> DataFrame:
    """Four-week forecast per product from the better of 'MA' and 'EWM', as published."""
    winners = best_model(backtest_scores_baselines(packed, n_test))
    series = long_enough(packed, n_test).join(winners, "product_id")
    rows = horizon_rows(series, baseline_value(), horizon, extra=("model", "mse"))
    return publish(rows)


def _heavy():
    from stockcast.operators.forecast import models

    return models


def backtest_scores(packed: DataFrame, features: DataFrame, n_test: int = N_TEST, inputs: DataFrame | None = None) -> DataFrame:
    """Unrounded holdout MSE of all five models per scored product; a failed fit scores +inf."""
    m = _heavy()
    if inputs is None:
        inputs = m.model_inputs(packed, features, n_test)
    heavy = m.score_models(inputs, m.HEAVY_MODELS, n_test)
    return backtest_scores_baselines(packed, n_test).unionByName(heavy)


def fitted_series(packed: DataFrame, features: DataFrame, horizon: int = HORIZON, n_test: int = N_TEST) -> DataFrame:
    """Per product, the forecast of its winner: the flat models are scored by Spark, all others and the choice in one fitting stage."""
    sales, weeks = F.col("sales"), F.col("weeks")
    train, test = train_part(sales, weeks, n_test), test_part(sales, n_test)
    flat = lambda values: (tail_mean(values, MA_WINDOW), recursive_level(values, EWM_SPAN))
    inputs = _heavy().model_inputs(packed, features, n_test)
    inputs = inputs.withColumns({"errors": F.array(*(flat_mse(test, level) for level in flat(train))), "levels": F.array(*flat(sales))})
    return _heavy().forecast_series(inputs, horizon, n_test)


def five_model_forecast(packed: DataFrame, features: DataFrame, horizon: int = HORIZON, n_test: int = N_TEST) -> DataFrame:
    """Unrounded winner forecasts with the fallback flag, shared by the forecast, selection and chart jobs.

    They are kept, so that a later sort or a second use doesn't fit the models again.
    """
    fitted = reuse(fitted_series(packed, features, horizon, n_test))
    steps = fitted.select("product_id", "last_week", "model", "mse", "fallback", F.posexplode("forecast").alias("step", "forecast"))
    return steps.select("product_id", F.date_add("last_week", (F.col("step") + 1) * 7).alias("week"), "forecast", "model", "mse", "fallback")


def demand_forecast(packed: DataFrame, features: DataFrame, horizon: int = HORIZON, n_test: int = N_TEST) -> DataFrame:
    """Four-week forecast per product from the best of five backtested models, as published."""
    return publish(five_model_forecast(packed, features, horizon, n_test))


def model_selection(packed: DataFrame, features: DataFrame, horizon: int = HORIZON, n_test: int = N_TEST) -> DataFrame:
    """Winning model per product with its unrounded holdout MSE and whether the refit fell back to MA."""
    fc = five_model_forecast(packed, features, horizon, n_test)
    return fc.groupBy("product_id").agg(F.first("model").alias("model"), F.first("mse").alias("mse"), F.max("fallback").alias("fallback"))


def forecast_single_model(packed: DataFrame, features: DataFrame, model: str, horizon: int = HORIZON, n_test: int = N_TEST, names=FEATURES) -> DataFrame:
    """Unrounded whole-series forecast of one heavy model for every long-enough product.

    The boosted model uses the features of the given ``names``. A failed fit falls back to the moving average and is flagged.
    """
    m = _heavy()
    inputs = m.model_inputs(packed, features, n_test, names).withColumn("model", F.lit(model))
    refits = m.refit_models(inputs, horizon).join(packed.select("product_id", "last_week"), "product_id")
    return refits.select("product_id", F.date_add("last_week", F.col("step") * 7).alias("week"), F.col("value").alias("forecast"), "fallback")


def compare_features(packed: DataFrame, features: DataFrame, lists: dict[str, tuple[str, ...]] = FEATURE_LISTS, n_test: int = N_TEST) -> DataFrame:
    """Holdout predictions of boosted models with different lists of features, and which list is best for each product.

    The models learn from the weeks before the holdout alone, and predict its
    weeks in turn from their own predictions. ``chosen`` marks the list with the
    lowest mean squared error, the first of equally good ones.
    """
    return _heavy().compare_feature_lists(_heavy().model_inputs(packed, features, n_test), lists, n_test)


def first_products(packed: DataFrame, rows: int = 5, horizon: int = HORIZON, n_test: int = N_TEST) -> DataFrame:
    """The packed series of the first products, as many as ``rows`` forecast rows come from."""
    return long_enough(packed, n_test).orderBy("product_id").limit(-(-rows // horizon))


def forecast_preview(forecast: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` forecast rows by product and week (a quick look, so the limit is the feature)."""
    return forecast.orderBy("product_id", "week").limit(n)
