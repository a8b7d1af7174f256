"""Moving-average and exponential-level forecasts, computed JVM-side on packed series.

Both models predict a flat level, so they are array folds (``aggregate`` and
``slice``) over the packed weekly series: no Python and no extra shuffle.
A series needs ``n_test + 10`` weeks (8 holdout weeks plus 10) to be scored
or forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_TEST = 8
HORIZON = 4
MA_WINDOW = 4
EWM_SPAN = 8
MIN_EXTRA_WEEKS = 10


def long_enough(packed: DataFrame, n_test: int = N_TEST) -> DataFrame:
    """Series long enough to be backtested and forecast."""
    return packed.filter(F.col("weeks") >= n_test + MIN_EXTRA_WEEKS)


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def tail_mean(values: Column, k: int = MA_WINDOW) -> Column:
    """Mean of the last ``k`` elements (the whole array when shorter)."""
    tail = F.slice(values, -k, k) if k else values
    return F.try_divide(array_sum(tail), F.size(tail).cast("double"))


def recursive_level(values: Column, span: int = EWM_SPAN) -> Column:
    """Final level of ``s_0 = x_0``, ``s_t = (1 - a) * s_(t-1) + a * x_t`` with ``a = 2 / (span + 1)``."""
    a = 2.0 / (span + 1.0)
    keep = 1.0 - a
    rest = F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0)))
    return F.aggregate(rest, F.try_element_at(values, F.lit(1)), lambda s, x: F.lit(keep) * s + F.lit(a) * x)


def train_part(values: Column, weeks: Column, n_test: int = N_TEST) -> Column:
    return F.slice(values, 1, weeks - n_test)


def test_part(values: Column, n_test: int = N_TEST) -> Column:
    return F.slice(values, -n_test, n_test)


def flat_mse(actual: Column, predicted: Column) -> Column:
    """Mean squared error of an array of actuals against one flat prediction."""
    sq = F.aggregate(actual, F.lit(0.0), lambda acc, x: acc + (x - predicted) * (x - predicted))
    return sq / F.size(actual).cast("double")


def horizon_rows(df: DataFrame, value: Column, horizon: int = HORIZON, extra=()) -> DataFrame:
    """``horizon`` rows per input row: the Mondays after ``last_week``, each with the flat ``value``."""
    steps = df.select("product_id", "last_week", *extra, F.posexplode(F.array_repeat(value, horizon)).alias("step", "forecast"))
    return steps.select("product_id", F.date_add("last_week", (F.col("step") + 1) * 7).alias("week"), "forecast", *extra)


def forecast_moving_average(packed: DataFrame, horizon: int = HORIZON, k: int = MA_WINDOW, n_test: int = N_TEST) -> DataFrame:
    """Flat forecast from the mean of the last ``k`` weeks (negative allowed)."""
    return horizon_rows(long_enough(packed, n_test), tail_mean(F.col("sales"), k), horizon, ())


def forecast_ewm(packed: DataFrame, horizon: int = HORIZON, span: int = EWM_SPAN, n_test: int = N_TEST) -> DataFrame:
    """Flat forecast from the final recursive exponential level with ``span``."""
    return horizon_rows(long_enough(packed, n_test), recursive_level(F.col("sales"), span), horizon, ())


def baseline_predictions(packed: DataFrame, n_test: int = N_TEST) -> DataFrame:
    """Per scored product and baseline model: the flat holdout prediction and the test actuals."""
    scored = long_enough(packed, n_test)
    train = train_part(F.col("sales"), F.col("weeks"), n_test)
    models = F.array(
        F.struct(F.lit("MA").alias("model"), tail_mean(train, MA_WINDOW).alias("predicted")),
        F.struct(F.lit("EWM").alias("model"), recursive_level(train, EWM_SPAN).alias("predicted")),
    )
    return scored.select("product_id", "last_week", test_part(F.col("sales"), n_test).alias("test"), F.explode(models).alias("m")).select(
        "product_id", "last_week", "test", "m.model", "m.predicted"
    )


def backtest_scores_baselines(packed: DataFrame, n_test: int = N_TEST) -> DataFrame:
    """Unrounded holdout MSE of 'MA' and 'EWM' per scored product."""
    preds = baseline_predictions(packed, n_test)
    return preds.select("product_id", "model", flat_mse(F.col("test"), F.col("predicted")).alias("mse"))


def holdout_predictions_baselines(packed: DataFrame, n_test: int = N_TEST) -> DataFrame:
    """One row per product, baseline model and holdout week, with actual, prediction and error."""
    preds = baseline_predictions(packed, n_test)
    rows = preds.select("product_id", "model", "last_week", "predicted", F.posexplode("test").alias("pos", "actual"))
    week = F.date_add("last_week", (F.col("pos") - (n_test - 1)) * 7)
    return rows.select(
        "product_id",
        "model",
        week.alias("week"),
        "actual",
        "predicted",
        (F.col("actual") - F.col("predicted")).alias("error"),
    )


# Reference SQL (DuckDB), used by the tests.
def _baseline_sql_base() -> str:
    from stockcast.operators.panel import _panel_sql_base

    a = 2.0 / (EWM_SPAN + 1.0)
    level = f"lambda s, x: CAST({1.0 - a!r} AS DOUBLE) * s + CAST({a!r} AS DOUBLE) * x"
    return f"""{_panel_sql_base()},
scored AS (SELECT *, list_slice(sales, 1, weeks - {N_TEST}) AS train, list_slice(sales, weeks - {N_TEST - 1}, weeks) AS test
           FROM packed WHERE weeks >= {N_TEST + MIN_EXTRA_WEEKS}),
fits AS (SELECT *,
                list_reduce(list_slice(sales, weeks - {MA_WINDOW - 1}, weeks), lambda a, b: a + b) / {MA_WINDOW} AS ma_all,
                list_reduce(sales, {level}) AS ewm_all,
                list_reduce(list_slice(train, len(train) - {MA_WINDOW - 1}, len(train)), lambda a, b: a + b) / {MA_WINDOW} AS ma_train,
                list_reduce(train, {level}) AS ewm_train
         FROM scored),
preds AS (SELECT product_id, last_week, test, 'MA' AS model, ma_train AS predicted, ma_all AS refit FROM fits
          UNION ALL SELECT product_id, last_week, test, 'EWM', ewm_train, ewm_all FROM fits),
scores AS (SELECT product_id, model, predicted, refit, last_week,
                  list_reduce(list_transform(test, lambda x: (x - predicted) * (x - predicted)), lambda a, b: a + b) / {N_TEST} AS mse
           FROM preds),
winners AS (SELECT product_id, arg_min(model, (mse, CASE model WHEN 'MA' THEN 0 ELSE 1 END)) AS model,
                   min(mse) AS mse FROM scores GROUP BY product_id),
steps AS (SELECT unnest(range(1, {HORIZON + 1})) AS step),
final AS (SELECT s.product_id, CAST(s.last_week + CAST(7 * steps.step AS INTEGER) AS DATE) AS week,
                 round_even(s.refit * 10, 0) / 10 AS rounded, s.model, round_even(s.mse * 100, 0) / 100 AS mse
          FROM scores s JOIN winners w ON s.product_id = w.product_id AND s.model = w.model, steps),
demand_forecast_baselines AS (SELECT product_id, week, CASE WHEN isnan(rounded) OR rounded <= 0 THEN 0.0 ELSE rounded END AS forecast,
                                     model, mse FROM final)"""


def _flat_forecast_sql(col: str) -> str:
    return f"""WITH {_baseline_sql_base()}
SELECT f.product_id, CAST(f.last_week + CAST(7 * steps.step AS INTEGER) AS DATE) AS week, f.{col} AS forecast FROM fits f, steps"""


FORECAST_MOVING_AVERAGE_SQL = _flat_forecast_sql("ma_all")
FORECAST_EWM_SQL = _flat_forecast_sql("ewm_all")
BACKTEST_SCORES_BASELINES_SQL = f"WITH {_baseline_sql_base()} SELECT product_id, model, mse FROM scores"
DEMAND_FORECAST_BASELINES_SQL = f"WITH {_baseline_sql_base()} SELECT * FROM demand_forecast_baselines"
HOLDOUT_PREDICTIONS_BASELINES_SQL = f"""WITH {_baseline_sql_base()}
SELECT product_id, model, CAST(last_week - CAST(7 * ({N_TEST} - i) AS INTEGER) AS DATE) AS week, test[i] AS actual, predicted,
       test[i] - predicted AS error
FROM (SELECT *, unnest(range(1, {N_TEST + 1})) AS i FROM preds)"""
FORECAST_COVERAGE_SQL = f"""WITH {_baseline_sql_base()}
SELECT count(DISTINCT product_id) FILTER (WHERE weeks >= {N_TEST + MIN_EXTRA_WEEKS}) AS forecast_products,
       count(DISTINCT product_id) FILTER (WHERE weeks < {N_TEST + MIN_EXTRA_WEEKS}) AS skipped_products FROM packed"""
FORECAST_CHART_BASELINES_SQL = f"""WITH {_baseline_sql_base()},
stacked AS (SELECT product_id, semana_fecha, valor, 'historico' AS tipo, '' AS modelo FROM chart_history
            UNION ALL SELECT product_id, week, forecast, 'forecast', model FROM demand_forecast_baselines)
SELECT s.*, c.default_code AS code, c.description AS "desc" FROM stacked s LEFT JOIN clean c ON s.product_id = c.product_id"""
