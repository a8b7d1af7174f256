"""Holt-Winters, ARIMA and boosted-tree backtests and refits as Spark jobs.

Each product's series (and, for boosting, its feature rows computed JVM-side
by ``demand_features``) is packed into one row. The packed rows are hash
partitioned by ``product_id`` into an explicit number of partitions, so this
CPU-heavy but byte-small input is spread over every core instead of being
coalesced, and ``mapInPandas`` fits the models of each Arrow batch with the
NumPy kernels, vectorised over series of equal length. No series reaches the
driver and no Python runs outside these stages.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.operators.forecast import arima, boosting, holt_winters
from stockcast.operators.forecast.baselines import HORIZON, MA_WINDOW, N_TEST, long_enough
from stockcast.operators.panel import EWM_SPANS, FEATURES, ROLLING_SIZES
from stockcast.session import ship_package

HEAVY_MODELS = ("HW", "ARIMA", "XGB")
SAFETY_RATIO = 0.5

SCORE_SCHEMA = "product_id bigint, model string, mse double"
REFIT_SCHEMA = "product_id bigint, step int, value double, fallback boolean"
FORECAST_SCHEMA = "product_id bigint, last_week date, forecast array<double>, model string, mse double, fallback boolean"
COMPARISON_SCHEMA = "product_id bigint, features string, week date, actual double, predicted double, chosen boolean"


def forecast_partitions(spark) -> int:
    """Partitions for the fitting stages: at least one per core, and as many as shuffles use."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def pack_features(features: DataFrame, names=FEATURES) -> DataFrame:
    """One row per product: its feature rows ``x`` (week order) and their targets ``y``."""
    rows = F.sort_array(F.collect_list(F.struct("week", F.array(*[F.col(c).cast("double") for c in names]).alias("x"), "sales")))
    packed = features.groupBy("product_id").agg(rows.alias("rows"))
    return packed.select(
        "product_id",
        F.transform("rows", lambda r: r["x"]).alias("x"),
        F.transform("rows", lambda r: r["sales"]).alias("y"),
    )


def model_inputs(packed: DataFrame, features: DataFrame, n_test: int = N_TEST, names=FEATURES) -> DataFrame:
    """Long-enough series with their packed feature rows; boosting sees the features of the given ``names``."""
    series = long_enough(packed, n_test).select("product_id", "weeks", "last_week", "sales")
    return series.join(pack_features(features, names), "product_id", "left")


def spread(df: DataFrame) -> DataFrame:
    """Hash-partition fitting input over every core before a Python stage.

    The partitioning is on a hash expression of the key: a plain repartition
    by ``product_id`` is dropped when the child is already partitioned by it,
    and the adaptive planner would then coalesce this byte-small but
    CPU-heavy input into a single task.
    """
    return df.repartition(forecast_partitions(df.sparkSession), F.xxhash64("product_id"))


def _stack(values) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=float) for v in values])


def _feature_block(pdf: pd.DataFrame):
    x = [np.stack([np.asarray(r, dtype=float) for r in rows]) if rows is not None and len(rows) else np.empty((0, len(FEATURES))) for rows in pdf["x"]]
    y = [np.asarray(v, dtype=float) if v is not None else np.empty(0) for v in pdf["y"]]
    return x, y


def _by_length(lengths):
    groups: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        groups.setdefault(int(n), []).append(i)
    return groups.items()


def _mse(actual: np.ndarray, pred: np.ndarray) -> np.ndarray:
    err = (actual - pred) ** 2
    out = err.mean(axis=-1)
    return np.where(np.isfinite(out), out, np.inf)


def score_batch(pdf: pd.DataFrame, models, n_test: int) -> pd.DataFrame:
    """Holdout MSE of each heavy model for every series of one batch (+inf when a fit fails)."""
    ids = pdf["product_id"].to_numpy()
    out = {m: np.full(len(pdf), np.inf) for m in models}
    sales = [np.asarray(s, dtype=float) for s in pdf["sales"]]
    for n, idx in _by_length(len(s) for s in sales):
        y = _stack([sales[i] for i in idx])
        train, test = y[:, :-n_test], y[:, -n_test:]
        if "HW" in models:
            out["HW"][idx] = _mse(test, holt_winters.holt_winters_forecast(train, n_test))
        if "ARIMA" in models:
            out["ARIMA"][idx] = [_mse(test[j], arima.arima_forecast(train[j], n_test)) for j in range(len(idx))]
    if "XGB" in models:
        x, yv = _feature_block(pdf)
        for n, idx in _by_length(len(v) for v in yv):
            if n <= n_test:
                continue
            xb, yb = np.stack([x[i] for i in idx]), np.stack([yv[i] for i in idx])
            pred = boosting.fit_predict(xb[:, :-n_test], yb[:, :-n_test], xb[:, -n_test:], ids[idx])
            out["XGB"][idx] = _mse(yb[:, -n_test:], pred)
    frames = [pd.DataFrame({"product_id": ids, "model": m, "mse": out[m]}) for m in models]
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=["product_id", "model", "mse"])


def score_models(inputs: DataFrame, models=HEAVY_MODELS, n_test: int = N_TEST) -> DataFrame:
    """Rows ``(product_id, model, mse)`` for the heavy models of every input series."""
    models = tuple(models)
    ship_package(inputs.sparkSession)

    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield score_batch(pdf, models, n_test)

    return spread(inputs).mapInPandas(run, SCORE_SCHEMA)


def safety_floor(forecast: np.ndarray, series, ratio: float = SAFETY_RATIO, k: int = MA_WINDOW) -> np.ndarray:
    """Raise boosted forecasts to ``ratio`` times each series' last-``k``-week mean."""
    floor = ratio * np.array([np.asarray(s, dtype=float)[-k:].mean() for s in series])
    return np.maximum(forecast, floor)


def refit_batch(pdf: pd.DataFrame, horizon: int) -> pd.DataFrame:
    """Whole-series refit of each row's winning heavy model; NaN-free, with MA fallback on failure."""
    ids = pdf["product_id"].to_numpy()
    sales = [np.asarray(s, dtype=float) for s in pdf["sales"]]
    models = pdf["model"].to_numpy()
    values = np.full((len(pdf), horizon), np.nan)
    hw_rows = [i for i in range(len(pdf)) if models[i] == "HW"]
    for n, idx in _by_length(len(sales[i]) for i in hw_rows):
        rows = [hw_rows[j] for j in idx]
        values[rows] = holt_winters.holt_winters_forecast(_stack([sales[i] for i in rows]), horizon)
    for i in range(len(pdf)):
        if models[i] == "ARIMA":
            values[i] = arima.arima_forecast(sales[i], horizon)
    xgb_rows = [i for i in range(len(pdf)) if models[i] == "XGB"]
    if xgb_rows:
        x, yv = _feature_block(pdf)
        for n, idx in _by_length(len(yv[i]) for i in xgb_rows):
            rows = [xgb_rows[j] for j in idx]
            if n == 0:
                continue
            xb, yb = np.stack([x[i] for i in rows]), np.stack([yv[i] for i in rows])
            last = boosting.fit_predict(xb, yb, xb[:, -1:], ids[rows])[:, 0]
            values[rows] = safety_floor(last, [sales[i] for i in rows])[:, None]
    failed = ~np.isfinite(values).all(axis=1)
    tail = np.array([s[-MA_WINDOW:].mean() for s in sales]) if len(sales) else np.empty(0)
    values[failed] = tail[failed][:, None]
    steps = np.arange(1, horizon + 1)
    return pd.DataFrame(
        {
            "product_id": np.repeat(ids, horizon),
            "step": np.tile(steps, len(pdf)).astype("int32"),
            "value": values.ravel(),
            "fallback": np.repeat(failed, horizon),
        }
    )


def refit_models(inputs_with_winner: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Rows ``(product_id, step, value, fallback)`` refitting each row's heavy winner on the whole series."""
    ship_package(inputs_with_winner.sparkSession)

    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield refit_batch(pdf, horizon)

    return spread(inputs_with_winner).mapInPandas(run, REFIT_SCHEMA)


def forecast_batch(pdf: pd.DataFrame, horizon: int, n_test: int) -> pd.DataFrame:
    """Score all models for each series of one batch, choose the best and refit it on the whole series.

    ``errors`` and ``levels`` hold the holdout errors and whole-series forecasts
    of the two flat models. The first of equally good models is chosen.
    """
    names = np.array(["MA", "EWM", *HEAVY_MODELS])
    heavy = score_batch(pdf, HEAVY_MODELS, n_test)["mse"].to_numpy().reshape(len(HEAVY_MODELS), -1)
    errors = np.concatenate([_stack(pdf["errors"]), heavy.T], axis=1)
    errors = np.where(np.isnan(errors), np.inf, errors)
    best = errors.argmin(axis=1)
    values = np.repeat(_stack(pdf["levels"])[np.arange(len(pdf)), np.minimum(best, 1)][:, None], horizon, axis=1)
    fallback, refit = np.zeros(len(pdf), bool), np.flatnonzero(best > 1)
    if len(refit):
        found = refit_batch(pdf.iloc[refit].assign(model=names[best[refit]]), horizon)
        values[refit] = found["value"].to_numpy().reshape(-1, horizon)
        fallback[refit] = found["fallback"].to_numpy()[::horizon]
    chosen = errors[np.arange(len(pdf)), best]
    return pdf[["product_id", "last_week"]].assign(forecast=list(values), model=names[best], mse=chosen, fallback=fallback)


def forecast_series(inputs: DataFrame, horizon: int = HORIZON, n_test: int = N_TEST) -> DataFrame:
    """Per series: the forecast of its best model, in one stage that scores, chooses and refits."""
    ship_package(inputs.sparkSession)

    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield forecast_batch(pdf, horizon, n_test)

    return spread(inputs).mapInPandas(run, FORECAST_SCHEMA)


def past_means(sales: np.ndarray) -> np.ndarray:
    """The mean features of the week after each series: exponential means of all its weeks, and means of the last ones."""
    age = np.arange(sales.shape[1])[::-1]
    weights = [(1 - 2 / (span + 1)) ** age for span in EWM_SPANS]
    return np.stack([*(sales @ w / w.sum() for w in weights), *(sales[:, -k:].mean(axis=1) for k in ROLLING_SIZES)], axis=1)


def compare_batch(pdf: pd.DataFrame, lists: dict[str, tuple[str, ...]], n_test: int) -> pd.DataFrame:
    """Holdout predictions of boosted models with each list of features, without knowledge of the holdout weeks.

    Earlier predictions take the place of sales, and the mean of the last known
    weeks that of customers.
    """
    ids = pdf["product_id"].to_numpy()
    sales = [np.asarray(s, dtype=float) for s in pdf["sales"]]
    x, y = _feature_block(pdf)
    frames = []
    for n, idx in _by_length(len(s) for s in sales):
        history = _stack([sales[i] for i in idx])
        known, actual = history[:, :-n_test], history[:, -n_test:]
        xb, yb = np.stack([x[i] for i in idx])[:, :-n_test], np.stack([y[i] for i in idx])[:, :-n_test]
        days = pd.to_datetime(pdf["last_week"].iloc[idx]).to_numpy()[:, None] - np.arange(n_test - 1, -1, -1) * np.timedelta64(7, "D")
        calendar = pd.DatetimeIndex(days.ravel())
        parts = np.stack([calendar.isocalendar().week.to_numpy(float), calendar.month.to_numpy(float)], axis=1).reshape(len(idx), n_test, 2)
        customers = xb[:, -MA_WINDOW:, FEATURES.index("customers")].mean(axis=1)
        predicted = {}
        for name, chosen in lists.items():
            columns = [FEATURES.index(c) for c in chosen]

            def next_features(block, so_far):
                means = past_means(np.concatenate([known[block], so_far], axis=1))
                return np.concatenate([means, customers[block, None], parts[block, so_far.shape[1]]], axis=1)[:, columns]

            predicted[name] = boosting.predict_ahead(xb[:, :, columns], yb, ids[idx], n_test, next_features)
        best = np.argmin([_mse(actual, p) for p in predicted.values()], axis=0)
        for number, (name, values) in enumerate(predicted.items()):
            own = {"product_id": np.repeat(ids[idx], n_test), "features": name, "week": calendar.date, "actual": actual.ravel(), "predicted": values.ravel()}
            frames.append(pd.DataFrame(own).assign(chosen=np.repeat(best == number, n_test)))
    return pd.concat(frames, ignore_index=True)


def compare_feature_lists(inputs: DataFrame, lists: dict[str, tuple[str, ...]], n_test: int = N_TEST) -> DataFrame:
    """One row per series, list of features and holdout week; ``inputs`` has all features."""
    ship_package(inputs.sparkSession)

    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield compare_batch(pdf, lists, n_test)

    return spread(inputs).mapInPandas(run, COMPARISON_SCHEMA)
