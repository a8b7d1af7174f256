"""Forecasts of the best model in one stage, and the choice of features for the boosted model."""

import datetime as dt

import numpy as np
from builders import mondays_back, weekly

from stockcast.operators.forecast import models, selection
from stockcast.operators.panel import demand_features, packed_series, unpack_series
from stockcast.plans import jobs


def inputs_of(spark, series, customers):
    """Weekly rows of made-up products that sell in every week."""
    weeks = mondays_back("2026-11-02", len(series[0]))
    rows = [(p, str(w), s, c) for p, (own, buyers) in enumerate(zip(series, customers)) for w, s, c in zip(weeks, own, buyers)]
    packed = packed_series(weekly(spark, rows))
    return packed, demand_features(unpack_series(packed))


def test_later_weeks_change_no_prediction(spark):
    rng = np.random.default_rng(5)
    series, buyers = rng.poisson(20, (4, 50)) + 1.0, rng.integers(1, 9, (4, 50))
    series[3, :-8] = 6.0
    changed, others = series.copy(), buyers.copy()
    changed[:, -8:] = 500 - changed[:, -8:]
    others[:, -8:] += 50
    first, second = (sorted(selection.compare_features(*inputs_of(spark, s, c.tolist())).collect()) for s, c in ((series, buyers), (changed, others)))
    assert len(first) == 4 * 3 * 8
    assert [(r.product_id, r.features, r.week, r.predicted) for r in first] == [(r.product_id, r.features, r.week, r.predicted) for r in second]
    assert {r.week for r in first} == set(mondays_back("2026-11-02", 8)) and all(type(r.week) is dt.date for r in first)
    assert all(abs(r.predicted - 6) <= 0.06 for r in first if r.product_id == 3)
    for p in range(4):
        errors = {f: np.mean([(r.actual - r.predicted) ** 2 for r in first if (r.product_id, r.features) == (p, f)]) for f in selection.FEATURE_LISTS}
        assert {r.features for r in first if r.product_id == p and r.chosen} == {min(errors, key=errors.get)}


def test_means_of_past_weeks_equal_the_features_of_the_panel(spark):
    sales = np.random.default_rng(1).poisson(9, (1, 30)) + 1.0
    _, features = inputs_of(spark, sales, [[1] * 30])
    last = features.orderBy("week").collect()[-1]
    assert np.allclose(models.past_means(sales[:, :-1])[0], [last[c] for c in selection.FEATURE_LISTS["history"]])


def test_one_stage_gives_the_winner_of_all_scores(spark, small_dir):
    i = jobs.Inputs(spark, small_dir)
    features = demand_features(unpack_series(i.packed))
    fitted = selection.fitted_series(i.packed, features)
    assert fitted._jdf.queryExecution().executedPlan().toString().count("MapInPandas") == 1
    best = {r.product_id: (r.model, r.mse) for r in selection.best_model(selection.backtest_scores(i.packed, features)).collect()}
    found = fitted.collect()
    assert {r.product_id: r.model for r in found} == {p: m for p, (m, _) in best.items()}
    assert all(np.isclose(r.mse, best[r.product_id][1]) for r in found)
    for model in ("HW", "XGB"):
        alone = {(r.product_id, r.week): r.forecast for r in selection.forecast_single_model(i.packed, features, model).collect()}
        for r in found:
            own = [alone[r.product_id, r.last_week + dt.timedelta(weeks=k)] for k in range(1, 5)] if r.model == model else r.forecast
            assert np.allclose(r.forecast, own)
