"""Known answers for the Holt-Winters, ARIMA and boosted-tree kernels."""

import time

import numpy as np

from stockcast.operators.forecast import arima, boosting, holt_winters

T = np.arange(79, dtype=float)


def test_holt_winters_constant_and_exact_season():
    season = 10 + 0.5 * T + 3 * np.sin(2 * np.pi * T / 13)
    y = np.stack([np.full(79, 5.0), season])
    fc = holt_winters.holt_winters_forecast(y, 4)
    assert np.allclose(fc[0], 5.0)
    nxt = np.arange(79, 83)
    truth = 10 + 0.5 * nxt + 3 * np.sin(2 * np.pi * nxt / 13)
    assert np.max(np.abs(fc[1] - truth)) < 1e-6


def test_holt_winters_continues_an_exact_trend_and_season():
    season = np.array([3.0, -1, 4, -1, 5, -9, 2, -6, 5, -3, 5, -8, 4])
    for weeks in (27, 79):
        t = np.arange(weeks + 8)
        exact = 7 + 2.0 * t + season[t % 13]
        assert np.allclose(holt_winters.holt_winters_forecast(exact[None, :weeks], 8)[0], exact[weeks:], atol=1e-6)


def test_arima_does_not_depend_on_the_unit_of_sales():
    rng = np.random.default_rng(4)
    for _ in range(30):
        y = np.abs(rng.normal(20, 5, 60)).round() + np.cumsum(rng.normal(size=60)).round()
        assert np.allclose(arima.arima_forecast(y * 1000, 4), arima.arima_forecast(y, 4) * 1000)


def test_holt_winters_needs_two_seasons():
    assert np.isnan(holt_winters.holt_winters_forecast(np.ones((1, 25)), 4)).all()


def test_arima_constant_trend_and_ar1():
    assert np.allclose(arima.arima_forecast(np.full(60, 3.0), 4), 3.0)
    line = 2.0 + 0.5 * T
    assert np.allclose(arima.arima_forecast(line, 4), 2.0 + 0.5 * np.arange(79, 83), atol=1e-6)
    rng = np.random.default_rng(1)
    ar = np.zeros(400)
    for i in range(1, 400):
        ar[i] = 0.7 * ar[i - 1] + rng.normal()
    fc = arima.arima_forecast(ar, 4)
    assert arima.choose_d(ar) == 0
    assert abs(fc[0] - 0.7 * ar[-1]) < 0.35 * abs(ar[-1]) + 0.3


def test_arima_random_walk_and_step_are_finite():
    rng = np.random.default_rng(2)
    walk = np.cumsum(rng.normal(size=79))
    step = np.where(T < 40, 2.0, 8.0)
    for y in (walk, step):
        fc = arima.arima_forecast(y, 4)
        assert np.isfinite(fc).all()
    assert abs(arima.arima_forecast(step, 4)[0] - 8.0) < 1.0


def test_boosting_learns_and_does_not_depend_on_batching():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20, 63, 8))
    y = 2 * x[:, :, 0] + 3 * (x[:, :, 1] > 0)
    xn = rng.normal(size=(20, 8, 8))
    yn = 2 * xn[:, :, 0] + 3 * (xn[:, :, 1] > 0)
    pred = boosting.fit_predict(x, y, xn, np.arange(20))
    assert np.mean((pred - yn) ** 2) < 0.3 * yn.var()
    alone = boosting.fit_predict(x[5:6], y[5:6], xn[5:6], np.arange(5, 6))
    assert np.allclose(alone, pred[5:6])


def test_boosting_constant_target():
    x = np.random.default_rng(3).normal(size=(2, 30, 8))
    pred = boosting.fit_predict(x, np.full((2, 30), 4.0), x[:, :3], np.arange(2))
    assert np.allclose(pred, 4.0)


def plain_boosting(x, y, new, key, n_trees, depth):
    """Boosted trees of one series, grown a node and a threshold at a time."""
    n, n_feat = x.shape
    rng = np.random.default_rng([boosting.SEED, key, 0])
    keep = rng.random((n_trees, n)) < boosting.SUBSAMPLE
    columns = [sorted(rng.choice(n_feat, size=int(boosting.COLSAMPLE * n_feat), replace=False)) for _ in keep]
    fitted, predicted = np.full(n, y.mean()), np.full(len(new), y.mean())

    def grow(rows, out, own, g, chosen, depth):
        total, best = g[rows & chosen].sum(), (boosting.MIN_GAIN, None, None)
        size = (rows & chosen).sum()
        for f in own if depth else ():
            values = np.unique(x[rows, f])
            for threshold in (values[:-1] + values[1:]) / 2:
                left = rows & chosen & (x[:, f] < threshold)
                if 0 < left.sum() < size:
                    sides = (g[left].sum(), left.sum()), (total - g[left].sum(), size - left.sum())
                    gain = sum(s**2 / (k + boosting.L2) for s, k in sides) - total**2 / (size + boosting.L2)
                    if gain > best[0] + 1e-9:
                        best = gain, f, threshold
        if best[1] is None:
            leaf = -total / (size + boosting.L2) * boosting.LEARNING_RATE
            fitted[rows] += leaf
            predicted[out] += leaf
            return
        for side in (False, True):
            grow(rows & ((x[:, best[1]] >= best[2]) == side), out & ((new[:, best[1]] >= best[2]) == side), own, g, chosen, depth - 1)

    for chosen, own in zip(keep, columns):
        grow(np.ones(n, bool), np.ones(len(new), bool), own, fitted - y, chosen, depth)
    return predicted


def test_boosting_equals_trees_grown_one_threshold_at_a_time():
    rng = np.random.default_rng(8)
    x, new = rng.normal(size=(3, 24, 2)), rng.normal(size=(3, 4, 2))  # a tree sees one of them, so no two features tie
    x[:, :, 0] = x[:, :, 0].round()  # values that repeat
    y = rng.normal(size=(3, 24)) * 10 + x[:, :, 0]
    found = boosting.fit_predict(x, y, new, np.arange(3), n_trees=20, depth=4)
    assert np.allclose(found, [plain_boosting(x[i], y[i], new[i], i, 20, 4) for i in range(3)])


def test_boosting_costs_little_more_than_sorting_its_rows():
    rng = np.random.default_rng(9)
    x = rng.normal(size=(256, 63, 8))
    y = rng.poisson(9, (256, 63)).astype(float)
    order = rng.permuted(np.tile(np.arange(63), (256, 8, 1)), axis=2)
    ratios = []
    for _ in range(3):
        start = time.process_time()
        for _ in range(60):
            np.argsort(order, axis=2)
        sorts = 10 * (time.process_time() - start)
        start = time.process_time()
        boosting.fit_predict(x, y, x[:, :1], np.arange(256))
        ratios.append((time.process_time() - start) / sorts)
    assert min(ratios) < 8


def test_arima_costs_little_more_than_its_regressions():
    rng = np.random.default_rng(6)
    series = rng.poisson(9, (40, 71)).astype(float)
    rows = rng.normal(size=(60, 5))
    ratios = []
    for _ in range(3):
        start = time.process_time()
        for _ in range(1000):
            np.linalg.lstsq(rows, rows[:, 0], rcond=None)
        regressions = time.process_time() - start
        start = time.process_time()
        for y in series:
            arima.arima_forecast(y, 8)
        ratios.append((time.process_time() - start) / regressions)
    assert min(ratios) < 2.6
