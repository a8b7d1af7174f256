"""Additive Holt-Winters (additive trend, additive season) fitted per series.

Initial state comes from the first two seasons (Winters, 1960): trend = difference
of the two season means per period, level = the trend line through season one
just before its first week, seasonal terms = season one minus that line. The smoothing weights are chosen per series
from a fixed grid by the smallest sum of squared one-step errors. The kernel
is vectorised over a block of equal-length series and the whole grid at once.
"""

from __future__ import annotations

import itertools

import numpy as np

PERIOD = 13
ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8, 0.95)
BETAS = (0.0, 0.01, 0.05, 0.1, 0.2, 0.3)
GAMMAS = (0.0, 0.05, 0.1, 0.2, 0.3, 0.5)
GRID = np.array(list(itertools.product(ALPHAS, BETAS, GAMMAS)))
BLOCK = 64


def _fit_block(y: np.ndarray, period: int, horizon: int) -> np.ndarray:
    b_count, n = y.shape
    a, b, g = (GRID[:, i][None, :] for i in range(3))
    first, second = y[:, :period], y[:, period : 2 * period]
    slope = (second.mean(1, keepdims=True) - first.mean(1, keepdims=True)) / period
    before = first.mean(1, keepdims=True) - slope * (period + 1) / 2
    level = np.repeat(before, len(GRID), 1)
    trend = np.repeat(slope, len(GRID), 1)
    season = np.repeat((first - before - slope * np.arange(1, period + 1))[:, None, :], len(GRID), 1)
    sse = np.zeros((b_count, len(GRID)))
    for t in range(n):
        x = y[:, t][:, None]
        s_old = season[:, :, t % period]
        err = x - (level + trend + s_old)
        sse += err * err
        new_level = a * (x - s_old) + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        level = new_level
        season[:, :, t % period] = g * (x - level) + (1 - g) * s_old
    sse = np.where(np.isfinite(sse), sse, np.inf)
    best = np.argmin(sse, axis=1)
    rows = np.arange(b_count)
    lv, tr, se = level[rows, best], trend[rows, best], season[rows, best, :]
    steps = np.arange(1, horizon + 1)
    phase = (n + steps - 1) % period
    out = lv[:, None] + steps[None, :] * tr[:, None] + se[:, phase]
    out[~np.isfinite(sse[rows, best])] = np.nan
    return out


def holt_winters_forecast(y: np.ndarray, horizon: int, period: int = PERIOD) -> np.ndarray:
    """Forecasts of shape ``(series, horizon)`` for equal-length series ``y`` of shape ``(series, n)``.

    Rows are NaN where the fit fails: fewer than two full seasons or a
    non-finite result.
    """
    y = np.asarray(y, dtype=float)
    if y.ndim != 2 or y.shape[1] < 2 * period:
        return np.full((len(y), horizon), np.nan)
    parts = [_fit_block(y[i : i + BLOCK], period, horizon) for i in range(0, len(y), BLOCK)]
    out = np.concatenate(parts) if parts else np.empty((0, horizon))
    out[~np.isfinite(out).all(1)] = np.nan
    return out
