"""Non-seasonal ARIMA(p, d, q) with a stepwise order search (Hyndman and Khandakar, 2008).

* d (0 or 1) comes from a KPSS level-stationarity test at the 5% level;
* each ARMA(p, q) with a constant is fitted by Hannan-Rissanen regression and
  scored by the conditional-sum-of-squares AIC; fits that are not stationary or
  not invertible are rejected;
* the search starts from (2,2), (0,0), (1,0), (0,1) and moves to the best
  neighbour (p or q changed by one, or both) until no neighbour improves.
"""

from __future__ import annotations

import math

import numpy as np

MAX_P, MAX_D, MAX_Q = 3, 1, 3
KPSS_CRITICAL_5PCT = 0.463
START_ORDERS = ((2, 2), (0, 0), (1, 0), (0, 1))


def kpss_statistic(y: np.ndarray) -> float:
    n = len(y)
    e = y - y.mean()
    lags = int(math.trunc(4 * (n / 100.0) ** 0.25))
    s2 = e @ e / n
    for k in range(1, lags + 1):
        s2 += 2 * (1 - k / (lags + 1.0)) * (e[k:] @ e[:-k]) / n
    if s2 <= 0:
        return 0.0
    s = np.cumsum(e)
    return float(s @ s / (n * n * s2))


def choose_d(y: np.ndarray, max_d: int = MAX_D) -> int:
    d = 0
    z = y
    while d < max_d and np.ptp(z) > 0 and kpss_statistic(z) > KPSS_CRITICAL_5PCT:
        z = np.diff(z)
        d += 1
    return d


def _lagged(x: np.ndarray, k: int, start: int) -> np.ndarray:
    return np.column_stack([x[start - i : len(x) - i] for i in range(1, k + 1)]) if k else np.empty((len(x) - start, 0))


def _roots_ok(coefs: np.ndarray, sign: float) -> bool:
    if np.abs(coefs).sum() < 1 - 1e-5:  # then no root is near the unit circle or inside it
        return True
    poly = np.r_[1.0, sign * coefs][::-1]
    return bool(np.all(np.abs(np.roots(poly)) > 1.0 + 1e-6))


def fit_arma(z: np.ndarray, p: int, q: int):
    """Hannan-Rissanen fit of ARMA(p, q) with constant; returns (aic, params) or None."""
    n = len(z)
    long_order = min(max(p, q) + 4, n // 3) if q else 0
    resid = np.zeros(n)
    if q:
        if long_order < 1:
            return None
        xl = np.column_stack([np.ones(n - long_order), _lagged(z, long_order, long_order)])
        coef, *_ = np.linalg.lstsq(xl, z[long_order:], rcond=None)
        resid[long_order:] = z[long_order:] - xl @ coef
    start = max(p, q + long_order)
    if n - start < p + q + 3:
        return None
    x = np.column_stack([np.ones(n - start), _lagged(z, p, start), _lagged(resid, q, start)])
    beta, *_ = np.linalg.lstsq(x, z[start:], rcond=None)
    c, phi, theta = beta[0], beta[1 : 1 + p], beta[1 + p :]
    if not (_roots_ok(phi, -1.0) and _roots_ok(theta, 1.0)):
        return None
    e = np.zeros(n)
    e[p:] = z[p:] - c - sum(phi[i] * z[p - 1 - i : n - 1 - i] for i in range(p))
    if q:
        weights, errors = theta.tolist(), [0.0] * q  # no errors before the first week
        for value in e.tolist():
            for weight, error in zip(weights, errors[: -q - 1 : -1]):
                value -= weight * error
            errors.append(value)
        e = np.array(errors[q:])
    used = e[MAX_P:]  # the same weeks for every order, so that their criteria compare
    sigma2 = float(used @ used / len(used))
    if not math.isfinite(sigma2):
        return None
    sigma2 = max(sigma2, 1e-12)
    aic = len(used) * math.log(sigma2) + 2 * (p + q + 2)
    return aic, (c, phi, theta, e)


def _forecast_arma(z: np.ndarray, params, horizon: int) -> np.ndarray:
    c, phi, theta, e = params
    p, q = len(phi), len(theta)
    hist = list(z)
    errs = list(e)
    out = []
    for _ in range(horizon):
        ar = sum(phi[i] * hist[-1 - i] for i in range(p))
        ma = sum(theta[j] * errs[-1 - j] for j in range(q))
        v = c + ar + ma
        out.append(v)
        hist.append(v)
        errs.append(0.0)
    return np.array(out)


def arima_forecast(y: np.ndarray, horizon: int, max_p: int = MAX_P, max_d: int = MAX_D, max_q: int = MAX_Q) -> np.ndarray:
    """Forecast one series ``horizon`` steps ahead; NaN everywhere when no order fits."""
    y = np.asarray(y, dtype=float)
    if len(y) < 8 or not np.all(np.isfinite(y)):
        return np.full(horizon, np.nan)
    d = choose_d(y, max_d)
    z = np.diff(y, n=d) if d else y
    if np.ptp(z) == 0:
        drift = z[0] if d else 0.0
        return y[-1] * (d > 0) + (z[0] if not d else 0.0) + drift * np.arange(1, horizon + 1)
    fits: dict = {}

    def score(order):
        if order not in fits:
            fits[order] = fit_arma(z, *order)
        return fits[order][0] if fits[order] else math.inf

    best = min((o for o in START_ORDERS if o[0] <= max_p and o[1] <= max_q), key=score)
    improved = True
    while improved:
        improved = False
        p, q = best
        neighbours = [(p + dp, q + dq) for dp in (-1, 0, 1) for dq in (-1, 0, 1) if (dp, dq) != (0, 0)]
        for o in neighbours:
            if 0 <= o[0] <= max_p and 0 <= o[1] <= max_q and score(o) < score(best):
                best, improved = o, True
    if not fits.get(best):
        return np.full(horizon, np.nan)
    zf = _forecast_arma(z, fits[best][1], horizon)
    out = y[-1] + np.cumsum(zf) if d else zf
    return out if np.all(np.isfinite(out)) else np.full(horizon, np.nan)
