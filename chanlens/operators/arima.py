"""ARIMA(1,1,0) with drift on a seasonally adjusted series: exact Gaussian likelihood.

On the differences d_t = z_t - z_(t-1) the model is d_t - mu = phi (d_(t-1) - mu) + e_t.
For a given phi the drift mu has a closed form, so the profile log-likelihood

    l(phi) = -(m/2) ln S(phi) + (1/2) ln(1 - phi^2)

is maximised by a one-dimensional search: a fine grid over (-1, 1), then a
golden-section refinement around the best grid point.  This is the per-series
kernel run inside Spark tasks.
"""

from __future__ import annotations

import numpy as np

PHI_BOUND = 0.9999
GRID_POINTS = 4001
_GOLDEN = (np.sqrt(5.0) - 1.0) / 2.0


def drift_given_phi(d: np.ndarray, phi):
    """GLS drift of an AR(1) with mean, for one or many phi values."""
    phi = np.asarray(phi, dtype=float)
    m = len(d)
    num = (1.0 + phi) * d[0] + (d[1:].sum() - phi * d[:-1].sum())
    den = (1.0 + phi) + (m - 1) * (1.0 - phi)
    return num / den


def residual_ss(d: np.ndarray, phi, mu):
    """S(phi): exact-likelihood sum of squares, for one or many pairs of phi and mu.

    Expanded into sums over the differences, so the cost of many pairs does not grow with
    the days; centring the differences first keeps the sums from cancelling.
    """
    phi = np.atleast_1d(np.asarray(phi, dtype=float))
    mu = np.atleast_1d(np.asarray(mu, dtype=float)) - d.mean()
    d = d - d.mean()
    now, before, n = d[1:], d[:-1], len(d) - 1
    own = now @ now - 2 * mu * now.sum() + n * mu ** 2
    lagged = before @ before - 2 * mu * before.sum() + n * mu ** 2
    cross = now @ before - mu * (now.sum() + before.sum()) + n * mu ** 2
    head = (1.0 - phi ** 2) * (d[0] - mu) ** 2
    return head + np.maximum(own - 2 * phi * cross + phi ** 2 * lagged, 0.0)


def profile_loglik(d: np.ndarray, phi):
    phi = np.atleast_1d(np.asarray(phi, dtype=float))
    mu = drift_given_phi(d, phi)
    s = residual_ss(d, phi, mu)
    with np.errstate(divide="ignore", invalid="ignore"):
        return -(len(d) / 2.0) * np.log(s) + 0.5 * np.log(1.0 - phi ** 2)


def fit_ar1_drift(d: np.ndarray) -> tuple[float, float, float]:
    """(phi, mu, sigma2) maximising the exact likelihood over m >= 2 differences.

    Constant differences have no noise to fit: phi = 0, mu = their value, sigma2 = 0.
    """
    d = np.asarray(d, dtype=float)
    m = len(d)
    if m < 2 or np.all(d == d[0]):
        mu = float(d.mean()) if m else float("nan")
        return 0.0, mu, 0.0
    grid = np.linspace(-PHI_BOUND, PHI_BOUND, GRID_POINTS)
    ll = profile_loglik(d, grid)
    ll = np.where(np.isfinite(ll), ll, -np.inf)
    best = int(np.argmax(ll))
    step = grid[1] - grid[0]
    lo, hi = max(-PHI_BOUND, grid[best] - step), min(PHI_BOUND, grid[best] + step)
    a, b = lo, hi
    c, e = b - _GOLDEN * (b - a), a + _GOLDEN * (b - a)
    fc, fe = profile_loglik(d, c)[0], profile_loglik(d, e)[0]
    for _ in range(60):
        if fc > fe:
            b, e, fe = e, c, fc
            c = b - _GOLDEN * (b - a)
            fc = profile_loglik(d, c)[0]
        else:
            a, c, fc = c, e, fe
            e = a + _GOLDEN * (b - a)
            fe = profile_loglik(d, e)[0]
    phi = (a + b) / 2.0
    if profile_loglik(d, phi)[0] < ll[best]:
        phi = float(grid[best])
    mu = float(drift_given_phi(d, phi))
    s = float(residual_ss(d, phi, mu)[0])
    return float(phi), mu, s / m


def forecast_path(z_last: float, d_last: float, phi: float, mu: float,
                  season_tail: np.ndarray, h: int) -> np.ndarray:
    """Closed-form h-step point forecast plus the last seasonal cycle, repeated."""
    k = np.arange(1, h + 1, dtype=float)
    if phi == 0.0:
        ar = np.zeros_like(k)
    else:
        ar = (d_last - mu) * phi * (1.0 - phi ** k) / (1.0 - phi)
    period = len(season_tail)
    return z_last + k * mu + ar + season_tail[(np.arange(h)) % period]
