"""Additive trend plus seasonality model (Taylor & Letham, 2018).

y(t) = piecewise-linear trend + weekly and yearly Fourier terms + noise.
Time and values are scaled as in the published method: t in [0, 1] over the
training history, y divided by its maximum absolute value.  Changepoints are
spread evenly over the first 80% of the history.  The maximum a posteriori
fit is a penalised least-squares problem: Gaussian priors on seasonal and
base terms, a Laplace prior on trend changes solved by iteratively
reweighted ridge.  Bounds combine observation noise with simulated future
trend changes whose rate and size follow the fitted changes.
"""

from __future__ import annotations

import numpy as np

WEEK, YEAR = 7.0, 365.25


def _fourier(days, period, order):
    once = np.exp(2j * np.pi / period * np.asarray(days))
    turns = np.cumprod(np.repeat(once[:, None], order, axis=1), axis=1)
    return np.stack([turns.imag, turns.real], axis=2).reshape(len(days), 2 * order)


class SeasonalModel:
    def __init__(self, n_changepoints=25, changepoint_range=0.8, changepoint_prior_scale=0.05,
                 seasonality_prior_scale=10.0, weekly_order=3, yearly_order=10, interval_width=0.8,
                 samples=300, seed=0):
        self.ncp, self.cp_range, self.cp_scale = n_changepoints, changepoint_range, changepoint_prior_scale
        self.s_scale, self.w_order, self.y_order = seasonality_prior_scale, weekly_order, yearly_order
        self.width, self.samples, self.seed = interval_width, samples, seed

    def _design(self, days):
        t = (days - self.d0) / self.span
        trend = [np.ones_like(t), t] + [np.maximum(t - s, 0.0) for s in self.cps]
        seas = []
        if self.weekly:
            seas.append(_fourier(days, WEEK, self.w_order))
        if self.yearly:
            seas.append(_fourier(days, YEAR, self.y_order))
        return np.column_stack(trend), (np.column_stack(seas) if seas else np.zeros((len(t), 0))), t

    def fit(self, days, y):
        """``days``: day numbers (e.g. days since epoch) of observed values ``y``."""
        days, y = np.asarray(days, float), np.asarray(y, float)
        self.d0, self.span = days.min(), max(days.max() - days.min(), 1.0)
        self.scale = max(np.abs(y).max(), 1e-12)
        hist = int(np.floor(len(days) * self.cp_range))
        n_cp = min(self.ncp, max(hist - 1, 0))
        idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:] if n_cp > 0 else np.array([], int)
        self.cps = (days[np.sort(idx)] - self.d0) / self.span
        self.weekly = days.max() - days.min() >= 14
        self.yearly = days.max() - days.min() >= 730
        trend, seas, _ = self._design(days)
        x = np.column_stack([trend, seas])
        ys = y / self.scale
        n_tr = trend.shape[1]
        base_prec = np.zeros(x.shape[1])
        base_prec[:2] = 1.0 / 25.0
        base_prec[n_tr:] = 1.0 / self.s_scale ** 2
        delta_w = np.full(n_tr - 2, 1.0)
        sigma2 = max(np.var(ys), 1e-8)
        beta = np.zeros(x.shape[1])
        xtx, xty = x.T @ x, x.T @ ys
        prec = base_prec.copy()
        for _ in range(25):
            prec[2:n_tr] = delta_w / self.cp_scale
            system = xtx.copy()
            system.flat[::len(prec) + 1] += sigma2 * prec
            beta_new = np.linalg.solve(system, xty)
            resid = ys - x @ beta_new
            sigma2 = max(float(resid @ resid) / len(ys), 1e-10)
            delta_w = 1.0 / (np.abs(beta_new[2:n_tr]) + 1e-4)
            done = np.max(np.abs(beta_new - beta)) < 1e-7
            beta = beta_new
            if done:
                break
        self.beta, self.sigma, self.n_tr = beta, np.sqrt(sigma2), n_tr
        return self

    def predict(self, days):
        """Returns yhat, lower, upper and trend for day numbers ``days``."""
        days = np.asarray(days, float)
        trend_x, seas_x, t = self._design(days)
        b_tr, b_se = self.beta[:self.n_tr], self.beta[self.n_tr:]
        trend = trend_x @ b_tr
        yhat = trend + seas_x @ b_se
        rng = np.random.default_rng(self.seed)
        deltas = b_tr[2:]
        mean_abs = float(np.mean(np.abs(deltas))) if len(deltas) else 0.0
        rate = len(self.cps)  # changes per unit of scaled time in the history
        ahead = np.maximum(t - 1.0, 0.0)
        sims = rng.normal(0.0, self.sigma, (self.samples, len(days)))
        horizon = float(ahead.max()) if len(days) else 0.0
        if mean_abs > 0 and horizon > 0:
            counts = rng.poisson(rate * horizon, self.samples)
            width = int(counts.max())
            if width:
                where = 1.0 + rng.uniform(0.0, horizon, (self.samples, width))
                size = rng.laplace(0.0, mean_abs, (self.samples, width))
                size *= np.arange(width)[None, :] < counts[:, None]
                sims += np.einsum("smd,sm->sd", np.maximum(t[None, None, :] - where[:, :, None], 0.0), size)
        lower, upper = yhat + np.percentile(sims, [(1 - self.width) / 2 * 100, (1 + self.width) / 2 * 100], axis=0)
        return yhat * self.scale, lower * self.scale, upper * self.scale, trend * self.scale
