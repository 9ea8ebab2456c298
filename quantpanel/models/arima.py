"""ARIMA(p, d, q) without constant, fitted by exact Gaussian likelihood.

The model is written in state-space form on the level series (Durbin & Koopman,
2012).  Days without an observation are predicted through but never used to
update: the filter goes from one observation to the next, over as many days as lie
between them.  An observation tells the level exactly, so the state holds only the
differences below it and what the ARMA part still adds on each coming day.  The
level and its differences have a diffuse start, so the first d observations only
place them; the ARMA part starts from its stationary covariance.  The innovation
variance is concentrated out of the likelihood, and the coefficients are searched
by Newton's method over partial autocorrelations, which keep the model stationary
and invertible (Monahan, 1984).

One pass over the observations filters many series with several trial coefficients
each: the last two axes of arrays count trials and series.
"""

from __future__ import annotations

import numpy as np

DIFFUSE = 1e7  # prior variance of unknown differences, in innovation variances


def _coefficients(x):
    """Stationary autoregressive coefficients (p, n) from unbounded numbers (p, n)."""
    out = np.zeros_like(x)
    for k, partial in enumerate(np.tanh(x)):
        out[:k] -= partial * out[:k][::-1]
        out[k] = partial
    return out


def _split(x, order):
    p, _, _ = order
    return _coefficients(x[:p]), -_coefficients(-x[p:])


def _start(ar, shock, d):
    """State covariance (m, m, trials, n) at the first observation."""
    r, *shape = ar.shape
    step = np.zeros((*shape, r, r))
    step[..., 0] = np.moveaxis(ar, 0, -1)
    step[..., np.arange(r - 1), np.arange(1, r)] = 1.0
    pairs = np.einsum("...ij,...kl->...ikjl", step, step).reshape(*shape, r * r, r * r)
    noise = np.einsum("i...,j...->...ij", shock, shock).reshape(*shape, r * r, 1)
    known = max(d - 1, 0)
    out = np.zeros((known + r, known + r, *shape))
    out[known:, known:] = np.moveaxis(np.linalg.solve(np.eye(r * r) * (1.0 + 1e-9) - pairs, noise).reshape(*shape, r, r), (-2, -1), (0, 1))
    out[np.arange(known), np.arange(known)] = DIFFUSE
    return out


def _advance(x, ar, d):
    """One day ahead, along the first axis: each difference up to the level, then the ARMA part."""
    lead = max(d, 1)
    out = np.empty_like(x)
    np.multiply(ar, x[lead], out=out[lead:])
    out[lead:-1] += x[lead + 1:]
    out[lead - 1] = x[lead - 1] + x[lead] if d else x[lead]
    for i in reversed(range(lead - 1)):
        np.add(x[i], out[i + 1], out=out[i])
    return out


def _dot(a, b):
    total = a[0] * b[0]
    for x, y in zip(a[1:], b[1:]):
        total += x * y
    return total


def _moves(gaps, ar, noise, d):
    """What ``gaps`` days do to a state whose level is known: parts (c, trials, gaps, n).

    The parts are the weights of the state in the level (m) and in the new state
    (m * m), then what is added to the level's variance, to its covariance with
    the state (m), and to the state's covariance (m * m).
    """
    m = len(noise)
    step = np.zeros_like(noise)
    step[np.arange(m), np.arange(m)] = 1.0
    found = {1: (_advance(step, ar[:, None], d), noise)}

    def over(days):
        if days not in found:
            (step, added), (later, after) = over(days - days // 2), over(days // 2)
            along = [[_dot(row, column) for column in added] for row in later]
            found[days] = (np.array([[_dot(row, step[:, j]) for j in range(m)] for row in later]),
                           np.array([[_dot(row, other) for other in later] for row in along]) + after)
        return found[days]

    out = []
    for days in gaps:
        step, added = over(int(days))
        out.append([*step[0, 1:], *(x for row in step[1:, 1:] for x in row), *added[0], *(x for row in added[1:, 1:] for x in row)])
    return np.array(out).transpose(1, 2, 0, 3)


def _filter(seen, ar, ma, d, steps=0):
    """Filter the series ``seen``, see :func:`_observed`, with coefficients (p, trials, n) and (q, trials, n).

    Returns sum log F and sum v^2/F (trials, n) for unit innovation variance, then
    mean and variance of the level on ``steps`` days after each series' end.
    """
    values, kind, gaps, usual, counts, after = seen
    (most, n), trials = values.shape, ar.shape[1]
    r = max(len(ar), len(ma), 1)
    ar = np.concatenate([ar, np.zeros((r - len(ar), trials, n))])
    shock = ar + np.concatenate([ma, np.zeros((r - len(ma), trials, n))])
    start = _start(ar, shock, d)
    m = len(start)
    shock = np.concatenate([np.ones((max(d, 1), trials, n)), shock])
    noise = shock[:, None] * shock[None]
    moves = _moves(gaps, ar, noise, d)
    mixed = (kind != usual[:, None]).any(axis=1)
    running = np.searchsorted(-counts, -np.arange(most), side="left")  # series with more observations than that
    changes = np.diff(values, axis=0, prepend=0.0) if d else values
    squares, logs, product = np.zeros((trials, n)), np.zeros((trials, n)), np.ones((trials, n))
    # The state and its covariance on the day of the last observation, of which only running series are in use.
    last = np.zeros((1 + m, 1 + m, trials, n))
    state, cov, width = [np.zeros((trials, n))] * m, [[*row] for row in start], n

    def keep(begin, end):
        for i in range(m):
            last[0, 1 + i, :, begin:end] = state[i][:, begin:]
            for j in range(m):
                last[1 + i, 1 + j, :, begin:end] = cov[i][j][:, begin:]

    for k in range(min(d, 1), most):  # with differences, the first value only gives the level
        if running[k] < width:
            keep(running[k], width)
            width = running[k]
            state, cov = [x[:, :width] for x in state], [[x[:, :width] for x in row] for row in cov]
        move = moves[:, :, usual[k], :width]
        if mixed[k]:
            other = np.flatnonzero(kind[k, :width] != usual[k])
            move = move.copy()
            move[:, :, other] = moves[:, :, kind[k, other], other]
        move = [*move]
        level, step = move[:m], [move[m + i * m:2 * m + i * m] for i in range(m)]
        own, shared, added = move[m + m * m], move[1 + m + m * m:1 + 2 * m + m * m], move[1 + 2 * m + m * m:]
        along = [_dot(row, level) for row in cov]
        size = _dot(level, along)
        size += own
        error = changes[k, :width] - _dot(level, state)
        joint = [_dot(row, along) + more for row, more in zip(step, shared)]
        scaled = error / size
        state = [_dot(row, state) + x * scaled for row, x in zip(step, joint)]
        moved = [[_dot(row, column) for column in cov] for row in step]
        cov = [[_dot(row, other) for other in step] for row in moved]
        for i, x in enumerate(joint):
            gain = x / size
            for j, y in enumerate(joint):
                cov[i][j] += added[i * m + j]
                cov[i][j] -= gain * y
        if k >= d:
            error *= scaled
            squares[:, :width] += error
            product[:, :width] *= size
        if k % 16 == 15:  # before the product grows too large
            logs += np.log(product)
            product[:] = 1.0
    keep(0, width)
    logs += np.log(product)
    mean, var = np.empty((steps, trials, n)), np.empty((steps, trials, n))
    state, cov = last[0], last.copy()
    cov[0] = 0.0
    if d:
        state[0] = np.where(counts > 0, values[counts - 1, np.arange(n)], np.nan)
    for day in range(after.max() + steps if steps else 0):
        state = _advance(state, ar, d)
        cov = _advance(_advance(cov, ar[:, None], d).swapaxes(0, 1), ar[:, None], d) + noise
        at = np.flatnonzero((after <= day) & (day < after + steps))
        mean[day - after[at], :, at], var[day - after[at], :, at] = state[0][:, at].T, cov[0, 0][:, at].T
    return logs, squares, mean, var


def _observed(series):
    """What :func:`_filter` reads of daily series, and the place of each column in ``series``: most observations first.

    Values and the kind of gap before each, both (observations, n); the days of
    each kind of gap; the usual kind before each observation; the numbers of
    observations, and of days after the last one.
    """
    places = [np.flatnonzero(~np.isnan(one)) for one in series]
    counts = np.array([len(at) for at in places])
    order = np.argsort(-counts, kind="stable")
    values, days = np.zeros((max(1, counts.max()), len(series))), np.zeros((max(1, counts.max()), len(series)), int)
    for i, k in enumerate(order):
        values[:counts[k], i] = np.asarray(series[k], float)[places[k]]
        days[:counts[k], i] = np.diff(places[k], prepend=places[k][:1] - 1)
    gaps = np.unique(days[days > 0]) if counts.any() else np.array([1])
    usual = np.stack([(days == gap).sum(axis=1) for gap in gaps]).argmax(axis=0)
    kind = np.where(days > 0, np.searchsorted(gaps, days), usual[:, None])
    after = np.array([len(series[k]) - 1 - places[k][-1] if counts[k] else 0 for k in order])
    return (values, kind, gaps, usual, counts[order], after), order


def _minimise(fun, k, n, known=(), tol=1e-7, max_iter=50, width=1e-3):
    """Newton's method for ``n`` problems of ``k`` numbers at once.

    ``known``: points (k, n) to start from if they are better than the usual ones.
    ``fun(points, problems)`` gives the values (trials, problems) of points
    (k, trials, problems).  Slopes and curvatures come from differences, and every
    length of a step that may be taken is valued in the same call.
    """
    def values(trial, which):
        return fun(trial.transpose(1, 0, 2), which)

    unit = np.eye(k)
    pairs = [(i, j) for i in range(k) for j in range(i)]
    near = width * np.concatenate([unit, -unit, [unit[i] + unit[j] for i, j in pairs]] if pairs else [unit, -unit])
    starts = np.repeat(0.7 * np.concatenate([np.zeros((1, k)), unit, -unit])[:, :, None], n, axis=2)
    active = np.arange(n)
    starts = np.concatenate([starts, *(point[None] for point in known)])
    found = values(starts, active)
    x, lowest = starts[found.argmin(axis=0), :, active].T, found.min(axis=0)
    lengths = np.array([1.0, 0.5, 0.2, 0.05, 2.0])[:, None, None]
    for _ in range(max_iter if k else 0):
        here, at = lowest[active], x[:, active]
        around = values(at + near[:, :, None], active)
        up, down = around[:k], around[k:2 * k]
        slope = (up - down) / (2.0 * width)
        curve = np.zeros((len(active), k, k))
        curve[:, np.arange(k), np.arange(k)] = ((up + down - 2.0 * here) / width ** 2).T
        for (i, j), both in zip(pairs, around[2 * k:]):
            curve[:, i, j] = curve[:, j, i] = (both - up[i] - up[j] + here) / width ** 2
        size, axes = np.linalg.eigh(curve)
        along = np.einsum("nij,in->nj", axes, slope) / np.maximum(np.abs(size), 1e-2)
        step = -np.einsum("nij,nj->in", axes, along)
        step /= np.maximum(1.0, np.sqrt((step ** 2).sum(axis=0)))
        trial = at + lengths * step
        got = values(trial, active)
        best, now = got.argmin(axis=0), got.min(axis=0)
        better = now < here
        x[:, active[better]] = trial[best, :, np.arange(len(active))].T[:, better]
        lowest[active[better]] = now[better]
        active = active[here - now > tol * (np.abs(here) + tol)]
        if not len(active):
            break
    return x, lowest


def fit_forecast(series, order=(1, 1, 1), steps: int = 0, z: float = 1.959963984540054, known=()) -> list[dict]:
    """Fit each daily series (NaN for unobserved days) and forecast ``steps`` days after its end.

    Returns for each its coefficients ``ar`` and ``ma``, ``sigma2``, ``loglik``, the
    number ``n`` of scored observations, and the arrays ``mean``, ``lower`` and
    ``upper`` (95 % bounds by default).  A series that repeats one value or has
    too few observations keeps coefficients of 0 and a variance of 0 or NaN; one
    without any gets NaN forecasts.  ``at`` is the point that the search ended in;
    ``known`` holds such points, (p + q, series), to start from.
    """
    p, d, q = order
    if min(order) < 0 or d > 2:
        raise ValueError(f"order {order}: p and q must not be negative, and d must be 0, 1 or 2")
    if not len(series):
        return []
    seen, places = _observed(series)
    values, kind, gaps, usual, counts, after = seen
    n = np.maximum(counts - d, 0)

    def value(x, which):
        most = max(1, counts[which[0]])
        part = values[:most, which], kind[:most, which], gaps, usual[:most], counts[which], after[which]
        logs, squares, _, _ = _filter(part, *_split(x, order), d)
        usable = (n[which] > 0) & (squares > 0)
        sigma2 = np.where(usable, squares, 1.0) / np.maximum(n[which], 1)
        return np.where(usable, 0.5 * (n[which] * np.log(2 * np.pi * sigma2) + logs + n[which]), 1e300)

    x, lowest = _minimise(value, p + q, len(series), [point[:, places] for point in known])
    x = np.where(lowest < 1e300, x, 0.0)
    ar, ma = _split(x, order)
    _, squares, mean, var = _filter(seen, ar[:, None], ma[:, None], d, steps)
    sigma2 = np.where(n > 0, squares[0] / np.maximum(n, 1), np.nan)
    mean, half = mean[:, 0], z * np.sqrt(var[:, 0] * sigma2)
    return [{"ar": ar[:, i], "ma": ma[:, i], "sigma2": float(sigma2[i]), "loglik": -float(lowest[i]), "n": int(n[i]), "at": x[:, i],
             "mean": mean[:, i], "lower": mean[:, i] - half[:, i], "upper": mean[:, i] + half[:, i]}
            for i in np.argsort(places)]


def fit_orders(series, largest: int = 2, d: int = 1, steps: int = 0) -> dict[tuple[int, int], list[dict]]:
    """``fit_forecast`` for each (p, q) up to ``largest``.

    Each search also starts from the best points of the orders one smaller, with
    the new coefficient at 0, so a larger order never fits worse.
    """
    if not len(series):
        return {}
    fits = {}
    for p in range(largest + 1):
        for q in range(largest + 1):
            best = lambda order: np.stack([fit["at"] for fit in fits[order]], axis=1)
            known = [np.insert(best((p - 1, q)), p - 1, 0.0, axis=0)] if p else []
            known += [np.insert(best((p, q - 1)), p + q - 1, 0.0, axis=0)] if q else []
            fits[p, q] = fit_forecast(series, (p, d, q), steps, known=known)
    return fits
