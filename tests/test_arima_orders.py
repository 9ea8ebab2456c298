"""The choice of ARIMA orders on simulated series."""

import datetime as dt

import numpy as np
import pytest

from quantpanel.models.arima import fit_orders
from quantpanel.plans import forecasting
from quantpanel.plans.forecasting import compare_arima_orders


def simulated(seed, n=400, ar=(0.6,)):
    noise, steps = np.random.default_rng(seed).normal(size=n), np.zeros(n)
    for k in range(n):
        steps[k] = noise[k] + sum(a * steps[k - 1 - i] for i, a in enumerate(ar) if k > i)
    return 1000 + steps.cumsum()


def test_larger_orders_never_fit_worse():
    series = [simulated(k, 200, ar) for k, ar in enumerate([(), (0.6,), (0.5, -0.4), (-0.7,)])]
    series[1][50:60] = np.nan
    fits = fit_orders(series)
    for (p, q), found in fits.items():
        for smaller in ((p - 1, q), (p, q - 1)):
            if smaller in fits:
                assert all(a["loglik"] >= b["loglik"] - 1e-3 for a, b in zip(found, fits[smaller]))
    steps = np.diff(series[0])  # a random walk's likelihood given its first value
    variance = np.mean(steps ** 2)
    assert fits[0, 0][0]["loglik"] == pytest.approx(-0.5 * len(steps) * (np.log(2 * np.pi * variance) + 1), abs=1e-3)


def test_orders_are_chosen_and_scored(spark):
    start = dt.date(2020, 1, 1)
    series = {"a": simulated(3), "b": np.full(100, 5.0), "c": simulated(4, 20), "d": simulated(5, 60, ())}
    rows = [(code, start + dt.timedelta(days=k), *[float(x)] * 5) for code, values in series.items() for k, x in enumerate(values)]
    bars = spark.createDataFrame(rows, "code string, date date, open double, high double, low double, close double, volume double")
    found = {(r["code"], r["p"], r["q"]): r for r in compare_arima_orders(bars).collect()}
    assert {code for code, _, _ in found} == {"a", "d"} and len(found) == 18
    for code in "ad":
        orders = [r for (c, _, _), r in found.items() if c == code]
        assert [r["aic"] for r in orders if r["chosen"]] == [min(r["aic"] for r in orders)]
        assert all((r["forecasts"] is not None) == r["chosen"] for r in orders)
        test = series[code][int(0.8 * len(series[code])):]
        last = series[code][int(0.8 * len(series[code])) - 1]
        assert found[code, 0, 0]["rmse"] == pytest.approx(np.sqrt(np.mean((test - last) ** 2)))
        assert found[code, 0, 0]["n_test"] == len(test)
    assert not found["a", 0, 0]["chosen"]


def test_a_hundred_series_are_compared_together(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(forecasting, "map_series", lambda rows, fun, schema, at_once=64: sizes.append(at_once) or rows)
    row = ("a", dt.date(2024, 1, 1), *[1.0] * 5)
    compare_arima_orders(spark.createDataFrame([row], "code string, date date, open double, high double, low double, close double, volume double"))
    assert sizes[0] >= 100


def test_fits_do_not_depend_on_their_company():
    series = [simulated(k, 120) for k in range(3)]
    together = fit_orders(series, largest=1)
    for k, one in enumerate(series):
        for order, found in fit_orders([one], largest=1).items():
            assert found[0]["loglik"] == pytest.approx(together[order][k]["loglik"], abs=1e-6)
