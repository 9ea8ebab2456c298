import datetime as dt

import numpy as np
import pandas as pd
import pytest

from quantpanel.models import arima
from quantpanel.models.seasonal import SeasonalModel
from quantpanel.operators.metrics import classification_report, direction_metrics, threshold_sweep


def test_arima_recovers_parameters_through_gaps():
    rng = np.random.default_rng(7)
    n = 2000
    e = rng.normal(size=n)
    d = np.zeros(n)
    for i in range(1, n):
        d[i] = 0.5 * d[i - 1] + e[i] + 0.3 * e[i - 1]
    y = 50 + np.cumsum(d)
    y[rng.random(n) < 0.25] = np.nan
    p, = arima.fit_forecast([y], steps=5)
    assert abs(p["ar"][0] - 0.5) < 0.12 and abs(p["ma"][0] - 0.3) < 0.12
    mean, lo, hi = p["mean"], p["lower"], p["upper"]
    assert np.all(lo < mean) and np.all(mean < hi) and np.all(np.diff(hi - lo) > 0)


@pytest.mark.parametrize("d", [0, 1, 2])
def test_arima_recovers_other_orders(d):
    rng = np.random.default_rng(3)
    shocks = rng.normal(size=3000)
    y = np.zeros(3000)
    for i in range(2, 3000):
        y[i] = 0.6 * y[i - 1] - 0.3 * y[i - 2] + shocks[i]
    for _ in range(d):
        y = np.cumsum(y)
    y[rng.random(3000) < 0.1] = np.nan
    found, = arima.fit_forecast([y], (2, d, 0))
    assert found["ar"] == pytest.approx([0.6, -0.3], abs=0.06) and found["sigma2"] == pytest.approx(1.0, abs=0.1)


def test_arima_likelihood_equals_the_normal_density():
    rng = np.random.default_rng(5)
    y = np.cumsum(rng.normal(size=60))
    found, = arima.fit_forecast([y], (1, 1, 1), 2)
    ar, ma, n = found["ar"][0], found["ma"][0], 59
    weights = np.r_[1.0, (ar + ma) * ar ** np.arange(5000)]
    cover = np.array([weights[:len(weights) - k] @ weights[k:] for k in range(n)]) * found["sigma2"]
    matrix, change = cover[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))], np.diff(y)
    density = -0.5 * (n * np.log(2 * np.pi) + np.linalg.slogdet(matrix)[1] + change @ np.linalg.solve(matrix, change))
    assert found["loglik"] == pytest.approx(density, rel=1e-6)


def test_arima_series_do_not_affect_each_other():
    rng = np.random.default_rng(6)
    series = [np.cumsum(rng.normal(size=n)) for n in (40, 90, 300)] + [np.array([np.nan]), np.array([5.0]), np.full(30, 7.0)]
    together = arima.fit_forecast(series, steps=3)
    for one, found in zip(series, together):
        np.testing.assert_allclose(arima.fit_forecast([one], steps=3)[0]["mean"], found["mean"], rtol=1e-9)
    assert np.isnan(together[3]["mean"]).all() and list(together[4]["mean"]) == [5.0] * 3 and list(together[5]["upper"]) == [7.0] * 3
    assert arima.fit_forecast(series[:1], (0, 1, 0), 1)[0]["mean"][0] == pytest.approx(series[0][-1])


def test_seasonal_model_recovers_trend_and_seasonality():
    rng = np.random.default_rng(1)
    days = np.arange(1200.0)
    y = 100 + 0.05 * days + 4 * np.sin(2 * np.pi * days / 365.25) + 1.5 * np.sin(2 * np.pi * days / 7)
    model = SeasonalModel(seed=1).fit(days[:1100], y[:1100] + rng.normal(0, 0.2, 1100))
    yhat, lo, hi, _ = model.predict(days[1100:])
    assert np.sqrt(np.mean((yhat - y[1100:]) ** 2)) < 1.0
    assert np.mean((y[1100:] >= lo) & (y[1100:] <= hi)) > 0.6


def _scored(spark):
    rows = [("A", 1, 0.9), ("A", 1, 0.45), ("A", 0, 0.55), ("A", 0, 0.1), ("A", 0, 0.5), ("B", 1, 0.7)]
    return spark.createDataFrame(rows, "code string, label int, score double")


def test_direction_metrics_laws(spark):
    m = {r["code"]: r for r in direction_metrics(_scored(spark)).collect()}
    a = m["A"]
    assert (a["support0"], a["support1"], a["tn"], a["fp"], a["fn"], a["tp"]) == (3, 2, 2, 1, 1, 1)
    assert a["accuracy"] == pytest.approx(0.6) and a["precision1"] == pytest.approx(0.5)
    assert a["f1_1"] == pytest.approx(0.5) and a["macro_f1"] == pytest.approx((0.5 + 2 / 3) / 2)
    s = np.clip([0.9, 0.45, 0.55, 0.1, 0.5], 1e-7, 1 - 1e-7)
    yy = np.array([1, 1, 0, 0, 0])
    assert a["log_loss"] == pytest.approx(-np.mean(yy * np.log(s) + (1 - yy) * np.log(1 - s)))
    b = m["B"]
    assert b["support0"] == 0 and b["precision1"] == 1.0 and b["recall1"] == 1.0


def test_threshold_sweep_laws(spark):
    rows = threshold_sweep(_scored(spark)).where("code = 'A'").orderBy("threshold").collect()
    assert [r["threshold"] for r in rows] == [0.4, 0.5, 0.6]
    for r in rows:
        assert r["tn"] + r["fp"] == 3 and r["fn"] + r["tp"] == 2
    positives = [r["tp"] + r["fp"] for r in rows]
    assert positives == sorted(positives, reverse=True)


def test_classification_report_rows(spark):
    rows = {r["row_label"]: r for r in classification_report(_scored(spark)).where("code = 'A'").collect()}
    assert set(rows) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert rows["accuracy"]["f1"] == pytest.approx(0.6) and rows["accuracy"]["precision"] is None
    assert rows["0"]["support"] == 3 and rows["weighted avg"]["support"] == 5
    assert rows["macro avg"]["recall"] == pytest.approx((2 / 3 + 0.5) / 2)


def test_split_counts_rank_the_informative_feature(spark, scratch):
    import os
    from quantpanel.plans.trees import fit_boosted, split_counts
    rng = np.random.default_rng(2)
    names = ["f%d" % i for i in range(9)]
    rows = [("A", "train", float(10 * v[0] + 0.01 * v[1]), *map(float, v)) for v in rng.random((300, 9))]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["code", "split", "target", *names]))
    import quantpanel.plans.trees as trees
    old = trees.FEATURES
    trees.FEATURES = names
    try:
        model = fit_boosted(df, max_depth=2, max_iter=5)
    finally:
        trees.FEATURES = old
    path = os.path.join(scratch, "model")
    model.write().overwrite().save(path)
    ranked = split_counts(spark, path, names).orderBy("rank").collect()
    assert ranked[0]["feature"] == "f0" and len(ranked) == 9
    assert sum(r["n_splits"] for r in ranked) == 5 * 3


def test_arima_backtest_scores_every_test_day():
    from quantpanel.plans.forecasting import _arima_backtest
    rng = np.random.default_rng(4)
    dates = pd.date_range("2020-01-01", periods=500, freq="D")
    keep = rng.random(500) > 0.3
    series = pd.DataFrame({"code": "A", "date": dates[keep].date, "close": 100 + np.cumsum(rng.normal(size=500))[keep]})
    cutoffs = [dt.date(2020, 12, 1), dt.date(2021, 2, 1)]
    out = _arima_backtest(30, (1, 1, 1))([series.assign(cutoffs=[cutoffs] * len(series))])
    for cutoff in cutoffs:
        part = out[out.cutoff == cutoff]
        expected = series[(series.date > cutoff) & (series.date <= cutoff + dt.timedelta(days=30))]
        assert sorted(part.date) == sorted(expected.date)
        assert part.horizon_days.between(1, 30).all()
        assert np.isfinite(part.forecast).all() and (part.lower < part.upper).all()
