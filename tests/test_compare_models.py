"""Backtest errors of several models side by side, smoothed by hand."""

import pytest

from quantpanel.operators.features import moving_averages
from quantpanel.operators.metrics import compare_models
from quantpanel.plans.panel import load_clean_bars


def test_errors_are_smoothed_over_shorter_horizons(spark):
    # 20 forecasts for each model, so a mean is over 2: one at day 1, two at day 2, 17 at day 5.
    horizons = [1, 2, 2] + [5] * 17
    errors = {"x": {1: 1.0, 2: 3.0, 5: 5.0}, "y": {1: 1.0, 2: 3.0, 5: 4.0}}
    rows = [("a", m, h, 10.0, 10.0 + e[h]) for m, e in errors.items() for h in horizons]
    rows += [("z", "x", 1, 0.0, 1.0), ("z", "x", 2, 4.0, 5.0)]
    found = {(r["code"], r["model"], r["horizon_days"]): r for r in compare_models(
        spark.createDataFrame(rows, "code string, model string, horizon_days int, actual double, forecast double")).collect()}
    assert set(found) == {("a", m, h) for m in "xy" for h in (2, 5)} | {("z", "x", 1), ("z", "x", 2)}
    assert [found["a", "x", h]["mae"] for h in (2, 5)] == [3.0, 5.0]
    assert found["a", "x", 5]["rmse"] == pytest.approx(5.0) and found["a", "y", 5]["mape"] == pytest.approx(0.4)
    assert [found["a", m, 2]["model_rank"] for m in "xy"] == [1, 1] and [found["a", m, 5]["model_rank"] for m in "xy"] == [2, 1]
    assert found["z", "x", 2]["mape"] is None and found["z", "x", 2]["model_rank"] is None and found["z", "x", 2]["mse"] == 1.0


def test_part_of_a_horizon_counts_as_its_mean(spark):
    # 30 forecasts, so a mean is over 3: two at day 1 and two at day 2.
    values = [(1, 1.0), (1, 3.0), (2, 6.0), (2, 6.0)] + [(9, 0.0)] * 26
    rows = [("a", "x", h, 10.0, 10.0 + e) for h, e in values]
    found = {r["horizon_days"]: r["mae"] for r in compare_models(
        spark.createDataFrame(rows, "code string, model string, horizon_days int, actual double, forecast double")).collect()}
    assert found == {2: pytest.approx((6 + 6 + 2) / 3), 9: 0.0}


def test_windows_over_stored_bars_need_no_shuffle(spark, small_dir):
    plan = moving_averages(load_clean_bars(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange" not in plan
