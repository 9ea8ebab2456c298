"""Calibrated bounds and smoothed medians, on forecasts made up for the test."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quantpanel.operators.metrics import calibrate_bounds, horizon_metrics, smooth_horizons
from quantpanel.plans import forecasting


def forecasts(seed, series=120, days=10):
    """Random walks forecast by their last value, with bounds that ignore how errors grow."""
    rng = np.random.default_rng(seed)
    walks = 100 + np.cumsum(rng.normal(size=(series, days)), axis=1)
    return pd.DataFrame({"code": np.repeat([f"{i:03d}" for i in range(series)], days), "horizon_days": np.tile(np.arange(1, days + 1), series),
                         "actual": walks.ravel(), "forecast": 100.0, "lower": 99.0, "upper": 101.0})


def test_bounds_cover_their_share_of_unseen_days(spark):
    past, future = (pd.concat([forecasts(10 * k + seed) for seed in range(5)]) for k in (1, 2))
    found = calibrate_bounds(spark.createDataFrame(future), spark.createDataFrame(past), 0.8).toPandas()
    inside = found.actual.between(found.lower, found.upper)
    assert future.actual.between(99, 101).mean() < 0.5
    assert inside.mean() == pytest.approx(0.8, abs=0.03)
    assert inside.groupby(found.horizon_days).mean().between(0.74, 0.86).all()


def test_bounds_without_errors_to_learn_from_stay(spark):
    rows = spark.createDataFrame([(0, 5.0, 4.0, 7.0), (None, 5.0, 4.0, 7.0), (1, 5.0, 4.0, 6.0), (9, 5.0, 4.0, 6.0)],
                                 "horizon_days int, forecast double, lower double, upper double")
    past = spark.createDataFrame([(1, 8.0, 5.0, 4.0, 6.0), (2, 3.0, 5.0, 4.0, 6.0), (2, None, 5.0, 4.0, 6.0), (2, 3.0, 5.0, 5.0, 5.0)],
                                 "horizon_days int, actual double, forecast double, lower double, upper double")
    bounds = lambda found: sorted((r["horizon_days"] or -1, r["lower"], r["upper"]) for r in found.collect())
    assert bounds(calibrate_bounds(rows, past)) == [(-1, 4.0, 7.0), (-1, 4.0, 7.0), (1, 2.0, 8.0), (9, 3.0, 7.0)]
    assert bounds(calibrate_bounds(rows, past.limit(0))) == [(-1, 4.0, 7.0), (-1, 4.0, 7.0), (1, 4.0, 6.0), (9, 4.0, 6.0)]


def test_smoothed_medians_are_those_of_the_window(spark):
    rows = pd.concat([forecasts(seed, series=3) for seed in range(40)])
    found = smooth_horizons(horizon_metrics(spark.createDataFrame(rows), sketch=True), share=0.25).toPandas()
    assert len(found) == 3 * 8  # 100 errors fill the horizons of 2.5 days
    for row in found.itertuples():
        # 40 forecasts a day: a window of 100 reaches three days
        used = rows[(rows.code == row.code) & rows.horizon_days.between(row.horizon_days - 2, row.horizon_days)]
        errors = ((used.actual - used.forecast) / used.actual).abs()
        assert errors.quantile(0.48) <= row.mdape <= errors.quantile(0.52)


def test_seasonal_bounds_hold_in_later_folds(spark, data_root):
    folds = forecasting.stored_seasonal_backtest(spark, f"{data_root}/sf0.1").withColumn("day", F.unix_date("cutoff"))
    middle = folds.approxQuantile("day", [0.5], 0.0)[0]
    late = folds.where(F.col("day") > middle)
    found = calibrate_bounds(late, folds.where(F.col("day") <= middle)).toPandas()
    covered, before = (rows.actual.between(rows.lower, rows.upper).mean() for rows in (found, late.toPandas()))
    print("covered", covered, "before", before, len(found))
    assert covered == pytest.approx(0.8, abs=0.05)
