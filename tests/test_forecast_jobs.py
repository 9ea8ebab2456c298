"""Forecast jobs on made-up price series: short ones, changed tables, and spread over tasks."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quantpanel.plans import forecasting, trees
from quantpanel.schemas import PRICES


def bars(lengths):
    """Daily bars of one code per length; prices rise by one a day."""
    start = dt.date(2022, 1, 3)
    return [{"code": f"{k:06d}", "name": "made up", "date": start + dt.timedelta(days=i), "open": 100.0 + i, "high": 101.0 + i,
             "low": 99.0 + i, "close": 100.0 + i, "volume": 10.0, "marketcap": 1e9, "loaded_at": dt.datetime(2023, 1, 1)}
            for k, n in enumerate(lengths) for i in range(n)]


def clean_bars(spark, lengths):
    return spark.createDataFrame(bars(lengths), PRICES)


def test_short_series_are_forecast(spark):
    clean = clean_bars(spark, [2, 3, 40])
    assert {r["code"] for r in forecasting.arima_forecast(clean).collect()} == {"000000", "000001", "000002"}
    seasonal = forecasting.seasonal_forecast(clean_bars(spark, [1, 2, 40]), periods=5)
    assert {r["code"]: r["n"] for r in seasonal.groupBy("code").agg(F.count("forecast").alias("n")).collect()} == {
        "000000": 6, "000001": 7, "000002": 45}


def test_new_prices_are_forecast_in_the_same_session(spark, scratch):
    path = os.path.join(scratch, "prices.parquet")
    clean_bars(spark, [50]).write.parquet(path)
    before = forecasting.run_arima_forecast(spark, scratch).count()
    clean_bars(spark, [100]).write.mode("overwrite").parquet(path)
    assert (before, forecasting.run_arima_forecast(spark, scratch).count()) == (10, 20)


def test_backtest_spreads_codes_over_tasks(spark):
    found = forecasting.seasonal_backtest(clean_bars(spark, [130] * 8), initial=60, period=30, horizon=10)
    assert found.select("code").distinct().count() == 8
    assert found.groupBy(F.spark_partition_id()).count().count() > 1


def test_boosted_model_predicts_a_code_without_training_rows(spark):
    rows = trees.tree_rows(clean_bars(spark, [65, 200]))
    predicted = trees.predict_boosted(trees.fit_boosted(rows, max_iter=2), rows).collect()
    short = [r["predicted"] for r in predicted if r["code"] == "000000"]
    assert short and short == pytest.approx(short, nan_ok=False)


def test_series_are_mapped_whole(spark):
    from quantpanel.operators.grouped import map_series

    def summarise(series):
        return pd.DataFrame([(one.code.iloc[0], len(one), bool(one.date.is_monotonic_increasing), len(series)) for one in series],
                            columns=["code", "n", "ordered", "together"])

    rows = spark.range(25_000).selectExpr("cast(id % 7 as string) code", "25000 - id date")
    found = map_series(rows, summarise, "code string, n long, ordered boolean, together long", at_once=2).collect()
    assert {r["code"]: r["n"] for r in found} == {str(k): 25_000 // 7 + (k < 25_000 % 7) for k in range(7)}
    assert len(found) == 7 and all(r["ordered"] and r["together"] <= 2 for r in found)


def test_cutoffs_travel_once_per_series(spark):
    start = dt.date(2020, 1, 1)
    rows = [(code, start + dt.timedelta(days=k), *[float(k)] * 5) for code in "ab" for k in range(460)]
    bars = spark.createDataFrame(rows, "code string, date date, open double, high double, low double, close double, volume double")
    found = forecasting.series_with_cutoffs(bars, 300, 60, 30)
    assert found.count() == 920
    assert [(r["code"], r["date"], len(r["cutoffs"])) for r in found.where("cutoffs is not null").orderBy("code").collect()] == [
        ("a", start, 3), ("b", start, 3)]


def test_many_backtests_are_fitted_together(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(forecasting, "map_series", lambda rows, fun, schema, at_once=64: sizes.append(at_once) or rows)
    row = ("a", dt.date(2024, 1, 1), *[1.0] * 5)
    forecasting.arima_backtest(spark.createDataFrame([row], "code string, date date, open double, high double, low double, close double, volume double"))
    assert sizes[0] >= 100
