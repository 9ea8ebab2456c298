"""Statistical forecasts per ticker: ARIMA and the additive seasonal model,
with their backtests and error summaries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quantpanel.models import arima as arima_model
from quantpanel.models.seasonal import SeasonalModel
from quantpanel.operators import calendar as cal
from quantpanel.operators import features as feat
from quantpanel.operators.grouped import map_series, seed_of, spread_by_key
from quantpanel.operators.metrics import calibrate_bounds, compare_models, horizon_metrics, regression_metrics, smooth_horizons
from quantpanel.plans.panel import load_clean_bars
from quantpanel.plans.stored import stored
from quantpanel.session import run_dir
from quantpanel.sources.sinks import write_table

ARIMA_SCHEMA = ("code string, date date, split string, observed boolean, actual double, forecast double, "
                "lower double, upper double, ar array<double>, ma array<double>")


def _forecast_tests(order):
    def run(series: list[pd.DataFrame]) -> pd.DataFrame:
        tests = [one[one.split == "test"] for one in series]
        fits = arima_model.fit_forecast([one.close[one.split == "train"].to_numpy(float) for one in series], order, max(map(len, tests)))
        return pd.concat([pd.DataFrame({
            "code": test.code, "date": test.date, "split": "test", "observed": test.observed, "actual": test.close.astype(float),
            "forecast": fit["mean"][:len(test)], "lower": fit["lower"][:len(test)], "upper": fit["upper"][:len(test)],
            "ar": [fit["ar"]] * len(test), "ma": [fit["ma"]] * len(test)}) for test, fit in zip(tests, fits)])

    return run


def arima_forecast(clean: DataFrame, fractions=(0.8, 0.2), order=(1, 1, 1)) -> DataFrame:
    """Fit ARIMA(p, d, q) on the first 80% of each code's daily calendar; forecast every remaining day.

    ``order``: (p, d, q) with d up to 2.  Unobserved days stay in the calendar as
    gaps the filter predicts through.  The forecast runs from one origin, the last
    training day.
    """
    days = cal.daily_calendar(clean)
    rn, split = feat.split_expr(fractions)
    rows = days.withColumn("split", split).select("code", "date", "split", "observed", "close")
    return map_series(rows, _forecast_tests(order), ARIMA_SCHEMA)


def stored_arima_forecast(spark, base_dir):
    return stored(spark, base_dir, "arima_forecast", lambda: arima_forecast(load_clean_bars(spark, base_dir)))


def run_arima_forecast(spark, base_dir):
    return stored_arima_forecast(spark, base_dir)


def run_arima_evaluation(spark, base_dir):
    """Error metrics of the ARIMA forecast on observed test days only."""
    fc = stored_arima_forecast(spark, base_dir).where(F.col("observed"))
    return regression_metrics(fc, "actual", "forecast")


ORDER_SCHEMA = ("code string, p int, q int, log_likelihood double, aic double, chosen boolean, n_test bigint, rmse double, "
                "forecasts array<struct<date: date, actual: double, forecast: double>>")


#: Series whose orders are compared in one pass over the days; each pass costs about the same for one as for a hundred.
ORDER_SERIES = 128


def _compare_orders(series: list[pd.DataFrame]) -> pd.DataFrame:
    trains = [one.close[one.split == "train"].to_numpy(float) for one in series]
    usable = [k for k, train in enumerate(trains) if np.isfinite(train).sum() >= 30 and np.nanmin(train) < np.nanmax(train)]
    tests = [series[k][series[k].split == "test"] for k in usable]
    fits = arima_model.fit_orders([trains[k] for k in usable], steps=max(map(len, tests), default=0))
    out = []
    for k, test in enumerate(tests):
        aic = {(p, q): 2 * (p + q + 1) - 2 * found[k]["loglik"] for (p, q), found in fits.items()}
        chosen = min(aic, key=lambda order: (aic[order], sum(order), order[0]))
        actual = test.close.to_numpy(float)
        seen = np.isfinite(actual)
        for (p, q), found in fits.items():
            forecast = found[k]["mean"][:len(test)]
            rmse = float(np.sqrt(np.mean((actual - forecast)[seen] ** 2))) if seen.any() else None
            days = [{"date": day, "actual": float(a) if ok else None, "forecast": float(f)}
                    for day, a, f, ok in zip(test.date, actual, forecast, seen)] if (p, q) == chosen else None
            out.append((series[usable[k]].code.iloc[0], p, q, found[k]["loglik"], aic[p, q], (p, q) == chosen, int(seen.sum()), rmse, days))
    return pd.DataFrame(out, columns=["code", "p", "q", "log_likelihood", "aic", "chosen", "n_test", "rmse", "forecasts"])


def compare_arima_orders(clean: DataFrame, fractions=(0.8, 0.2)) -> DataFrame:
    """ARIMA(p, 1, q) with p and q up to 2 for each code: fit on the first 80% of its days, errors on the rest.

    ``chosen`` marks the order of the lowest AIC, ties to fewer coefficients; its
    row holds the forecasts of all test days.  Codes with fewer than 30 closes to
    fit, or with equal ones only, are absent.
    """
    _, split = feat.split_expr(fractions)
    rows = cal.daily_calendar(clean).withColumn("split", split).select("code", "date", "split", "close")
    return map_series(rows, _compare_orders, ORDER_SCHEMA, at_once=ORDER_SERIES)


def run_select_arima_order(spark, base_dir):
    """The ARIMA order that suits each ticker, and how well every order forecasts; stores the chosen order's forecasts."""
    out = run_dir(spark, "arima-orders")
    write_table(compare_arima_orders(load_clean_bars(spark, base_dir)), f"{out}/fits")
    fits = spark.read.parquet(f"{out}/fits")
    write_table(fits.where("chosen").select("code", "p", "q", F.inline("forecasts")), f"{out}/forecasts")
    return fits.drop("forecasts")


SEASONAL_SCHEMA = ("code string, date date, observed boolean, actual double, forecast double, lower double, "
                   "upper double, trend double")


def _day_numbers(dates) -> np.ndarray:
    return np.asarray(dates, "datetime64[D]").astype(float)


def _seasonal_one(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    hist = pdf[pdf.observed & pdf.close.notna()]
    if hist.empty:
        return pd.DataFrame(columns=[c.split()[0] for c in SEASONAL_SCHEMA.split(", ")])
    code = str(pdf.code.iloc[0])
    model = SeasonalModel(seed=seed_of(code)).fit(_day_numbers(hist.date), hist.close.to_numpy(float))
    yhat, lo, hi, trend = model.predict(_day_numbers(pdf.date))
    return pd.DataFrame({"code": code, "date": pdf.date.to_numpy(), "observed": pdf.observed.to_numpy(),
                         "actual": pdf.close.to_numpy(float), "forecast": yhat, "lower": lo, "upper": hi,
                         "trend": trend})


def seasonal_forecast(clean: DataFrame, periods: int = 31) -> DataFrame:
    """Fit on every observed close and predict each observed date and the next ``periods`` days."""
    frame = cal.future_frame(clean, periods)
    closes = clean.where(F.col("close").isNotNull()).select("code", "date", "close")
    rows = frame.join(closes, ["code", "date"], "left")
    return spread_by_key(rows).groupBy("code").applyInPandas(_seasonal_one, SEASONAL_SCHEMA)


def run_seasonal_forecast(spark, base_dir):
    """Seasonal forecasts, whose bounds for coming days hold 80 % of prices by the errors of the backtest."""
    found = seasonal_forecast(load_clean_bars(spark, base_dir))
    last = F.max(F.when(F.col("observed"), F.col("date"))).over(Window.partitionBy("code"))
    ahead = found.withColumn("horizon_days", F.date_diff("date", last))
    return calibrate_bounds(ahead, stored_seasonal_backtest(spark, base_dir)).drop("horizon_days")


BACKTEST_SCHEMA = ("code string, cutoff date, date date, horizon_days int, actual double, forecast double, "
                   "lower double, upper double")


def series_with_cutoffs(clean: DataFrame, initial: int, period: int, horizon: int) -> DataFrame:
    """Closes of every code that has backtest folds; the row of its first date holds the code's ``cutoffs``."""
    series = clean.where(F.col("close").isNotNull()).select("code", "date", "close")
    folds = cal.backtest_folds(clean, initial, period, horizon).groupBy("code").agg(F.collect_set("cutoff").alias("cutoffs"))
    begins = series.groupBy("code").agg(F.min("date").alias("begin"))
    return (series.join(folds.join(begins, "code"), "code")
            .select("code", "date", "close", F.when(F.col("date") == F.col("begin"), F.col("cutoffs")).alias("cutoffs")))


def _backtest_one(horizon: int):
    cols = [c.split()[0] for c in BACKTEST_SCHEMA.split(", ")]

    def run(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        code = str(series.code.iloc[0])
        days, closes, dates = _day_numbers(series.date), series.close.to_numpy(float), series.date.to_numpy()
        cutoffs = sorted(series.cutoffs.iloc[0])
        parts = []
        for cutoff, last in zip(cutoffs, _day_numbers(cutoffs)):
            train, end = np.searchsorted(days, [last, last + horizon], side="right")
            if not train or train == end:
                continue
            model = SeasonalModel(seed=seed_of(code, int(last))).fit(days[:train], closes[:train])
            ahead = days[train:end]
            parts.append((np.full(len(ahead), cutoff, object), dates[train:end], (ahead - last).astype("int32"), closes[train:end],
                          *model.predict(ahead)[:3]))
        if not parts:
            return pd.DataFrame(columns=cols)
        return pd.DataFrame(dict(zip(cols[1:], map(np.concatenate, zip(*parts))))).assign(code=code)[cols]

    return run


def seasonal_backtest(clean: DataFrame, initial: int = 300, period: int = 60, horizon: int = 30) -> DataFrame:
    """Refit the seasonal model at every rolling-origin cutoff and score its test days.

    A code's cutoffs travel with its series, so the series is not copied once
    per fold and codes spread over tasks.
    """
    return (spread_by_key(series_with_cutoffs(clean, initial, period, horizon)).groupBy("code")
            .applyInPandas(_backtest_one(horizon), BACKTEST_SCHEMA))


#: Series of one call, and backtest fits of one pass over their closes: a pass costs little more for a thousand fits than for one.
BACKTEST_SERIES, BACKTEST_FITS = 128, 3000


def _arima_backtest(horizon: int, order):
    names = [c.split()[0] for c in BACKTEST_SCHEMA.split(", ")]

    def run(series: list[pd.DataFrame]) -> pd.DataFrame:
        spans, tests = [], []
        for one in series:
            days, closes, dates = _day_numbers(one.date).astype(np.int64), one.close.to_numpy(float), one.date.to_numpy()
            calendar = np.full(days[-1] - days[0] + 1, np.nan)  # unobserved days are gaps
            calendar[days - days[0]] = closes
            cutoffs = sorted(one.cutoffs.iloc[0])
            for cutoff, last in zip(cutoffs, _day_numbers(cutoffs).astype(np.int64)):
                test = slice(*np.searchsorted(days, [last, last + horizon], side="right"))
                if last >= days[0] and test.start < test.stop:
                    spans.append(calendar[:last - days[0] + 1])
                    tests.append((one.code.iloc[0], cutoff, dates[test], days[test] - last, closes[test]))
        if not tests:
            return pd.DataFrame(columns=names)
        parts = []
        for group in np.array_split(np.arange(len(spans)), -(-len(spans) // BACKTEST_FITS)):
            for k, fit in zip(group, arima_model.fit_forecast([spans[k] for k in group], order, horizon)):
                ahead = tests[k][3] - 1
                parts.append((fit["mean"][ahead], fit["lower"][ahead], fit["upper"][ahead]))
        codes, cutoffs, dates, ahead, actual = zip(*tests)
        sizes = [len(part) for part in ahead]
        columns = [np.repeat(np.array(codes, object), sizes), np.repeat(np.array(cutoffs, object), sizes), np.concatenate(dates),
                   np.concatenate(ahead).astype("int32"), np.concatenate(actual), *map(np.concatenate, zip(*parts))]
        return pd.DataFrame(dict(zip(names, columns)))

    return run


def arima_backtest(clean: DataFrame, initial: int = 300, period: int = 60, horizon: int = 30, order=(1, 1, 1)) -> DataFrame:
    """Refit ARIMA(p, d, q) on the daily calendar up to every rolling-origin cutoff.

    Same folds as the seasonal backtest; bounds are the 95% interval.
    """
    return map_series(series_with_cutoffs(clean, initial, period, horizon), _arima_backtest(horizon, order), BACKTEST_SCHEMA,
                      at_once=BACKTEST_SERIES)


def run_arima_backtest(spark, base_dir):
    return stored(spark, base_dir, "arima_backtest", lambda: arima_backtest(load_clean_bars(spark, base_dir)))


def run_arima_horizon_metrics(spark, base_dir):
    """ARIMA backtest errors per code and days ahead, comparable with horizon_metrics."""
    return horizon_metrics(run_arima_backtest(spark, base_dir))


def stored_seasonal_backtest(spark, base_dir):
    return stored(spark, base_dir, "seasonal_backtest", lambda: seasonal_backtest(load_clean_bars(spark, base_dir)))


def run_seasonal_backtest(spark, base_dir):
    return stored_seasonal_backtest(spark, base_dir)


def run_horizon_metrics(spark, base_dir):
    """Seasonal backtest errors per code and days ahead."""
    return horizon_metrics(stored_seasonal_backtest(spark, base_dir))


def run_smoothed_horizon_metrics(spark, base_dir):
    """Seasonal backtest errors by days ahead, each averaged over a tenth of the code's forecasts to even out noise."""
    return smooth_horizons(horizon_metrics(stored_seasonal_backtest(spark, base_dir), sketch=True))


def run_compare_backtest_models(spark, base_dir):
    """Last-value, ARIMA and seasonal forecasts of the same backtest days side by side."""
    rows = cal.naive_backtest(load_clean_bars(spark, base_dir))
    models = {"naive": rows, "arima": run_arima_backtest(spark, base_dir), "seasonal": stored_seasonal_backtest(spark, base_dir)}
    parts = [found.select("code", F.lit(model).alias("model"), "horizon_days", "actual", "forecast") for model, found in models.items()]
    compared = compare_models(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    return compared.select("code", "model", "horizon_days", "mse", "rmse", "mae", "mape", "model_rank")
