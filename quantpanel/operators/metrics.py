"""Grouped error and classification metrics.

All metrics are single-pass aggregates (sums and counts), so they combine on
the map side before the shuffle and never gather a group's rows together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def regression_metrics(df: DataFrame, y: str = "actual", p: str = "predicted", by=("code",)) -> DataFrame:
    """n_test, mse, rmse, mae, mape (x100, zero actuals skipped and counted), r2.

    r2 = 1 - mse / population variance of y; NULL when that variance is 0.
    Only rows with both an actual and a prediction count.
    """
    pairs = df.where(F.col(y).isNotNull() & F.col(p).isNotNull())
    err = F.col(y) - F.col(p)
    rel = F.when(F.col(y) != 0, F.abs(err / F.col(y)))
    agg = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.avg(rel) * F.lit(100.0)).alias("mape"),
        F.count_if(F.col(y) == 0).alias("mape_skipped"),
        F.var_pop(y).alias("_var"),
    )
    r2 = F.when(F.col("_var") != 0, F.lit(1.0) - F.col("mse") / F.col("_var"))
    return agg.select(*by, "n_test", "mse", F.sqrt("mse").alias("rmse"), "mae", "mape", "mape_skipped",
                      r2.alias("r2"))


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def confusion_counts(df: DataFrame, label: str = "label", pred: str = "pred", by=("code",)) -> DataFrame:
    """tn, fp, fn, tp per group; empty cells are 0."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def threshold_sweep(df: DataFrame, label: str = "label", score: str = "score",
                    thresholds=(0.4, 0.5, 0.6), by=("code",)) -> DataFrame:
    """Confusion counts at each threshold (predicted 1 when score > threshold)."""
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    exploded = df.withColumn("threshold", F.explode(ts)) \
        .withColumn("_pred", (F.col(score) > F.col("threshold")).cast("int"))
    return confusion_counts(exploded, label, "_pred", (*by, "threshold"))


def direction_metrics(df: DataFrame, label: str = "label", score: str = "score", threshold: float = 0.5,
                      by=("code",), eps: float = 1e-7) -> DataFrame:
    """Supports, confusion counts, accuracy, precision/recall/F1 of class 1, macro F1, log loss."""
    y = F.col(label)
    s = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1.0 - eps))
    pred = (F.col(score) > F.lit(threshold)).cast("int")
    ll = -(y * F.log(s) + (F.lit(1) - y) * F.log(F.lit(1.0) - s))
    base = df.where(y.isNotNull() & F.col(score).isNotNull()).withColumn("_pred", pred).withColumn("_ll", ll)
    agg = base.groupBy(*by).agg(
        F.count_if(y == 0).alias("support0"), F.count_if(y == 1).alias("support1"),
        F.count_if((y == 0) & (F.col("_pred") == 0)).alias("tn"),
        F.count_if((y == 0) & (F.col("_pred") == 1)).alias("fp"),
        F.count_if((y == 1) & (F.col("_pred") == 0)).alias("fn"),
        F.count_if((y == 1) & (F.col("_pred") == 1)).alias("tp"),
        F.avg("_ll").alias("log_loss"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    prec1, rec1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    prec0, rec0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f1_1 = _safe_div(2 * prec1 * rec1, prec1 + rec1)
    f1_0 = _safe_div(2 * prec0 * rec0, prec0 + rec0)
    total = tp + fp + fn + tn
    return agg.select(*by, "support0", "support1", "tn", "fp", "fn", "tp",
                      _safe_div(tp + tn, total).alias("accuracy"), prec1.alias("precision1"),
                      rec1.alias("recall1"), f1_1.alias("f1_1"), ((f1_0 + f1_1) / 2).alias("macro_f1"), "log_loss")


def classification_report(df: DataFrame, label: str = "label", score: str = "score", threshold: float = 0.5,
                          by=("code",)) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows."""
    m = direction_metrics(df, label, score, threshold, by)
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    s0, s1 = F.col("support0"), F.col("support1")
    total = s0 + s1
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f1 = _safe_div(2 * p1 * r1, p1 + r1)
    f0 = _safe_div(2 * p0 * r0, p0 + r0)
    acc = _safe_div(tp + tn, total.cast("double"))
    w0, w1 = _safe_div(s0.cast("double"), total.cast("double")), _safe_div(s1.cast("double"), total.cast("double"))
    null = F.lit(None).cast("double")

    def row(name, prec, rec, f, sup):
        return F.struct(F.lit(name).alias("row_label"), prec.alias("precision"), rec.alias("recall"),
                        f.alias("f1"), sup.cast("bigint").alias("support"))

    rows = F.array(row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1), row("accuracy", null, null, acc, total),
                   row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
                   row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, total))
    return m.select(*by, F.inline(rows))


def horizon_metrics(cv: DataFrame, y: str = "actual", p: str = "forecast", lower: str = "lower",
                    upper: str = "upper", by=("code", "horizon_days"), sketch: bool = False) -> DataFrame:
    """MSE, RMSE, MAE, MAPE (fraction), median APE, sMAPE and bound coverage per horizon.

    With ``sketch``, ``ape_sketch`` holds a quantile sketch of the absolute
    percentage errors, from which :func:`smooth_horizons` takes medians.
    """
    err = F.col(y) - F.col(p)
    ape = F.when(F.col(y) != 0, F.abs(err / F.col(y)))
    smape = F.when((F.abs(F.col(y)) + F.abs(F.col(p))) != 0,
                   F.lit(2.0) * F.abs(err) / (F.abs(F.col(y)) + F.abs(F.col(p))))
    covered = ((F.col(y) >= F.col(lower)) & (F.col(y) <= F.col(upper))).cast("double")
    agg = cv.where(F.col(y).isNotNull() & F.col(p).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.avg(ape).alias("mape"), F.median(ape).alias("mdape"), F.avg(smape).alias("smape"),
        F.avg(covered).alias("coverage"), *([F.kll_sketch_agg_double(ape, F.lit(800)).alias("ape_sketch")] if sketch else []))
    return agg.select(*by, "n", "mse", F.sqrt("mse").alias("rmse"), "mae", "mape", "mdape", "smape", "coverage",
                      *(["ape_sketch"] if sketch else []))


def smooth_horizons(metrics: DataFrame, share: float = 0.1, by=("code",), horizon: str = "horizon_days",
                    means=("mse", "mae", "mape", "smape", "coverage")) -> DataFrame:
    """Means of :func:`horizon_metrics`, each over the newest ``share`` of a series' forecasts up to that horizon.

    The earliest horizon that a window reaches counts by the part that is needed
    to fill it.  Horizons with too few forecasts up to them are absent.  n is the
    window's size.  If the metrics hold ``ape_sketch``, mdape is the median over
    every error of the horizons that a window reaches, within 0.5 % in rank.
    """
    series = Window.partitionBy(*by)
    so_far = series.orderBy(horizon).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.greatest(F.lit(1), F.floor(F.sum("n").over(series) * share)).cast("bigint")
    # A series has as many steps as its forecasts have horizons, whatever the number of forecasts.
    sketches = ["ape_sketch"] if "ape_sketch" in metrics.columns else []
    steps = (metrics.withColumn("_size", size).withColumn("_end", F.sum("n").over(so_far))
             .withColumn("_steps", F.collect_list(F.struct("n", "_end", *means, *sketches)).over(so_far))
             .where(F.col("_end") >= F.col("_size")))
    start = F.col("_end") - F.col("_size")
    used = F.filter("_steps", lambda step: step["_end"] > start)

    def smoothed(name):
        return F.aggregate(used, F.lit(0.0), lambda total, step: total + step[name] * F.least(step["n"], step["_end"] - start)) / F.col("_size")

    merged = F.reduce(F.slice(used, 2, F.size(used)), F.get(used, 0)["ape_sketch"],
                      lambda all_, step: F.kll_sketch_merge_double(all_, step["ape_sketch"])) if sketches else None
    median = [F.when(F.kll_sketch_get_n_double(merged) > 0, F.kll_sketch_get_quantile_double(merged, F.lit(0.5))).alias("mdape")] if sketches else []
    return (steps.select(*by, horizon, F.col("_size").alias("n"), *[smoothed(m).alias(m) for m in means], *median)
            .select(*by, horizon, "n", "mse", F.sqrt("mse").alias("rmse"), *[m for m in means if m != "mse"], *(["mdape"] if sketches else [])))


def calibrate_bounds(forecasts: DataFrame, backtest: DataFrame, share: float = 0.8, horizon: str = "horizon_days") -> DataFrame:
    """Bounds that hold ``share`` of the actual values, from a backtest's errors by days ahead.

    Split conformal prediction: an error counts in units of the model's own half
    width at that day, and the share's quantile over all series' errors at the same
    days ahead widens or narrows the bounds (Lei et al., 2018).  ``forecasts`` and
    ``backtest`` hold forecast, lower, upper and ``horizon``, the latter actual too.
    Days beyond the backtest's last take the factor of that last day; rows whose
    ``horizon`` is null or below 1 (fitted history), and all rows if the backtest is
    empty, keep the model's bounds.
    """
    half = (F.col("upper") - F.col("lower")) / 2
    errors = backtest.select(F.col(horizon).alias("_day"), F.try_divide(F.abs(F.col("actual") - F.col("forecast")), half).alias("_error"))
    errors = errors.where((F.col("_day") > 0) & F.col("_error").isNotNull() & ~F.isnan("_error"))
    # Of n errors, the one of rank (n + 1) * share counts, so that small backtests give wider bounds.
    ranks = F.array(*[F.lit(k / 200) for k in range(201)])
    rank = F.least(F.lit(200), F.ceil(F.lit(200 * share) * (F.col("_n") + 1) / F.col("_n"))).cast("int")
    factors = errors.groupBy("_day").agg(F.count("*").alias("_n"), F.kll_sketch_agg_double("_error", F.lit(800)).alias("_all")).select(
        "_day", F.get(F.kll_sketch_get_quantile_double("_all", ranks), rank).alias("_factor"))
    # One row of one entry per day ahead.
    table = factors.agg(F.map_from_entries(F.collect_list(F.struct("_day", "_factor"))).alias("_factors"), F.max("_day").alias("_last"))
    factor = F.when(F.col(horizon) > 0, F.col("_factors")[F.least(horizon, "_last")])
    wide = half * F.coalesce(factor, F.lit(1.0))
    middle = F.when(factor.isNull(), (F.col("upper") + F.col("lower")) / 2).otherwise(F.col("forecast"))
    return (forecasts.join(F.broadcast(table)).withColumns({"lower": middle - wide, "upper": middle + wide})
            .select(*forecasts.columns))


def compare_models(forecasts: DataFrame, share: float = 0.1) -> DataFrame:
    """Smoothed errors of several models' forecasts by code and days ahead, and each model's rank by MAPE.

    ``forecasts``: code, model, horizon_days, actual and forecast.  Errors are
    smoothed as in :func:`smooth_horizons`.  mape is a fraction, and null for a
    code with an actual value of 0; rank 1 is the lowest, ties alike, and a null
    mape has none.
    """
    key = ["code", "model", "horizon_days"]
    error = F.col("actual") - F.col("forecast")
    errors = forecasts.groupBy(*key).agg(
        F.count("*").alias("n"), F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"),
        F.avg(F.abs(F.try_divide(error, F.col("actual")))).alias("mape"), F.bool_or(F.col("actual") == 0).alias("zero"))
    known = ~F.bool_or("zero").over(Window.partitionBy("code"))
    errors = errors.withColumn("mape", F.when(known, F.col("mape")))
    smooth = smooth_horizons(errors, share, ("code", "model"), means=("mse", "mae", "mape"))
    # One row per model: a handful.
    rank = F.rank().over(Window.partitionBy("code", "horizon_days").orderBy(F.asc_nulls_last("mape")))
    return smooth.select(*key, "mse", "mae", "mape", "rmse", F.when(F.col("mape").isNotNull(), rank).cast("int").alias("model_rank"))


def log_loss_accuracy(df: DataFrame, label: str = "label", score: str = "score", by=("code",),
                      eps: float = 1e-7) -> DataFrame:
    """Binary cross-entropy with clipped scores, and accuracy at 0.5."""
    y = F.col(label)
    s = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1.0 - eps))
    return df.groupBy(*by).agg(
        (-F.avg(y * F.log(s) + (F.lit(1) - y) * F.log(F.lit(1.0) - s))).alias("log_loss"),
        F.avg(((F.col(score) > 0.5).cast("int") == y).cast("double")).alias("accuracy"))
