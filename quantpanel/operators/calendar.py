"""Calendar expansion, forecast horizons and rolling-origin backtest folds.

Per-code calendars are generated with ``sequence`` from each code's first and
last date, so their size follows the length of each history.  Folds are
derived arithmetically from each bar's distance to the code's last date:
a bar is assigned to the folds whose test window holds it, and train counts
come from a running count, so no bar is paired with every fold.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.operators.prices import OHLCV


def date_range(spark, start: str, end: str, name: str = "date") -> DataFrame:
    """Every calendar day from start to end (ISO dates), both included; empty if start > end.

    Days are generated from ``spark.range`` so they are spread over tasks.
    """
    n_days = (_dt.date.fromisoformat(end) - _dt.date.fromisoformat(start)).days
    first = F.to_date(F.lit(start))
    return spark.range(max(n_days + 1, 0)).select(F.date_add(first, F.col("id").cast("int")).alias(name))


def daily_calendar(clean: DataFrame) -> DataFrame:
    """Every calendar day from each code's first to last bar; missing days stay empty."""
    days = (clean.groupBy("code").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
            .select("code", F.explode(F.sequence("lo", "hi")).alias("date")))
    bars = clean.select("code", "date", *OHLCV).withColumn("observed", F.lit(True))
    return (days.join(bars, ["code", "date"], "left")
            .select("code", "date", F.coalesce("observed", F.lit(False)).alias("observed"), *OHLCV))


def future_frame(clean: DataFrame, periods: int = 31) -> DataFrame:
    """Observed dates of each series plus the next ``periods`` calendar days."""
    series = clean.where(F.col("close").isNotNull())
    observed = series.select("code", "date", F.lit(True).alias("observed"))
    ahead = (series.groupBy("code").agg(F.max("date").alias("last"))
             .select("code", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", periods))).alias("date"),
                     F.lit(False).alias("observed")))
    return observed.unionByName(ahead)


def _with_bounds(series: DataFrame) -> DataFrame:
    span = Window.partitionBy("code")
    return (series.withColumn("_first", F.min("date").over(span))
            .withColumn("_last", F.max("date").over(span)))


def _fold_count(initial: int, period: int, horizon: int):
    # folds k = 0..K with cutoff_k = last - horizon - k * period >= first + initial
    room = F.datediff("_last", "_first") - F.lit(horizon + initial)
    return F.when(room >= 0, F.floor(room / F.lit(period)) + 1).otherwise(F.lit(0))


def fold_test_rows(series: DataFrame, initial: int = 300, period: int = 60, horizon: int = 30) -> DataFrame:
    """Each bar once per fold whose test window (cutoff, cutoff + horizon] holds it.

    With ``horizon <= period`` a bar belongs to at most one fold.  Adds
    ``cutoff`` and ``horizon_days``.
    """
    df = _with_bounds(series).withColumn("_nfolds", _fold_count(initial, period, horizon))
    back = F.datediff("_last", "date")  # days from this bar to the code's last bar
    k_hi = F.floor(back / F.lit(period))
    k_lo = F.floor((back - F.lit(horizon)) / F.lit(period)) + 1
    lo = F.greatest(k_lo, F.lit(0))
    hi = F.least(k_hi, F.col("_nfolds") - 1)
    ks = F.when(lo <= hi, F.sequence(lo.cast("int"), hi.cast("int")))
    out = df.withColumn("_k", F.explode(ks))
    cutoff = F.date_sub("_last", (F.lit(horizon) + F.col("_k") * F.lit(period)).cast("int"))
    return (out.withColumn("cutoff", cutoff)
            .withColumn("horizon_days", F.datediff("date", "cutoff"))
            .drop("_k", "_first", "_last", "_nfolds"))


def fold_cutoffs(series: DataFrame, initial: int = 300, period: int = 60, horizon: int = 30) -> DataFrame:
    """(code, cutoff) of every fold, with the train row count and the last train close.

    Cutoff markers are merged into the bar sequence of their code; a running
    count and a running last close over (date, marker) give both values in one
    ordered pass.
    """
    bounds = (series.groupBy("code").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
              .withColumn("_nfolds", _fold_count(initial, period, horizon)))
    markers = (bounds.where(F.col("_nfolds") > 0)
               .select("code", F.explode(F.sequence(F.lit(0), (F.col("_nfolds") - 1).cast("int"))).alias("_k"),
                       "_last")
               .select("code", F.date_sub("_last", (F.lit(horizon) + F.col("_k") * F.lit(period)).cast("int"))
                       .alias("date"), F.lit(1).alias("_marker"), F.lit(None).cast("double").alias("close")))
    bars = series.select("code", "date", F.lit(0).alias("_marker"), "close")
    w = (Window.partitionBy("code").orderBy("date", "_marker")
         .rowsBetween(Window.unboundedPreceding, 0))
    seq = markers.unionByName(bars)
    return (seq.withColumn("train_rows", F.sum(1 - F.col("_marker")).over(w).cast("bigint"))
            .withColumn("last_close", F.last(F.when(F.col("_marker") == 0, F.col("close")), ignorenulls=True).over(w))
            .where(F.col("_marker") == 1)
            .select("code", F.col("date").alias("cutoff"), "train_rows", "last_close"))


def backtest_folds(clean: DataFrame, initial: int = 300, period: int = 60, horizon: int = 30) -> DataFrame:
    """Rolling-origin folds per code that have at least one test row."""
    series = clean.where(F.col("close").isNotNull()).select("code", "date", "close")
    tests = (fold_test_rows(series, initial, period, horizon)
             .groupBy("code", "cutoff").agg(F.count(F.lit(1)).alias("test_rows")))
    cuts = fold_cutoffs(series, initial, period, horizon)
    return (cuts.join(tests, ["code", "cutoff"], "inner")
            .select("code", "cutoff", F.date_add("cutoff", horizon).alias("test_end"), "train_rows", "test_rows"))


def naive_backtest(clean: DataFrame, initial: int = 300, period: int = 60, horizon: int = 30) -> DataFrame:
    """Last-value forecast for every test day of every fold."""
    series = clean.where(F.col("close").isNotNull()).select("code", "date", "close")
    tests = fold_test_rows(series, initial, period, horizon)
    cuts = fold_cutoffs(series, initial, period, horizon).select("code", "cutoff", "last_close")
    out = tests.join(cuts, ["code", "cutoff"], "inner")
    err = F.abs(F.col("close") - F.col("last_close"))
    return out.select("code", "cutoff", "date", F.col("horizon_days").cast("int").alias("horizon_days"),
                      F.col("close").alias("actual"), F.col("last_close").alias("forecast"),
                      err.alias("abs_error"),
                      F.when(F.col("close") != 0, err / F.abs(F.col("close"))).alias("ape"))
