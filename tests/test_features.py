import datetime as dt

import pytest
from pyspark.sql import functions as F

from quantpanel.operators import calendar as cal
from quantpanel.operators import features as feat
from quantpanel.operators import sequences as seq
from quantpanel.operators.metrics import regression_metrics, smooth_horizons
from quantpanel.operators.scaling import inverse_min_max, min_max_scale

D0 = dt.date(2023, 1, 2)


def bars(spark, closes, code="000001", start=D0, step=1):
    rows = [(code, start + dt.timedelta(days=i * step), float(c) if c is not None else None)
            for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "code string, date date, close double")
    return df.select("code", "date", *[F.col("close").alias(c) for c in ("open", "high", "low")], "close",
                     F.lit(1.0).alias("volume"), F.lit(1.0).alias("marketcap"))


def col(df, name, order="date"):
    return [r[name] for r in df.orderBy("code", order).collect()]


def test_moving_average_warmup(spark):
    out = feat.moving_averages(bars(spark, range(1, 7)), sizes=(5,))
    assert col(out, "ma5") == [None] * 4 + [3.0, 4.0]


def test_moving_average_null_close_blocks_window(spark):
    out = feat.moving_averages(bars(spark, [1, 2, None, 4, 5, 6, 7, 8]), sizes=(3,))
    assert col(out, "ma3") == [None, None, None, None, None, 5.0, 6.0, 7.0]


def test_direction_labels(spark):
    out = feat.direction_labels(bars(spark, range(1, 8)), 5)
    assert col(out, "label") == [1, 1] + [None] * 5
    zero = feat.direction_labels(bars(spark, range(1, 8)), 5, tail="zero")
    assert col(zero, "label") == [1, 1] + [0] * 5


def test_step_labels_ties_are_zero(spark):
    out = feat.step_labels(bars(spark, [1, 2, 2, 1, None, 3]))
    assert col(out, "up") == [None, 1, 0, 0, None, None]


def test_forward_target_drops_tail_and_null_targets(spark):
    out = feat.forward_target(bars(spark, [1, 2, 3, None, 5, 6, 7, 8]), 2)
    assert col(out, "target") == [3.0, 5.0, 6.0, 7.0, 8.0]


@pytest.mark.parametrize("n,fractions,sizes", [(11, (0.6, 0.2, 0.2), {"train": 6, "validation": 2, "test": 3}),
                                               (1102, (0.8, 0.2), {"train": 881, "test": 221})])
def test_split_sizes(spark, n, fractions, sizes):
    out = feat.chronological_split(bars(spark, range(n)), fractions)
    got = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert got == sizes


def test_split_is_positional_per_code(spark):
    df = bars(spark, range(10), "A").unionByName(bars(spark, range(5), "B"))
    out = feat.chronological_split(df).where(F.col("split") == "test")
    assert sorted((r["code"], r["rn"]) for r in out.collect()) == [("A", 9), ("A", 10), ("B", 5)]


def test_daily_calendar_fills_weekend_with_nulls(spark):
    fri = dt.date(2023, 6, 2)
    df = bars(spark, [1, 2], start=fri, step=3)
    out = cal.daily_calendar(df).orderBy("date").collect()
    assert [r["observed"] for r in out] == [True, False, False, True]
    assert [r["close"] for r in out] == [1.0, None, None, 2.0]


def test_future_frame(spark):
    out = cal.future_frame(bars(spark, [1, 2, 3]), periods=31)
    assert out.count() == 34
    assert out.where(~F.col("observed")).agg(F.max("date")).first()[0] == D0 + dt.timedelta(days=2 + 31)


def test_univariate_window_counts(spark):
    for n, expected in [(12, 2), (10, 0), (11, 1)]:
        df = bars(spark, range(n)).withColumn("split", F.lit("train"))
        assert seq.univariate_windows(df, 10).count() == expected


def test_univariate_window_contents_keep_nulls(spark):
    df = bars(spark, [0, 1, None, 3, 4]).withColumn("split", F.lit("train"))
    out = seq.univariate_windows(df, 3).orderBy("end_date").collect()
    assert [r["inputs"] for r in out] == [[0.0, 1.0, None], [1.0, None, 3.0]]
    assert [r["target"] for r in out] == [3.0, 4.0]


def test_windows_never_cross_split(spark):
    df = bars(spark, range(20)).withColumn("split", F.when(F.col("close") < 14, "train").otherwise("test"))
    out = seq.univariate_windows(df, 3).collect()
    assert len(out) == (14 - 3) + (6 - 3)
    for r in out:
        same = [v < 14 for v in r["inputs"]] + [r["target"] < 14]
        assert all(same) or not any(same)


def test_labelled_windows_label_next_close(spark):
    rows = seq.model_rows(bars(spark, [5, 4, 3, 2, 1] * 20), (0.6, 0.2, 0.2), ["close"])
    out = seq.labelled_windows(rows, ["close"], "close", 5).collect()
    for r in out:
        nxt_up = r["label"]
        assert nxt_up in (0, 1)
    assert {r["label"] for r in out} == {0, 1}


def test_min_max_scale_examples(spark):
    df = spark.createDataFrame([("A", D0, "train", 10.0, 7.0), ("A", D0 + dt.timedelta(1), "train", 20.0, 7.0),
                                ("A", D0 + dt.timedelta(2), "test", 25.0, 7.0),
                                ("A", D0 + dt.timedelta(3), "test", None, 7.0)],
                               "code string, date date, split string, x double, y double")
    scaled, stats = min_max_scale(df, ["x", "y"])
    got = scaled.orderBy("date").collect()
    assert [r["x"] for r in got] == [0.0, 1.0, 1.5, None]
    assert [r["y"] for r in got] == [0.0] * 4
    back = inverse_min_max(scaled, stats, ["x", "y"]).orderBy("date").collect()
    assert [r["x"] for r in back] == [10.0, 20.0, 25.0, None]
    assert [r["y"] for r in back] == [7.0] * 4


def test_min_max_without_train_values_is_null(spark):
    df = spark.createDataFrame([("A", D0, "test", 3.0)], "code string, date date, split string, x double")
    scaled, _ = min_max_scale(df, ["x"])
    assert scaled.first()["x"] is None


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([("A", 1.0, 2.0), ("A", 2.0, 2.0), ("A", 4.0, 2.0)], "code string, y double, p double")
    r = regression_metrics(df, "y", "p").first()
    assert r["n_test"] == 3
    assert r["mse"] == pytest.approx(5 / 3)
    assert r["rmse"] == pytest.approx((5 / 3) ** 0.5)
    assert r["mae"] == pytest.approx(1.0)
    assert r["mape"] == pytest.approx(50.0)
    assert r["r2"] == pytest.approx(-1 / 14)


def test_mape_skips_zero_actuals(spark):
    df = spark.createDataFrame([("A", 0.0, 1.0), ("A", 2.0, 1.0)], "code string, y double, p double")
    r = regression_metrics(df, "y", "p").first()
    assert r["mape_skipped"] == 1 and r["mape"] == pytest.approx(50.0)


def _brute_folds(dates, initial=300, period=60, horizon=30):
    first, last = min(dates), max(dates)
    out, k = {}, 0
    while True:
        cutoff = last - dt.timedelta(days=horizon + k * period)
        if cutoff < first + dt.timedelta(days=initial):
            break
        train = [d for d in dates if d <= cutoff]
        test = [d for d in dates if cutoff < d <= cutoff + dt.timedelta(days=horizon)]
        if test:
            out[cutoff] = (len(train), len(test), train and max(train))
        k += 1
    return out


def test_backtest_folds_match_brute_force(spark):
    import random
    rnd = random.Random(5)
    dates = sorted({D0 + dt.timedelta(days=rnd.randrange(0, 900)) for _ in range(300)})
    rows = [("A", d, float(i)) for i, d in enumerate(dates)]
    df = spark.createDataFrame(rows, "code string, date date, close double")
    got = {r["cutoff"]: (r["train_rows"], r["test_rows"]) for r in cal.backtest_folds(df).collect()}
    exp = {c: v[:2] for c, v in _brute_folds(dates).items()}
    assert got == exp and got
    naive = cal.naive_backtest(df).collect()
    closes = dict((d, float(i)) for i, d in enumerate(dates))
    for r in naive:
        assert r["forecast"] == closes[_brute_folds(dates)[r["cutoff"]][2]]
        assert 1 <= r["horizon_days"] <= 30


def test_overlapping_folds_when_horizon_exceeds_period(spark):
    dates = [D0 + dt.timedelta(days=i) for i in range(200)]
    df = spark.createDataFrame([("A", d, 1.0) for d in dates], "code string, date date, close double")
    got = {r["cutoff"]: (r["train_rows"], r["test_rows"]) for r in cal.backtest_folds(df, 50, 20, 45).collect()}
    assert got == {c: v[:2] for c, v in _brute_folds(dates, 50, 20, 45).items()}


def test_date_range(spark):
    assert cal.date_range(spark, "2023-01-01", "2023-01-01").count() == 1
    assert cal.date_range(spark, "2023-01-02", "2023-01-01").count() == 0
    assert cal.date_range(spark, "2020-02-27", "2020-03-01").count() == 4


def test_last_bars_keep_averages_of_the_whole_series(spark):
    clean = bars(spark, range(1, 8)).unionByName(bars(spark, [3.0], code="000002"))
    got = feat.last_bars(clean, 2).orderBy("code", "rn").collect()
    assert [(r["code"], r["rn"], r["close"]) for r in got] == [("000001", 6, 6.0), ("000001", 7, 7.0), ("000002", 1, 3.0)]
    assert [r["ma5"] for r in got[:2]] == [4.0, 5.0]


def test_smoothed_horizons_fill_each_window_from_earlier_days(spark):
    rows = [("A", h, 2, float(h * h), 1.0, None, 0.5, 1.0) for h in (1, 2, 3)]
    errors = spark.createDataFrame(rows, "code string, horizon_days int, n bigint, mse double, mae double, mape double, smape double, coverage double")
    got = smooth_horizons(errors, share=0.5).orderBy("horizon_days").collect()
    # Windows of three: one forecast of the day before and both of the day itself.
    assert [(r["horizon_days"], r["n"]) for r in got] == [(2, 3), (3, 3)]
    assert [round(r["mse"], 9) for r in got] == [3.0, round(22 / 3, 9)]
    assert [r["mape"] for r in got] == [None, None] and got[0]["mae"] == 1.0
