"""Property tests: generated inputs compared with brute force and invariances."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quantpanel.functions import clean_title
from quantpanel.operators import features as feat
from quantpanel.operators.scaling import min_max_scale
from quantpanel.plans.panel import load_clean_bars

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
D0 = dt.date(2022, 1, 3)
closes = st.lists(st.one_of(st.none(), st.integers(1, 1000).map(float)), min_size=1, max_size=40)


def _frame(spark, series):
    rows = [(code, D0 + dt.timedelta(days=i), c) for code, values in series.items() for i, c in enumerate(values)]
    return spark.createDataFrame(rows, "code string, date date, close double")


def _brute_ma(values, k):
    out = []
    for i in range(len(values)):
        window = values[max(0, i - k + 1):i + 1]
        out.append(sum(window) / k if len(window) == k and None not in window else None)
    return out


@SETTINGS
@given(a=closes, b=closes)
def test_moving_averages_match_brute_force(spark, a, b):
    got = feat.moving_averages(_frame(spark, {"A": a, "B": b}), sizes=(3, 5)).collect()
    by_code = {}
    for r in sorted(got, key=lambda r: (r["code"], r["date"])):
        by_code.setdefault(r["code"], []).append((r["ma3"], r["ma5"]))
    for code, values in (("A", a), ("B", b)):
        exp = list(zip(_brute_ma(values, 3), _brute_ma(values, 5)))
        assert len(by_code[code]) == len(exp)
        for (g3, g5), (e3, e5) in zip(by_code[code], exp):
            assert (g3 is None and e3 is None) or abs(g3 - e3) < 1e-9
            assert (g5 is None and e5 is None) or abs(g5 - e5) < 1e-9


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(text=st.text(max_size=40))
def test_clean_title_idempotent_on_any_text(spark, text):
    df = spark.createDataFrame([(text,)], "t string").select(clean_title("t").alias("a"))
    r = df.select("a", clean_title("a").alias("b")).first()
    assert r["a"] == r["b"]
    assert "  " not in r["a"] and r["a"] == r["a"].strip(" ")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_ignore_partition_count(spark, odd_dir):
    from quantpanel.sources.tables import read_table
    from quantpanel.operators.prices import clean_prices
    prices = read_table(spark, odd_dir, "prices")
    one = feat.with_moving_averages(clean_prices(prices.coalesce(1)))
    many = feat.with_moving_averages(clean_prices(prices.repartition(7).sortWithinPartitions(F.rand(3))))
    assert _rows(one) == _rows(many)


def test_one_ticker_never_affects_another(spark, odd_dir):
    clean = load_clean_bars(spark, odd_dir)
    code = clean.select(F.min("code")).first()[0]
    alone = feat.chronological_split(clean.where(F.col("code") == code))
    together = feat.chronological_split(clean).where(F.col("code") == code)
    assert _rows(alone) == _rows(together)


def test_test_rows_never_change_training_scaling(spark, odd_dir):
    cols = ["open", "high", "low", "close", "volume"]
    bars = feat.with_split(load_clean_bars(spark, odd_dir))
    shifted = bars.withColumns({c: F.when(F.col("split") == "test", F.col(c) * 1000 + 7).otherwise(F.col(c))
                                for c in cols})
    a, _ = min_max_scale(bars, cols)
    b, _ = min_max_scale(shifted, cols)
    train = "split = 'train'"
    assert _rows(a.where(train)) == _rows(b.where(train))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(offsets=st.sets(st.integers(0, 700), min_size=1, max_size=120), initial=st.integers(30, 200),
       period=st.integers(5, 90), horizon=st.integers(1, 60))
def test_backtest_folds_match_brute_force_for_any_parameters(spark, offsets, initial, period, horizon):
    from quantpanel.operators import calendar as cal
    dates = sorted(D0 + dt.timedelta(days=o) for o in offsets)
    df = spark.createDataFrame([("A", d, float(i)) for i, d in enumerate(dates)], "code string, date date, close double")
    got = {r["cutoff"]: (r["train_rows"], r["test_rows"]) for r in
           cal.backtest_folds(df, initial, period, horizon).collect()}
    exp, k = {}, 0
    while True:
        cutoff = dates[-1] - dt.timedelta(days=horizon + k * period)
        if cutoff < dates[0] + dt.timedelta(days=initial):
            break
        test = [d for d in dates if cutoff < d <= cutoff + dt.timedelta(days=horizon)]
        if test:
            exp[cutoff] = (sum(d <= cutoff for d in dates), len(test))
        k += 1
    assert got == exp
