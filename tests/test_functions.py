import numpy as np

from pyspark.sql import functions as F

from quantpanel.functions import (clean_account, clean_title, digit_runs, finite_or_null, parse_number, period_end,
                                  price_ratio)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_clean_title_examples(spark):
    # headlines below are made up for the test
    assert one(spark, clean_title, '[속보] 코스피 2,500.5 돌파…"환호"') == "속보 코스피 25005 돌파환호"
    assert one(spark, clean_title, "a\nb") == "ab"
    assert one(spark, clean_title, "a\tb") == "a b"
    assert one(spark, clean_title, "a b") == "a b"
    assert one(spark, clean_title, "美 café_1") == "caf1"
    assert one(spark, clean_title, "!!!") == ""
    assert one(spark, clean_title, None) is None
    assert one(spark, clean_title, "  x 　  y\x1c z  ") == "x y z"


def test_clean_title_is_idempotent(spark):
    titles = ["[단독] 2차전지 ↑ 3.2%", "  α β 가나\r\n다  ", "​zero width", "ㄱㅏ 한글 ABC 123"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    once = df.select(clean_title("t").alias("a"))
    twice = once.select("a", clean_title("a").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in twice)


def test_clean_account(spark):
    assert one(spark, clean_account, " 매출총이익계산에 참여한 계정 펼치기") == "매출총이익"
    assert one(spark, clean_account, "자본") == "자본"


def test_period_end(spark):
    import datetime as dt
    assert one(spark, period_end, "2020-02") == dt.date(2020, 2, 29)
    assert one(spark, period_end, "2022/12") == dt.date(2022, 12, 31)
    assert one(spark, period_end, "2023.03") == dt.date(2023, 3, 31)
    assert one(spark, period_end, "전년동기") is None
    assert one(spark, period_end, "2022-13") is None


def test_digit_runs(spark):
    assert one(spark, digit_runs, "12월 결산") == [12]
    assert one(spark, digit_runs, "03월 / 9월") == [3, 9]
    assert one(spark, digit_runs, "결산") == []


def test_finite_or_null(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (float("inf"),), (-float("inf"),), (None,)], "v double")
    got = [r[0] for r in df.select(finite_or_null("v")).collect()]
    assert got == [1.5, None, None, None, None]


def test_price_ratio_rounds_half_even_and_nulls(spark):
    rows = [(2.8e10, 140.0), (1e10, -40.0), (1e8, 0.0), (None, 5.0), (1e8, None), (1e8 * 0.00125, 1.0)]
    df = spark.createDataFrame(rows, "cap double, ttm double")
    got = [r[0] for r in df.select(price_ratio("cap", "ttm")).collect()]
    assert got[:5] == [2.0, -2.5, None, None, None]
    assert got[5] == float(np.round(0.00125, 4))  # half-even on the scaled value, as NumPy rounds


def test_parse_number(spark):
    vals = ["1,058.2", "-30.7", "", " ", "12a", "7"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(parse_number("v")).collect()] == [1058.2, -30.7, None, None, None, 7.0]
