"""Company mentions, closes around a day, and returns of value groups, by hand."""

from datetime import date

import pytest

from quantpanel.operators.asof import closes_around
from quantpanel.operators.mentions import company_mentions, news_price_reaction
from quantpanel.operators.valuation import value_group_returns

BARS = "code string, date date, close double"


def day(n):
    return date(2023, 1, n)


def test_closes_around_skip_missing_ones(spark):
    bars = spark.createDataFrame([("a", day(2), 10.0), ("a", day(3), None), ("a", day(5), 12.0), ("b", day(4), 7.0)], BARS)
    points = spark.createDataFrame([("a", day(n)) for n in (1, 2, 3, 5, 6)] + [("c", day(4))], "code string, date date")
    found = {(r["code"], r["date"].day): tuple(r)[2:] for r in closes_around(points, bars).collect()}
    assert found == {("a", 1): (None, None, 10.0), ("a", 2): (None, 10.0, 10.0), ("a", 3): (10.0, 10.0, 12.0),
                     ("a", 5): (10.0, 12.0, 12.0), ("a", 6): (12.0, 12.0, None), ("c", 4): (None, None, None)}


def test_titles_name_companies_at_word_starts(spark):
    # Titles made up for the test.
    titles = ["삼성전자, 반도체 투자", "삼성전자 반도체 투자", "반도체 삼성전자가 웃었다", "비삼성전자 연합", "LG 화학은 오르고 X도", "LG전자", None, "삼성전자 삼성전자우", "..."]
    headlines = spark.createDataFrame([("20230104", t) for t in titles] + [("20230105", "삼성전자"), ("20231399", "삼성전자")], "date string, title string")
    names = {"1": "삼성전자 ", "2": "삼성전자", "3": "삼성전자우", "4": "LG 화학", "5": "LG", "6": "X", "7": "()", "8": "화학은 오르고 X도 더"}
    companies = spark.createDataFrame(list(names.items()), "code string, name string")
    found = {(r["code"], r["date"].day): r["n_headlines"] for r in company_mentions(headlines, companies).collect()}
    # The first two titles are equal once cleaned.
    assert found == {("1", 4): 3, ("2", 4): 3, ("1", 5): 1, ("2", 5): 1, ("3", 4): 1, ("4", 4): 1, ("5", 4): 2, ("6", 4): 1}
    bars = spark.createDataFrame([("1", day(3), 10.0), ("1", day(4), 11.0), ("2", day(3), 0.0), ("2", day(5), 5.0)], BARS)
    change = {(r["code"], r["date"].day): r["change"] for r in news_price_reaction(headlines, companies, bars).collect()}
    assert change["1", 4] == pytest.approx(0.1) and change["1", 5] is None and change["2", 4] is None and change["3", 4] is None


def test_value_groups_of_seven_shares(spark):
    # Share g is delisted after day 4, h has no bar, and i no ratio above 0.
    codes = "abcdefghi"
    backfill = [(c, day(3), "PER", float(k // 2) if c != "i" else -1.0) for k, c in enumerate(codes, 2)] + [("a", day(20), "PER", 1.0)]
    bars = [(c, day(3), 100.0) for c in codes if c != "h"] + [("g", day(4), 50.0)] + [(c, day(9), 100.0 + k) for k, c in enumerate("abcdef")]
    tickers = spark.createDataFrame([(day(20),), (day(3),), (day(10),)], "as_of date")
    found = value_group_returns(spark.createDataFrame(backfill, "code string, as_of date, metric string, value double"),
                                tickers, spark.createDataFrame(bars, BARS)).orderBy("value_group").collect()
    assert [(r["as_of"], r["metric"], r["value_group"], r["n_shares"]) for r in found] == [
        (day(3), "PER", k, n) for k, n in enumerate([2, 2, 1, 1, 1], 1)]
    assert [r["mean_return"] for r in found] == pytest.approx([0.005, 0.025, 0.04, 0.05, -0.5])


def test_fewer_shares_than_groups(spark):
    backfill = spark.createDataFrame([(c, day(3), "PBR", 1.0) for c in "ba"], "code string, as_of date, metric string, value double")
    bars = spark.createDataFrame([("a", day(1), 10.0), ("b", day(1), 10.0), ("b", day(5), 20.0)], BARS)
    found = value_group_returns(backfill, spark.createDataFrame([(day(3),), (day(9),)], "as_of date"), bars).collect()
    assert sorted((r["value_group"], r["n_shares"], r["mean_return"]) for r in found) == [(1, 1, 0.0), (2, 1, 1.0)]
