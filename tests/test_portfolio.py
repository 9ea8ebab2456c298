"""Portfolio growth by hand."""

from datetime import date

import pytest

from quantpanel.operators.portfolio import cheapest_shares, portfolio_growth


def day(n):
    return date(2023, 1, n)


def test_portfolios_are_renewed_at_snapshots(spark):
    # Share a is the cheapest at first and f later; f has no price at first, and g lacks a ratio.
    order = {day(2): "abcdefg", day(5): "fbcdea"}
    backfill = [(c, at, m, float(k)) for at, codes in order.items() for k, c in enumerate(codes, 1) for m in ("PER", "PBR", "PCR", "PSR") if (c, m) != ("g", "PER")]
    closes = {"a": {1: 10, 3: 12, 5: 15, 6: 30}, "b": {2: 10}, "c": {2: 10, 4: 5}, "d": {2: 10}, "e": {2: 10, 8: 20}, "f": {5: 100, 6: 50}, "g": {2: 1, 3: 9}}
    bars = spark.createDataFrame([(c, day(n), float(x)) for c, series in closes.items() for n, x in series.items()], "code string, date date, close double")
    tickers = spark.createDataFrame([(day(2),), (day(5),), (day(7),), (day(5),)], "as_of date")
    held = cheapest_shares(spark.createDataFrame(backfill, "code string, as_of date, metric string, value double"), bars)
    found = {(r["portfolio"], r["date"].day): (r["value"], r["n_shares"]) for r in portfolio_growth(held, tickers, bars, bars.select("date")).collect()}
    # Six candidates on day 5, so two are cheap: f halves and b stays.  Nothing is held from day 7 on.
    cheap = {2: (1.0, 1), 3: (1.2, 1), 4: (1.2, 1), 5: (1.5, 2), 6: (1.5 * 0.75, 2), 8: (1.5 * 0.75, 0)}
    on_5 = (1.5 + 1 + 0.5 + 1 + 1) / 5
    on_6 = on_5 * (2 + 1 + 1 + 1 + 1 + 0.5) / 6
    every = {2: (1.0, 5), 3: (1.04, 5), 4: (0.94, 5), 5: (on_5, 6), 6: (on_6, 6), 8: (on_6, 0)}
    assert set(found) == {(p, n) for p in ("all", "cheap") for n in cheap}
    for name, want in (("cheap", cheap), ("all", every)):
        for n, (value, shares) in want.items():
            assert found[name, n] == (pytest.approx(value), shares), (name, n)
