import datetime as dt

import pytest

from quantpanel.operators import valuation as val

NEW, OLD = dt.date(2023, 6, 14), dt.date(2023, 3, 31)
QUARTERS = [dt.date(2022, 3, 31), dt.date(2022, 6, 30), dt.date(2022, 9, 30), dt.date(2022, 12, 31),
            dt.date(2023, 3, 31)]
TICKER_COLS = ("code string, name string, market string, close double, market_cap double, as_of date, eps double, "
               "forward_eps double, bps double, dps double, share_class string")


def statements(spark, rows):
    rows = [(c, a, f, d, float(v) if v is not None else None) for c, a, f, d, v in rows]
    return spark.createDataFrame(rows, "code string, account string, frequency string, period_end date, value double")


def tickers(spark, rows):
    full = [(c, n, "KOSPI", None, cap, d, None, None, None, None, cls) for c, n, cap, d, cls in rows]
    return spark.createDataFrame(full, TICKER_COLS)


def ratios(spark, st_rows, tk_rows):
    out = val.valuation_ratios(statements(spark, st_rows), tickers(spark, tk_rows)).collect()
    return {(r["code"], r["metric"]): r["value"] for r in out}


def test_revenue_equity_and_losses(spark):
    st = [("A", "매출액", "q", q, v) for q, v in zip(QUARTERS, [10, 20, 30, 40, 50])]
    st += [("A", "자본", "q", q, v) for q, v in zip(QUARTERS[1:], [100, 200, 300, 400])]
    st += [("B", "당기순이익", "q", q, -10.0) for q in QUARTERS[1:]]
    tk = [("A", "에이", 2.8e10, NEW, "보통주"), ("B", "비", 1e10, NEW, "보통주")]
    got = ratios(spark, st, tk)
    assert got[("A", "PSR")] == pytest.approx(2.0)
    assert got[("A", "PBR")] == pytest.approx(2.8e10 / 1e8 / 250)
    assert got[("B", "PER")] == pytest.approx(-2.5)


def test_short_history_and_zero_ttm_keep_null_rows(spark):
    st = [("A", "매출액", "q", q, 1.0) for q in QUARTERS[:3]]
    st += [("A", "영업활동으로인한현금흐름", "q", q, v) for q, v in zip(QUARTERS[1:], [1, -1, 1, -1])]
    got = ratios(spark, st, [("A", "에이", 1e10, NEW, "보통주")])
    assert got == {("A", "PSR"): None, ("A", "PCR"): None}


def test_frame_counts_rows_not_quarters(spark):
    gap = [dt.date(2021, 12, 31), QUARTERS[1], QUARTERS[2], QUARTERS[4]]
    st = [("A", "매출액", "q", q, 10.0) for q in gap]
    got = ratios(spark, st, [("A", "에이", 4e9, NEW, "보통주")])
    assert got[("A", "PSR")] == pytest.approx(1.0)


def test_preferred_and_stale_tickers_are_not_valued(spark):
    st = [(c, "매출액", "q", q, 10.0) for c in ("P", "S") for q in QUARTERS[1:]]
    tk = [("P", "우", 1e10, NEW, "우선주"), ("S", "옛", 1e10, OLD, "보통주"), ("X", "엑스", 1e10, NEW, "보통주")]
    assert ratios(spark, st, tk) == {}


def test_newest_snapshot_is_table_wide(spark):
    tk = tickers(spark, [("A", "에이 ", 1.0, OLD, "보통주"), ("P", "우", 2.0, NEW, "우선주"),
                         ("A", "에이 ", 1.0, OLD, "보통주")])
    assert val.latest_common_snapshot(tk).count() == 0
    tk2 = tickers(spark, [("A", "에이 ", 1.0, NEW, "보통주"), ("A", "에이 ", 1.0, NEW, "보통주")])
    rows = val.latest_common_snapshot(tk2).collect()
    assert len(rows) == 1 and rows[0]["name"] == "에이"


def test_backfill_matches_current_ratios_at_newest_date(spark):
    st = [("A", "매출액", "q", q, v) for q, v in zip(QUARTERS, [10, 20, 30, 40, 50])]
    st += [("A", "자본", "q", q, 100.0) for q in QUARTERS]
    tk = [("A", "에이", 2.8e10, NEW, "보통주"), ("A", "에이", 1e10, dt.date(2022, 12, 29), "보통주")]
    back = val.valuation_backfill(statements(spark, st), tickers(spark, tk)).collect()
    by_date = {(r["as_of"], r["metric"]): r["value"] for r in back}
    now = ratios(spark, st, tk)
    assert by_date[(NEW, "PSR")] == now[("A", "PSR")]
    # as of 2022-12-29 only statements up to 2022-09-30 count: 10+20+30 is three rows, so NULL
    assert by_date[(dt.date(2022, 12, 29), "PSR")] is None
    assert by_date[(dt.date(2022, 12, 29), "PBR")] is None
