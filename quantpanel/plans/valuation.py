"""Valuation jobs: clean statements, trailing sums, ratios now and as of every snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantpanel.operators import statements as st
from quantpanel.operators import valuation as val
from quantpanel.operators.portfolio import cheapest_shares, portfolio_growth
from quantpanel.plans.panel import CLEAN_PRICES_SQL, load_clean_bars
from quantpanel.schemas import VALUATIONS
from quantpanel.session import run_dir
from quantpanel.sources.sinks import merge_into, overwrite_partitions
from quantpanel.sources.staging import staged
from quantpanel.sources.tables import read_table


def _ratios(spark, base_dir):
    return val.valuation_ratios(read_table(spark, base_dir, "statements"), read_table(spark, base_dir, "tickers"))


def _backfill(spark, base_dir):
    return val.valuation_backfill(read_table(spark, base_dir, "statements"), read_table(spark, base_dir, "tickers"))


def run_valuation_ratios(spark, base_dir):
    """PER, PBR, PCR and PSR of every common share at the newest snapshot, stored in a valuations table."""
    path = run_dir(spark, "valuations")
    append_valuations(spark, _ratios(spark, base_dir), path)
    return spark.read.schema(VALUATIONS).parquet(path).select(*VALUATIONS.fieldNames())


def run_latest_ttm(spark, base_dir):
    return st.latest_ttm(read_table(spark, base_dir, "statements"))


def run_trailing_twelve_months(spark, base_dir):
    q = st.distinct_statements(st.filter_statements(read_table(spark, base_dir, "statements"), "q"))
    return st.trailing_twelve_months(q).select("code", "account", "period_end", "value", "ttm")


def run_latest_common_snapshot(spark, base_dir):
    return val.latest_common_snapshot(read_table(spark, base_dir, "tickers"))


def run_valuation_backfill(spark, base_dir):
    """The same ratios as of every snapshot date, each date's rows replaced in a valuations table."""
    path = run_dir(spark, "valuations")
    replace_valuation_dates(_backfill(spark, base_dir), path)
    return spark.read.schema(VALUATIONS).parquet(path).select(*VALUATIONS.fieldNames())


def run_valuation_changes(spark, base_dir):
    """Change of every ratio between consecutive snapshot dates per code."""
    return val.valuation_changes(_backfill(spark, base_dir))


def run_value_ranking(spark, base_dir):
    """Common shares of the newest snapshot, ranked by how cheap they are."""
    return val.value_ranking(_ratios(spark, base_dir), run_latest_common_snapshot(spark, base_dir))


def run_value_group_returns(spark, base_dir):
    """Whether cheap shares did better: mean returns up to the next snapshot, by ratio and group."""
    return val.value_group_returns(_backfill(spark, base_dir), read_table(spark, base_dir, "tickers"),
                                   load_clean_bars(spark, base_dir))


def run_clean_statements(spark, base_dir):
    return st.clean_statements(read_table(spark, base_dir, "statements"))


def run_portfolio_backtest(spark, base_dir):
    """Daily value of the cheapest fifth of shares, renewed at every snapshot, next to that of all shares."""
    tickers, bars = read_table(spark, base_dir, "tickers"), load_clean_bars(spark, base_dir)
    held = staged(cheapest_shares(_backfill(spark, base_dir), bars), "holdings")
    return portfolio_growth(held, tickers, bars, read_table(spark, base_dir, "prices").select("date"))


def run_annual_fundamentals(spark, base_dir):
    """Growth, margins, return on equity and debt of each company and fiscal year."""
    return st.annual_fundamentals(read_table(spark, base_dir, "statements"))


def append_valuations(spark: SparkSession, ratios: DataFrame, path: str) -> None:
    """Append ratios to the valuations table; a rerun for the same snapshot adds no duplicate key."""
    merge_into(spark, ratios, path, VALUATIONS, ["code", "as_of", "metric"], ["as_of"], prefer="existing")


def replace_valuation_dates(ratios: DataFrame, path: str) -> None:
    """Overwrite the valuations of each recomputed as_of date, leaving other dates."""
    overwrite_partitions(ratios.select(*VALUATIONS.fieldNames()), path, ["as_of"])


# ---------------------------------------------------------------- the same results in SQL

RATIO_ACCOUNTS_SQL = "('매출액', '영업활동으로인한현금흐름', '자본', '당기순이익')"

DISTINCT_Q_CTE = """q AS (
  SELECT code, account, period_end, CASE WHEN isfinite(any_value(value)) THEN any_value(value) END AS value
  FROM statements WHERE frequency = 'q' {accounts}
  GROUP BY code, account, frequency, period_end)"""

TTM_CTE = """t AS (
  SELECT *, CASE WHEN count(value) OVER w = 4 THEN sum(value) OVER w END AS ttm4,
         lead(period_end) OVER (PARTITION BY code, account ORDER BY period_end) AS nxt
  FROM q WINDOW w AS (PARTITION BY code, account ORDER BY period_end ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))"""

LATEST_TTM_CTE = (DISTINCT_Q_CTE.format(accounts=f"AND account IN {RATIO_ACCOUNTS_SQL}") + ",\n" + TTM_CTE + """,
latest AS (SELECT code, account, period_end, CASE WHEN account = '자본' THEN ttm4 / 4 ELSE ttm4 END AS ttm
           FROM t WHERE nxt IS NULL)""")

SNAPSHOT_CTE = """snap AS (
  SELECT code, any_value(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name, any_value(market) AS market,
         any_value(market_cap) AS market_cap, as_of
  FROM tickers WHERE as_of = (SELECT max(as_of) FROM tickers) AND share_class = '보통주' GROUP BY code, as_of)"""

METRIC_SQL = """CASE account WHEN '매출액' THEN 'PSR' WHEN '영업활동으로인한현금흐름' THEN 'PCR'
                      WHEN '자본' THEN 'PBR' WHEN '당기순이익' THEN 'PER' END"""

RATIO_SQL = """CASE WHEN ttm = 0 OR ttm IS NULL OR market_cap IS NULL THEN NULL
     WHEN isfinite(round_even(market_cap / 1e8 / ttm * 1e4, 0) / 1e4)
     THEN round_even(market_cap / 1e8 / ttm * 1e4, 0) / 1e4 END"""

VALUATION_RATIOS_SQL = f"""WITH {LATEST_TTM_CTE}, {SNAPSHOT_CTE}
SELECT l.code, s.as_of, {METRIC_SQL} AS metric, {RATIO_SQL} AS value
FROM latest l JOIN snap s ON s.code = l.code"""

LATEST_TTM_SQL = f"WITH {LATEST_TTM_CTE} SELECT code, account, period_end, ttm FROM latest"

TRAILING_TWELVE_MONTHS_SQL = f"""WITH {DISTINCT_Q_CTE.format(accounts='')}, {TTM_CTE}
SELECT code, account, period_end, value, ttm4 AS ttm FROM t"""

LATEST_COMMON_SNAPSHOT_SQL = f"WITH {SNAPSHOT_CTE} SELECT code, name, market, market_cap, as_of FROM snap"

VALUATION_BACKFILL_SQL = f"""WITH {DISTINCT_Q_CTE.format(accounts=f"AND account IN {RATIO_ACCOUNTS_SQL}")}, {TTM_CTE},
snaps AS (SELECT code, as_of, any_value(market_cap) AS market_cap FROM tickers WHERE share_class = '보통주'
          GROUP BY code, as_of),
picked AS (SELECT s.code, s.as_of, s.market_cap, t.account,
                  arg_max_null(CASE WHEN t.account = '자본' THEN t.ttm4 / 4 ELSE t.ttm4 END, t.period_end) AS ttm
           FROM snaps s JOIN t ON t.code = s.code AND t.period_end <= s.as_of
           GROUP BY s.code, s.as_of, s.market_cap, t.account)
SELECT code, as_of, {METRIC_SQL} AS metric, {RATIO_SQL} AS value FROM picked"""

CLEAN_STATEMENTS_SQL = """
WITH c AS (SELECT *, regexp_replace(replace(account, '계산에 참여한 계정 펼치기', ''), '^\\s+|\\s+$', '', 'g') AS acc
           FROM statements)
SELECT code, acc AS account, frequency, period_end, CASE WHEN isfinite(value) THEN value END AS value
FROM (SELECT *, row_number() OVER (PARTITION BY code, acc, frequency, period_end
                                   ORDER BY (account <> acc), account) AS r FROM c) x
WHERE r = 1"""

ANNUAL_FUNDAMENTALS_SQL = f"""WITH years AS (
  SELECT code, period_end, max(value) FILTER (account = '매출액') AS revenue, max(value) FILTER (account = '영업이익') AS income,
         max(value) FILTER (account = '당기순이익') AS net, max(value) FILTER (account = '자본') AS equity, max(value) FILTER (account = '부채') AS debt,
         max(value) FILTER (account = '유동자산') AS assets, max(value) FILTER (account = '유동부채') AS due,
         max(value) FILTER (account = '영업활동으로인한현금흐름') AS cash
  FROM ({CLEAN_STATEMENTS_SQL}) s WHERE frequency = 'y' GROUP BY code, period_end)
SELECT y.code, y.period_end, y.revenue, CASE WHEN e.revenue > 0 THEN y.revenue / e.revenue - 1 END AS revenue_growth,
       CASE WHEN y.revenue > 0 THEN income / y.revenue END AS operating_margin, CASE WHEN equity > 0 THEN net / equity END AS return_on_equity,
       CASE WHEN equity > 0 THEN debt / equity END AS debt_ratio, CASE WHEN due > 0 THEN assets / due END AS current_ratio,
       CASE WHEN y.revenue > 0 THEN cash / y.revenue END AS cash_margin
FROM years y LEFT JOIN (SELECT code, period_end, revenue FROM years) e
  ON e.code = y.code AND e.period_end = last_day(y.period_end - INTERVAL 1 YEAR)"""

VALUATION_CHANGES_SQL = f"""WITH b AS ({VALUATION_BACKFILL_SQL})
SELECT code, metric, as_of, value, prev_as_of, prev_value, value - prev_value AS change,
       CASE WHEN prev_value <> 0 THEN (value - prev_value) / abs(prev_value) END AS pct_change
FROM (SELECT *, lag(as_of) OVER (PARTITION BY code, metric ORDER BY as_of) AS prev_as_of,
             lag(value) OVER (PARTITION BY code, metric ORDER BY as_of) AS prev_value FROM b) t"""

VALUE_RANKING_SQL = f"""WITH ratios AS ({VALUATION_RATIOS_SQL}), snapshot AS ({LATEST_COMMON_SNAPSHOT_SQL}),
ranked AS (SELECT code, metric, rank() OVER (PARTITION BY metric ORDER BY value) AS r FROM ratios WHERE value > 0),
scored AS (SELECT code, sum(r) AS score FROM ranked GROUP BY code HAVING count(*) = 4),
placed AS (SELECT code, score, rank() OVER (ORDER BY score) AS position FROM scored)
SELECT r.code, any_value(s.name) AS name, max(value) FILTER (metric = 'PER') AS per, max(value) FILTER (metric = 'PBR') AS pbr,
       max(value) FILTER (metric = 'PCR') AS pcr, max(value) FILTER (metric = 'PSR') AS psr,
       CAST(any_value(p.score) AS BIGINT) AS score, any_value(p.position) AS position
FROM ratios r JOIN snapshot s ON s.code = r.code LEFT JOIN placed p ON p.code = r.code GROUP BY r.code"""

VALUE_GROUP_RETURNS_SQL = f"""WITH ratios AS ({VALUATION_BACKFILL_SQL}), bars AS ({CLEAN_PRICES_SQL}),
dates AS (SELECT as_of, lead(as_of) OVER (ORDER BY as_of) AS until FROM (SELECT DISTINCT as_of FROM tickers) t),
gains AS (SELECT r.as_of, r.metric, r.value, r.code,
                 (SELECT arg_max(close, date) FROM bars b WHERE b.code = r.code AND b.date <= r.as_of AND close IS NOT NULL) AS start,
                 (SELECT arg_max(close, date) FROM bars b WHERE b.code = r.code AND b.date <= d.until AND close IS NOT NULL) AS stop
          FROM ratios r JOIN dates d ON d.as_of = r.as_of AND d.until IS NOT NULL WHERE r.value > 0)
SELECT as_of, metric, CAST(value_group AS INTEGER) AS value_group, count(*) AS n_shares, avg(stop / start - 1) AS mean_return
FROM (SELECT *, ntile(5) OVER (PARTITION BY as_of, metric ORDER BY value, code) AS value_group FROM gains WHERE start > 0) g
GROUP BY as_of, metric, value_group"""
