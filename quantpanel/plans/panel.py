"""Price-panel jobs: clean bars, features, splits, calendars, folds, scaling."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.operators import calendar as cal
from quantpanel.operators import features as feat
from quantpanel.operators import prices as px
from quantpanel.operators import sequences as seq
from quantpanel.operators.metrics import regression_metrics
from quantpanel.operators.scaling import apply_min_max, fit_min_max, inverse_min_max
from quantpanel.plans.stored import table_state
from quantpanel.schemas import PRICES
from quantpanel.session import run_dir
from quantpanel.sources.sinks import write_table
from quantpanel.sources.tables import read_table

OHLCV = px.OHLCV


#: Bytes of raw prices for each bucket of clean bars, and most buckets of a table.
BUCKET_BYTES, MOST_BUCKETS = 256 << 20, 10_000
_BARS: dict = {}


def store_clean_bars(clean: DataFrame, path: str, buckets: int) -> DataFrame:
    """Write clean bars to a table of ``buckets`` by code, each sorted by date, and return it.

    Windows and groups by code read such a table without a shuffle.
    """
    name = f"clean_bars_{uuid.uuid4().hex}"
    (clean.repartition(buckets, "code").write.bucketBy(buckets, "code").sortBy("code", "date")
     .option("path", path).saveAsTable(name))
    return clean.sparkSession.table(name)


def load_clean_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean bars of the folder's prices, stored by code once per application and state of those prices."""
    state = table_state(spark, f"{base_dir}/prices.parquet")
    key = (spark.sparkContext.applicationId, state)
    if key not in _BARS:
        size = sum(length for _, length, _ in state)
        buckets = min(MOST_BUCKETS, max(spark.sparkContext.defaultParallelism, size // BUCKET_BYTES))
        clean = px.clean_prices(read_table(spark, base_dir, "prices"))
        _BARS[key] = store_clean_bars(clean, run_dir(spark, "clean-bars"), buckets)
    return _BARS[key]


def run_clean_prices(spark, base_dir):
    return load_clean_bars(spark, base_dir)


def run_moving_averages(spark, base_dir):
    return feat.moving_averages(load_clean_bars(spark, base_dir))


def run_forward_target(spark, base_dir):
    return feat.forward_target(load_clean_bars(spark, base_dir))


def run_direction_labels(spark, base_dir):
    return feat.direction_labels(load_clean_bars(spark, base_dir))


def run_step_labels(spark, base_dir):
    return feat.step_labels(load_clean_bars(spark, base_dir))


def run_chronological_split(spark, base_dir):
    return feat.chronological_split(load_clean_bars(spark, base_dir))


def run_daily_calendar(spark, base_dir):
    return cal.daily_calendar(load_clean_bars(spark, base_dir))


def run_univariate_windows(spark, base_dir):
    bars = feat.with_split(load_clean_bars(spark, base_dir))
    return seq.univariate_windows(bars)


def run_multivariate_windows(spark, base_dir):
    return seq.multivariate_windows(seq.model_rows(load_clean_bars(spark, base_dir), (0.8, 0.2)))


def run_labelled_windows(spark, base_dir):
    return seq.labelled_windows(seq.model_rows(load_clean_bars(spark, base_dir), (0.6, 0.2, 0.2)))


def run_backtest_folds(spark, base_dir):
    return cal.backtest_folds(load_clean_bars(spark, base_dir))


def run_naive_backtest(spark, base_dir):
    return cal.naive_backtest(load_clean_bars(spark, base_dir))


def run_future_frame(spark, base_dir):
    return cal.future_frame(load_clean_bars(spark, base_dir))


def scaled_bars(spark, base_dir):
    """Bars scaled by each code's training range, and the stored ranges, which map values back."""
    bars = feat.with_split(load_clean_bars(spark, base_dir))
    ranges, path = fit_min_max(bars, OHLCV, F.col("split") == "train"), run_dir(spark, "scale-ranges")
    store_scale_stats(ranges, path)
    ranges = spark.read.schema(ranges.schema).parquet(path)
    return apply_min_max(bars, ranges, OHLCV), ranges


def run_min_max_scale(spark, base_dir):
    scaled, _ = scaled_bars(spark, base_dir)
    return scaled.select("code", "date", "split", *OHLCV)


def run_inverse_scale(spark, base_dir):
    scaled, stats = scaled_bars(spark, base_dir)
    return inverse_min_max(scaled.select("code", "date", *OHLCV), stats, OHLCV)


def run_series_list(spark, base_dir):
    return px.series_list(read_table(spark, base_dir, "prices"))


def run_series_profile(spark, base_dir):
    return px.series_profile(load_clean_bars(spark, base_dir))


def run_first_bars_per_series(spark, base_dir):
    return px.first_bars(load_clean_bars(spark, base_dir))


def run_trailing_performance(spark, base_dir):
    """Return, volatility and worst fall of each ticker over its last 250 bars."""
    return px.trailing_performance(load_clean_bars(spark, base_dir))


def run_slice_series(spark, base_dir):
    return feat.slice_series(load_clean_bars(spark, base_dir))


def run_last_bars(spark, base_dir):
    """The newest 60 bars of each series, the stretch that a model needs to score the next day."""
    return feat.last_bars(load_clean_bars(spark, base_dir))


def run_feature_matrix(spark, base_dir):
    return feat.feature_matrix(load_clean_bars(spark, base_dir))


def quarantine_conflicts(prices: DataFrame, path: str) -> DataFrame:
    """Write every stored row of a ticker-day held more than once to a quarantine table.

    Returns the conflict report.  The rows are clustered by code and date.
    """
    report = px.price_key_conflicts(prices)
    write_table(px.conflicting_rows(prices, report), path, cluster_by=["code", "date"], sort_by=["code", "date"])
    return report


def store_scale_stats(stats: DataFrame, path: str) -> None:
    """Keep each code's fitted minimum and maximum per column for mapping values back."""
    write_table(stats, path)


def run_price_key_conflicts(spark, base_dir):
    """Report on the ticker-days stored more than once, whose rows go to a quarantine table."""
    path = run_dir(spark, "quarantine")
    quarantine_conflicts(read_table(spark, base_dir, "prices"), path)
    return px.price_key_conflicts(spark.read.schema(PRICES).parquet(path))


def run_namesake_codes(spark, base_dir):
    return px.namesake_codes(read_table(spark, base_dir, "tickers"))


def run_price_request_list(spark, base_dir):
    return px.price_request_list(read_table(spark, base_dir, "tickers"))


def naive_forecast_pairs(clean: DataFrame) -> DataFrame:
    """Test bars of the 80/20 split with the previous bar's close as forecast."""
    series = clean.where(F.col("close").isNotNull()).select("code", "date", "close")
    rn, split = feat.split_expr((0.8, 0.2))
    prev = F.lag("close").over(feat.by_code())
    return (series.withColumn("split", split).withColumn("predicted", prev)
            .where(F.col("split") == "test").select("code", "date", F.col("close").alias("actual"), "predicted"))


def run_naive_forecast_metrics(spark, base_dir):
    return regression_metrics(naive_forecast_pairs(load_clean_bars(spark, base_dir)))


# ---------------------------------------------------------------- the same results in SQL

CLEAN_BARS_CTE = """clean AS (
  SELECT code, name, date,
         CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high,
         CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(close) THEN close END AS close,
         CASE WHEN isfinite(volume) THEN volume END AS volume,
         CASE WHEN isfinite(marketcap) THEN marketcap END AS marketcap
  FROM (SELECT *, row_number() OVER (PARTITION BY code, date ORDER BY loaded_at DESC) AS _r FROM prices) t
  WHERE _r = 1)"""

MA_CTE = """ma AS (
  SELECT *,
    CASE WHEN count(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
         THEN avg(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS ma5,
    CASE WHEN count(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN avg(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma20,
    CASE WHEN count(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) = 60
         THEN avg(close) OVER (PARTITION BY code ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS ma60
  FROM clean)"""

CLEAN_PRICES_SQL = f"WITH {CLEAN_BARS_CTE} SELECT * FROM clean"

MOVING_AVERAGES_SQL = f"WITH {CLEAN_BARS_CTE}, {MA_CTE} SELECT code, date, close, ma5, ma20, ma60 FROM ma"

FORWARD_TARGET_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT * FROM (SELECT code, date, close, lead(close, 5) OVER (PARTITION BY code ORDER BY date) AS target FROM clean) t
WHERE target IS NOT NULL"""

DIRECTION_LABELS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT code, date, close,
       CAST(lead(close, 5) OVER (PARTITION BY code ORDER BY date) > close AS INTEGER) AS label FROM clean"""

STEP_LABELS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT code, date, close, CAST(close > lag(close) OVER (PARTITION BY code ORDER BY date) AS INTEGER) AS up FROM clean"""

SPLIT_CTE = """split AS (
  SELECT *, CASE WHEN rn <= floor(n * CAST(0.8 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
  FROM (SELECT *, CAST(row_number() OVER (PARTITION BY code ORDER BY date) AS INTEGER) AS rn,
               count(*) OVER (PARTITION BY code) AS n FROM clean) t)"""

CHRONOLOGICAL_SPLIT_SQL = f"WITH {CLEAN_BARS_CTE}, {SPLIT_CTE} SELECT code, date, rn, split FROM split"

DAILY_CALENDAR_SQL = f"""WITH {CLEAN_BARS_CTE},
days AS (SELECT code, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
         FROM clean GROUP BY code)
SELECT d.code, d.date, c.code IS NOT NULL AS observed, c.open, c.high, c.low, c.close, c.volume
FROM days d LEFT JOIN clean c ON c.code = d.code AND c.date = d.date"""

UNIVARIATE_WINDOWS_SQL = f"""WITH {CLEAN_BARS_CTE}, {SPLIT_CTE},
w AS (SELECT code, split, date AS end_date,
        list(close) OVER (PARTITION BY code, split ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS inputs,
        count(*) OVER (PARTITION BY code, split ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS k,
        lead(close) OVER (PARTITION BY code, split ORDER BY date) AS target,
        lead(date) OVER (PARTITION BY code, split ORDER BY date) AS nxt
      FROM split)
SELECT code, split, end_date, inputs, target FROM w WHERE k = 10 AND nxt IS NOT NULL"""

MODEL_ROWS_CTE = """rows8 AS (
  SELECT *, CASE WHEN rn <= floor(n * CAST({f0} AS DOUBLE)) THEN 'train'
                 {mid} ELSE 'test' END AS split
  FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY date) AS rn, count(*) OVER (PARTITION BY code) AS n
        FROM ma WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
          AND volume IS NOT NULL AND ma5 IS NOT NULL AND ma20 IS NOT NULL AND ma60 IS NOT NULL) t)"""

MULTIVARIATE_WINDOWS_SQL = f"""WITH {CLEAN_BARS_CTE}, {MA_CTE}, {MODEL_ROWS_CTE.format(f0='0.8', mid='')},
w AS (SELECT code, split, date AS end_date,
        list([open, high, low, close, volume, ma5, ma20, ma60])
          OVER (PARTITION BY code, split ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS inputs,
        count(*) OVER (PARTITION BY code, split ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS k,
        lead(close) OVER (PARTITION BY code, split ORDER BY date) AS target
      FROM rows8)
SELECT code, split, end_date, inputs, target FROM w WHERE k = 10 AND target IS NOT NULL"""

LABELLED_WINDOWS_SQL = f"""WITH {CLEAN_BARS_CTE}, {MA_CTE},
{MODEL_ROWS_CTE.format(f0='0.6', mid="WHEN rn <= floor(n * CAST(0.6 AS DOUBLE)) + floor(n * CAST(0.2 AS DOUBLE)) THEN 'validation'")},
w AS (SELECT code, split, date AS end_date,
        list([open, high, low, volume, ma5, ma20, ma60])
          OVER (PARTITION BY code, split ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS inputs,
        count(*) OVER (PARTITION BY code, split ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS k,
        lead(close) OVER (PARTITION BY code, split ORDER BY date) AS nxt_close, close
      FROM rows8)
SELECT code, split, end_date, inputs, CAST(nxt_close > close AS INTEGER) AS label
FROM w WHERE k = 5 AND nxt_close IS NOT NULL"""

FOLDS_CTE = """series AS (SELECT code, date, close FROM clean WHERE close IS NOT NULL),
bounds AS (SELECT code, min(date) AS f, max(date) AS t FROM series GROUP BY code),
cuts AS (SELECT code, CAST(t - INTERVAL 30 DAY - k * INTERVAL 60 DAY AS DATE) AS cutoff
         FROM bounds, range(0, 100000) r(k)
         WHERE t - INTERVAL 30 DAY - k * INTERVAL 60 DAY >= f + INTERVAL 300 DAY),
folds AS (SELECT c.code, c.cutoff, CAST(c.cutoff + INTERVAL 30 DAY AS DATE) AS test_end,
                 count(*) FILTER (WHERE s.date <= c.cutoff) AS train_rows,
                 count(*) FILTER (WHERE s.date > c.cutoff AND s.date <= c.cutoff + INTERVAL 30 DAY) AS test_rows,
                 max_by(s.close, s.date) FILTER (WHERE s.date <= c.cutoff) AS last_close
          FROM cuts c JOIN series s ON s.code = c.code GROUP BY c.code, c.cutoff)"""

BACKTEST_FOLDS_SQL = f"""WITH {CLEAN_BARS_CTE}, {FOLDS_CTE}
SELECT code, cutoff, test_end, train_rows, test_rows FROM folds WHERE test_rows > 0"""

NAIVE_BACKTEST_SQL = f"""WITH {CLEAN_BARS_CTE}, {FOLDS_CTE}
SELECT f.code, f.cutoff, s.date, CAST(s.date - f.cutoff AS INTEGER) AS horizon_days, s.close AS actual,
       f.last_close AS forecast, abs(s.close - f.last_close) AS abs_error,
       CASE WHEN s.close <> 0 THEN abs(s.close - f.last_close) / abs(s.close) END AS ape
FROM folds f JOIN series s ON s.code = f.code AND s.date > f.cutoff AND s.date <= f.test_end"""

FUTURE_FRAME_SQL = f"""WITH {CLEAN_BARS_CTE}, series AS (SELECT code, date FROM clean WHERE close IS NOT NULL)
SELECT code, date, true AS observed FROM series
UNION ALL
SELECT code, CAST(max(date) + INTERVAL 1 DAY * k AS DATE), false FROM series, range(1, 32) r(k) GROUP BY code, k"""

SCALE_CTE = """stats AS (
  SELECT code, min(open) FILTER (WHERE split = 'train') AS o0, max(open) FILTER (WHERE split = 'train') AS o1,
         min(high) FILTER (WHERE split = 'train') AS h0, max(high) FILTER (WHERE split = 'train') AS h1,
         min(low) FILTER (WHERE split = 'train') AS l0, max(low) FILTER (WHERE split = 'train') AS l1,
         min(close) FILTER (WHERE split = 'train') AS c0, max(close) FILTER (WHERE split = 'train') AS c1,
         min(volume) FILTER (WHERE split = 'train') AS v0, max(volume) FILTER (WHERE split = 'train') AS v1
  FROM split GROUP BY code)"""


def _scaled(c, lo, hi):
    return f"CASE WHEN {c} IS NULL OR {lo} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0.0 ELSE ({c} - {lo}) / ({hi} - {lo}) END"


MIN_MAX_SCALE_SQL = f"""WITH {CLEAN_BARS_CTE}, {SPLIT_CTE}, {SCALE_CTE}
SELECT s.code, s.date, s.split, {_scaled('open', 'o0', 'o1')} AS open, {_scaled('high', 'h0', 'h1')} AS high,
       {_scaled('low', 'l0', 'l1')} AS low, {_scaled('close', 'c0', 'c1')} AS close,
       {_scaled('volume', 'v0', 'v1')} AS volume
FROM split s JOIN stats USING (code)"""

INVERSE_SCALE_SQL = f"""WITH {CLEAN_BARS_CTE}, {SPLIT_CTE}, {SCALE_CTE},
scaled AS (SELECT s.code, s.date, {_scaled('open', 'o0', 'o1')} AS open, {_scaled('high', 'h0', 'h1')} AS high,
       {_scaled('low', 'l0', 'l1')} AS low, {_scaled('close', 'c0', 'c1')} AS close,
       {_scaled('volume', 'v0', 'v1')} AS volume FROM split s JOIN stats USING (code))
SELECT x.code, x.date, x.open * (o1 - o0) + o0 AS open, x.high * (h1 - h0) + h0 AS high,
       x.low * (l1 - l0) + l0 AS low, x.close * (c1 - c0) + c0 AS close, x.volume * (v1 - v0) + v0 AS volume
FROM scaled x JOIN stats USING (code)"""

SERIES_LIST_SQL = "SELECT code, name, min(date) AS first_date, max(date) AS last_date FROM prices GROUP BY code, name"

SERIES_PROFILE_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT code, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date, count(open) AS nn_open,
       count(high) AS nn_high, count(low) AS nn_low, count(close) AS nn_close, count(volume) AS nn_volume,
       count(marketcap) AS nn_marketcap, CAST(floor(count(*) * CAST(0.8 AS DOUBLE)) AS BIGINT) AS n_train,
       count(*) - CAST(floor(count(*) * CAST(0.8 AS DOUBLE)) AS BIGINT) AS n_test
FROM clean GROUP BY code"""

FIRST_BARS_PER_SERIES_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT code, date, rn, open, high, low, close, volume FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY code ORDER BY date) AS INTEGER) AS rn FROM clean) t WHERE rn <= 5"""

SLICE_SERIES_SQL = f"""WITH {CLEAN_BARS_CTE}, {MA_CTE}
SELECT code, date, rn, close, ma5, ma20, ma60 FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY code ORDER BY date) AS INTEGER) AS rn FROM ma) t
WHERE rn > 60 AND rn <= 260"""

LAST_BARS_SQL = f"""WITH {CLEAN_BARS_CTE}, {MA_CTE}
SELECT code, date, CAST(row_number() OVER w AS INTEGER) AS rn, close, ma5, ma20, ma60 FROM ma
WINDOW w AS (PARTITION BY code ORDER BY date)
QUALIFY row_number() OVER (PARTITION BY code ORDER BY date DESC) <= 60"""

FEATURE_MATRIX_SQL = f"""WITH {CLEAN_BARS_CTE}, {MA_CTE}
SELECT code, date, [open, high, low, close, volume, marketcap, ma5, ma20, ma60] AS features FROM ma
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
  AND marketcap IS NOT NULL AND ma5 IS NOT NULL AND ma20 IS NOT NULL AND ma60 IS NOT NULL"""

PRICE_KEY_CONFLICTS_SQL = """
SELECT code, date, sum(n) AS n_rows, count(*) AS n_versions, min(lo) AS first_loaded, max(hi) AS last_loaded
FROM (SELECT code, date, open, high, low, close, volume, count(*) AS n, min(loaded_at) AS lo, max(loaded_at) AS hi
      FROM prices GROUP BY ALL) v
GROUP BY code, date HAVING sum(n) > 1"""

NAMESAKE_CODES_SQL = """
SELECT name, list_sort(list(code)) AS codes, CAST(count(*) AS INTEGER) AS n_codes
FROM (SELECT DISTINCT regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name, code FROM tickers) t
GROUP BY name HAVING count(*) >= 2"""

PRICE_REQUEST_LIST_SQL = """
SELECT code, regexp_replace(arg_max(name, as_of), '^\\s+|\\s+$', '', 'g') AS name, CAST(1102 AS INTEGER) AS count
FROM tickers GROUP BY code"""

NAIVE_FORECAST_METRICS_SQL = f"""WITH {CLEAN_BARS_CTE},
s AS (SELECT code, date, close AS y, lag(close) OVER (PARTITION BY code ORDER BY date) AS p,
             row_number() OVER (PARTITION BY code ORDER BY date) AS rn, count(*) OVER (PARTITION BY code) AS n
      FROM clean WHERE close IS NOT NULL),
t AS (SELECT * FROM s WHERE rn > floor(n * CAST(0.8 AS DOUBLE)) AND p IS NOT NULL)
SELECT code, count(*) AS n_test, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse,
       avg(abs(y - p)) AS mae, avg(CASE WHEN y <> 0 THEN abs((y - p) / y) END) * 100 AS mape,
       count(*) FILTER (WHERE y = 0) AS mape_skipped,
       CASE WHEN var_pop(y) <> 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2
FROM t GROUP BY code"""

TRAILING_PERFORMANCE_SQL = f"""WITH bars AS ({CLEAN_PRICES_SQL}),
recent AS (SELECT code, date, close FROM bars WHERE close > 0
           QUALIFY row_number() OVER (PARTITION BY code ORDER BY date DESC) <= 250),
steps AS (SELECT *, close / lag(close) OVER w - 1 AS step, 1 - close / max(close) OVER w AS fall
          FROM recent WINDOW w AS (PARTITION BY code ORDER BY date))
SELECT code, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date,
       arg_max(close, date) / arg_min(close, date) - 1 AS total_return, stddev_samp(step) AS volatility,
       max(fall) AS max_drawdown
FROM steps GROUP BY code"""
