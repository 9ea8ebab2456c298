"""Daily price bars: current version per ticker-day, conflicts and listings.

Raw ``prices`` rows are appended by loader runs, so one ticker-day may be held
several times.  Everything downstream reads the clean bars: one row per
(code, date), the most recently loaded version, with non-finite values NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.functions.numeric import finite_or_null
from quantpanel.functions.text import strip_ws

BAR_VALUES = ["open", "high", "low", "close", "volume", "marketcap"]
OHLCV = ["open", "high", "low", "close", "volume"]


def clean_prices(prices: DataFrame) -> DataFrame:
    """One current bar per (code, date): the row with the latest ``loaded_at``.

    A hash aggregate with a map-side partial ``max_by`` keeps the shuffle at
    one row per key and input partition, however many times a key was loaded.
    Rows that tie on ``loaded_at`` are identical copies.
    """
    payload = F.struct("name", *BAR_VALUES)
    latest = prices.groupBy("code", "date").agg(F.max_by(payload, "loaded_at").alias("bar"))
    return latest.select("code", F.col("bar.name").alias("name"), "date",
                         *[finite_or_null(F.col(f"bar.{c}")).alias(c) for c in BAR_VALUES])


def price_key_conflicts(prices: DataFrame) -> DataFrame:
    """Ticker-days stored more than once, with the number of differing versions.

    Two-level aggregation: versions (NaN equals NaN, NULL equals NULL, as in
    grouping) are counted per key after a first grouping by key and values.
    """
    versions = (prices.groupBy("code", "date", *OHLCV)
                .agg(F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")))
    return (versions.groupBy("code", "date")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                 F.min("lo").alias("first_loaded"), F.max("hi").alias("last_loaded"))
            .where(F.col("n_rows") > 1))


def conflicting_rows(prices: DataFrame, conflicts: DataFrame) -> DataFrame:
    """The stored rows behind each conflicting key, for a quarantine table."""
    return prices.join(conflicts.select("code", "date"), ["code", "date"], "left_semi")


def series_list(prices: DataFrame) -> DataFrame:
    """Each (code, name) pair ever stored with its first and last date."""
    return (prices.groupBy("code", "name")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def namesake_codes(tickers: DataFrame) -> DataFrame:
    """Trimmed names carried by two or more distinct codes."""
    pairs = tickers.select(strip_ws("name").alias("name"), "code").distinct()
    return (pairs.groupBy("name")
            .agg(F.sort_array(F.collect_list("code")).alias("codes"), F.count(F.lit(1)).cast("int").alias("n_codes"))
            .where(F.col("n_codes") >= 2))


def price_request_list(tickers: DataFrame, bars: int = 1102) -> DataFrame:
    """One chart request per distinct code, named as in its newest snapshot."""
    return (tickers.groupBy("code").agg(F.max_by(strip_ws("name"), "as_of").alias("name"))
            .withColumn("count", F.lit(bars).cast("int")))


def series_profile(clean: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Bar count, date range, non-null counts and 80/20 split sizes per code."""
    n = F.count(F.lit(1))
    prof = clean.groupBy("code").agg(
        n.alias("n_bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        *[F.count(c).alias(f"nn_{c}") for c in BAR_VALUES])
    n_train = F.floor(F.col("n_bars") * F.lit(train_fraction)).cast("bigint")
    return prof.withColumn("n_train", n_train).withColumn("n_test", F.col("n_bars") - F.col("n_train"))


def bar_order(partition: list[str] | None = None) -> Window:
    return Window.partitionBy(*(partition or ["code"])).orderBy("date")


def first_bars(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` earliest bars of every code (a per-group limit, not a global sort)."""
    rn = F.row_number().over(bar_order())
    return (clean.withColumn("rn", rn).where(F.col("rn") <= k)
            .select("code", "date", "rn", *OHLCV))


def trailing_performance(clean: DataFrame, k: int = 250) -> DataFrame:
    """Return, volatility and worst fall of each code over its last ``k`` bars with a close above 0.

    volatility is the sample deviation of the bar-to-bar returns, null with
    fewer than two; max_drawdown is the greatest fall from the highest close so far.
    """
    series = Window.partitionBy("code")
    last = (clean.where("close > 0").withColumn("_back", F.row_number().over(series.orderBy(F.desc("date"))))
            .where(F.col("_back") <= k))
    step = F.col("close") / F.lag("close").over(series.orderBy("date")) - 1
    peak = F.max("close").over(series.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return last.withColumns({"_step": step, "_fall": 1 - F.col("close") / peak}).groupBy("code").agg(
        F.count("*").alias("n_bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        (F.max_by("close", "date") / F.min_by("close", "date") - 1).alias("total_return"),
        F.stddev_samp("_step").alias("volatility"), F.max("_fall").alias("max_drawdown"))
