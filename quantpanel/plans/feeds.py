"""Price-feed ingestion: typed bars, rejects, and the merge into stored prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.functions.numeric import finite_or_null
from quantpanel.schemas import D, DT, L, S, TS, table_schema
from quantpanel.session import ensure_checkpoint_dir, run_dir
from quantpanel.sources import feeds as fd
from quantpanel.sources.sinks import append_new, merge_into
from quantpanel.sources.tables import read_table

UPSERTED = ["code", "date", "name", "open", "high", "low", "close", "volume", "marketcap", "updated_at"]


#: Stored prices with the request that a bar came from.
FETCHED = table_schema(("code", S), ("name", S), ("date", DT), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D),
                       ("marketcap", D), ("loaded_at", TS), ("request_id", L))
#: Current bars, stored by month.
CURRENT = table_schema(("code", S), ("date", DT), ("name", S), ("open", D), ("high", D), ("low", D), ("close", D),
                       ("volume", D), ("marketcap", D), ("updated_at", TS), ("request_id", L), ("month", S))


def run_ingest_price_feeds(spark, base_dir):
    """Bars of accepted requests, appended to a prices table with the rejected requests beside it."""
    out = run_dir(spark, "price-feeds")
    ingest_price_feeds(spark, read_table(spark, base_dir, "price_feeds"), f"{out}/prices", f"{out}/rejects")
    return spark.read.schema(FETCHED).parquet(f"{out}/prices").select(
        "request_id", "code", "name", F.col("loaded_at").alias("fetched_at"), "date", *fd.BAR_FIELDS)


def run_price_feed_rejects(spark, base_dir):
    return fd.feed_rejects(fd.classify_feeds(read_table(spark, base_dir, "price_feeds")))


def latest_bars(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per (code, date) over stored rows and fetched bars: the latest stamp wins.

    Stored rows are stamped with ``loaded_at``, fetched bars with
    ``fetched_at``; equal feed stamps go to the greater request id.  A single
    partial-aggregating ``max_by`` per key, so hot keys combine map-side.
    """
    stored = prices.select("code", "date", "name", *fd.BAR_FIELDS, "marketcap",
                           F.col("loaded_at").alias("stamp"), F.lit(None).cast("bigint").alias("request_id"))
    fetched = bars.select("code", "date", "name", *fd.BAR_FIELDS, F.lit(None).cast("double").alias("marketcap"),
                          F.col("fetched_at").alias("stamp"), "request_id")
    both = stored.unionByName(fetched)
    order = F.struct("stamp", F.coalesce("request_id", F.lit(-1)).alias("rid"))
    payload = F.struct("name", *fd.BAR_FIELDS, "marketcap", "stamp")
    win = both.groupBy("code", "date").agg(F.max_by(payload, order).alias("w"), F.max(order).alias("o"))
    return win.select("code", "date", F.col("w.name").alias("name"),
                      *[finite_or_null(F.col(f"w.{c}")).alias(c) for c in fd.BAR_FIELDS + ["marketcap"]],
                      F.col("w.stamp").alias("updated_at"), F.nullif("o.rid", F.lit(-1)).alias("request_id"))


def run_upsert_price_bars(spark, base_dir):
    """Stored prices and fetched bars merged into a table of current bars, with the rejected requests beside it."""
    out = run_dir(spark, "current-bars")
    feeds = fd.classify_feeds(read_table(spark, base_dir, "price_feeds"))
    append_new(fd.feed_rejects(feeds), f"{out}/rejects", ["request_id"])
    merge_bars(spark, latest_bars(read_table(spark, base_dir, "prices"), fd.feed_bars(feeds)), f"{out}/bars")
    return spark.read.schema(CURRENT).parquet(f"{out}/bars").select(*UPSERTED)


def ingest_price_feeds(spark: SparkSession, feeds: DataFrame, prices_path: str, rejects_path: str) -> None:
    """Append accepted bars to the prices table and rejected requests to the rejects table.

    Requests that a table holds already are left out, so a rerun adds nothing.
    The parse is materialised once (checkpointed) so both writes read it.
    """
    ensure_checkpoint_dir(spark)
    classified = fd.classify_feeds(feeds).select("request_id", "code", "name", "fetched_at", "items",
                                                 "reason").checkpoint(eager=True)
    append_new(fd.feed_rejects(classified), rejects_path, ["request_id"])
    bars = fd.feed_bars(classified)
    append_new(bars.select("code", "name", "date", *fd.BAR_FIELDS, F.lit(None).cast("double").alias("marketcap"),
                           F.col("fetched_at").alias("loaded_at"), "request_id"), prices_path, ["request_id"])


def upsert_price_bars(spark: SparkSession, bars: DataFrame, table_path: str) -> None:
    """Merge fetched bars into a stored price table partitioned by month.

    Only months touched by the new bars are rewritten; rerunning with the
    same bars leaves the table unchanged, so a restart adds no duplicate key.
    The latest fetch of a bar wins, at equal times the greater request_id.
    """
    merge_bars(spark, bars.select("code", "date", "name", *fd.BAR_FIELDS, F.lit(None).cast("double").alias("marketcap"),
                                  F.col("fetched_at").alias("updated_at"), "request_id"), table_path)


def merge_bars(spark: SparkSession, bars: DataFrame, table_path: str) -> None:
    """Merge bars with their ``updated_at`` and ``request_id`` (null for stored prices) as :func:`upsert_price_bars` does."""
    merge_into(spark, bars.withColumn("month", F.date_format("date", "yyyy-MM")), table_path, CURRENT, ["code", "date"], ["month"],
               order_by=[F.col("updated_at").desc(), F.col("request_id").desc_nulls_last()])


# ---------------------------------------------------------------- the same results in SQL

FEED_CLASSIFY_CTE = r"""items AS (
  SELECT *, list_transform(regexp_extract_all(coalesce(body, ''), '<item\b([^>]*)>', 1),
                           lambda a: regexp_extract(a, 'data\s*=\s*"([^"]*)"', 1)) AS items
  FROM price_feeds),
cls AS (
  SELECT *, CASE WHEN status <> 200 THEN 'status'
                 WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'empty'
                 WHEN NOT contains(coalesce(body, ''), '</chartdata>') THEN 'truncated'
                 WHEN NOT coalesce(list_bool_and(list_transform(items,
                        lambda d: regexp_full_match(d, '[0-9]{8}(\|-?[0-9]+(\.[0-9]+)?){5}')
                             AND try_strptime(substr(d, 1, 8), '%Y%m%d') IS NOT NULL)), true) THEN 'bad_item'
            END AS reason
  FROM items)"""

PRICE_FEED_REJECTS_SQL = f"WITH {FEED_CLASSIFY_CTE} SELECT request_id, code, fetched_at, reason FROM cls WHERE reason IS NOT NULL"

FEED_BARS_CTE = FEED_CLASSIFY_CTE + r""",
bars AS (
  SELECT request_id, code, name, fetched_at, CAST(strptime(split_part(item, '|', 1), '%Y%m%d') AS DATE) AS date,
         CAST(split_part(item, '|', 2) AS DOUBLE) AS open, CAST(split_part(item, '|', 3) AS DOUBLE) AS high,
         CAST(split_part(item, '|', 4) AS DOUBLE) AS low, CAST(split_part(item, '|', 5) AS DOUBLE) AS close,
         CAST(split_part(item, '|', 6) AS DOUBLE) AS volume
  FROM (SELECT *, unnest(items) AS item FROM cls WHERE reason IS NULL) x)"""

INGEST_PRICE_FEEDS_SQL = f"WITH {FEED_BARS_CTE} SELECT * FROM bars"

UPSERT_PRICE_BARS_SQL = f"""WITH {FEED_BARS_CTE},
cand AS (SELECT code, date, name, open, high, low, close, volume, marketcap, loaded_at AS stamp, -1 AS rid FROM prices
         UNION ALL
         SELECT code, date, name, open, high, low, close, volume, NULL, fetched_at, request_id FROM bars)
SELECT code, date, name, CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(close) THEN close END AS close,
       CASE WHEN isfinite(volume) THEN volume END AS volume,
       CASE WHEN isfinite(marketcap) THEN marketcap END AS marketcap, stamp AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY code, date ORDER BY stamp DESC, rid DESC) AS r FROM cand) t
WHERE r = 1"""
