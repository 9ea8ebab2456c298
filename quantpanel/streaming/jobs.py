"""Streaming versions of the price-feed, headline, listing-page and valuation jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quantpanel.functions.dates import yyyymmdd_to_date
from quantpanel.functions.text import clean_title
from quantpanel.operators.valuation import valuation_ratios
from quantpanel.plans.news import distinct_page_headlines, rejected_pages
from quantpanel.plans.statement_pages import COMPLETE, long_statements, newest_per_code, parse_rejects
from quantpanel.schemas import HEADLINES, NEWS_PAGES, PRICE_FEEDS, STATEMENT_PAGES, STATEMENTS, table_schema, D, DT, L, S, TS, I
from quantpanel.session import ensure_checkpoint_dir, run_dir
from quantpanel.sources import feeds as fd
from quantpanel.sources.pages import extract_headlines, parse_statement_pages
from quantpanel.sources.responses import read_responses, store_responses, stream_responses
from quantpanel.sources.sinks import append_new, merge_into, with_bucket
from quantpanel.sources.tables import read_table, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

LATEST_BARS = table_schema(("code", S), ("date", DT), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D),
                      ("fetched_at", TS), ("request_id", L), ("month", S))
NEWS_TABLE = table_schema(("field", S), ("title", S), ("date", DT), ("bucket", I))
#: One row per company: its newest accepted page and the ratios that follow from it.
COMPANY_RATIOS = table_schema(("code", S), ("fetched_at", TS), ("request_id", L),
                              ("ratios", ArrayType(table_schema(("as_of", DT), ("metric", S), ("value", D)))), ("bucket", I))


def _prepare(spark: SparkSession) -> None:
    ensure_checkpoint_dir(spark)
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _source(spark, path, schema, max_files):
    """A folder of arriving Parquet files; a single stored file is read through its folder."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(writer, available_now: bool, spark: SparkSession | None = None):
    """Start a query; its stateful operators get at most two partitions per core.

    The number of state partitions is fixed when a query first starts (it is
    kept in the checkpoint), so the session setting is lowered only while the
    query starts and restored right after.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer
    if spark is None:
        query = writer.start()
    else:
        key = "spark.sql.shuffle.partitions"
        before = spark.conf.get(key)
        spark.conf.set(key, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
        try:
            query = writer.start()
        finally:
            spark.conf.set(key, before)
    if available_now:
        query.awaitTermination()
    return query


def start_price_bar_stream(spark: SparkSession, source: str, table: str, rejects: str, checkpoint: str,
                           max_files: int | None = None, available_now: bool = True):
    """Keep, per (code, date), the bar of the most recent accepted request.

    Order is (fetched_at, request_id); an older version arriving late never
    replaces a newer one, because the state keeps the maximum.  Returns the
    two streaming queries (bars, rejects).
    """
    _prepare(spark)
    classified = fd.classify_feeds(_source(spark, source, PRICE_FEEDS, max_files))
    rejects_q = _run(fd.feed_rejects(classified).writeStream.format("parquet").option("path", rejects)
                     .option("checkpointLocation", os.path.join(checkpoint, "rejects")), available_now)
    bars = fd.feed_bars(classified)
    order = F.struct("fetched_at", "request_id")
    payload = F.struct(*fd.BAR_FIELDS, "fetched_at", "request_id")
    latest = (bars.groupBy("code", "date").agg(F.max_by(payload, order).alias("b"))
              .select("code", "date", *[F.col(f"b.{c}").alias(c) for c in fd.BAR_FIELDS + ["fetched_at", "request_id"]]))

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        # month partitions: new bars touch only the recent months of the table
        monthly = batch.withColumn("month", F.date_format("date", "yyyy-MM"))
        merge_into(batch.sparkSession, monthly, table, LATEST_BARS, ["code", "date"], ["month"],
                   order_by=[F.col("fetched_at").desc(), F.col("request_id").desc()])

    bars_q = _run(latest.writeStream.outputMode("update").foreachBatch(upsert)
                  .option("checkpointLocation", os.path.join(checkpoint, "bars")), available_now, spark)
    return bars_q, rejects_q


def _earliest_upsert(table):
    def upsert(batch: DataFrame, _batch_id: int) -> None:
        merge_into(batch.sparkSession, with_bucket(batch, ["field", "title"]), table, NEWS_TABLE,
                   ["field", "title"], ["bucket"], order_by=[F.col("date").asc()])
    return upsert


def start_headline_dedupe_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                                 max_files: int | None = None, available_now: bool = True):
    """Keep one row per (field, cleaned title) with the earliest date; no row is late."""
    _prepare(spark)
    rows = _source(spark, source, HEADLINES, max_files).where(F.col("title").isNotNull())
    keyed = rows.select("field", clean_title("title").alias("title"), yyyymmdd_to_date("date").alias("date"))
    earliest = keyed.groupBy("field", "title").agg(F.min("date").alias("date"))
    return _run(earliest.writeStream.outputMode("update").foreachBatch(_earliest_upsert(table))
                .option("checkpointLocation", os.path.join(checkpoint, "news")), available_now, spark)


def start_news_page_stream(spark: SparkSession, source: str, table: str, rejects: str, checkpoint: str,
                           max_files: int | None = None, available_now: bool = True):
    """Listing pages to distinct cleaned headlines; pages that add none go to a rejects sink with the reason."""
    _prepare(spark)
    pages = _source(spark, source, NEWS_PAGES, max_files)
    rejects_q = _run(rejected_pages(pages).writeStream.format("parquet").option("path", rejects)
                     .option("checkpointLocation", os.path.join(checkpoint, "rejects")), available_now)
    earliest = distinct_page_headlines(extract_headlines(pages.where(F.col("status") == 200)))
    news_q = _run(earliest.writeStream.outputMode("update").foreachBatch(_earliest_upsert(table))
                  .option("checkpointLocation", os.path.join(checkpoint, "news")), available_now, spark)
    return news_q, rejects_q


def page_ratios(parsed: DataFrame, tickers: DataFrame) -> DataFrame:
    """The newest accepted page of each code in ``parsed``, with the ratios of its own figures.

    ``ratios`` is null if the page gives none.
    """
    newest = newest_per_code(parsed.where("status = 200").where(COMPLETE))
    ratios = valuation_ratios(long_statements(newest).select(*STATEMENTS.fieldNames()), tickers)
    each = ratios.groupBy("code").agg(F.collect_list(F.struct("as_of", "metric", "value")).alias("ratios"))  # four at most
    return newest.select("code", "fetched_at", "request_id").join(each, "code", "left")


def start_valuation_stream(spark: SparkSession, source: str, tickers: DataFrame, table: str, rejects: str, checkpoint: str,
                           max_files: int | None = None, available_now: bool = True):
    """Keep each company's valuation ratios at the newest snapshot of ``tickers`` current while statement pages arrive.

    A page holds all figures that count for its company, so the table's row for
    the company is replaced as a whole, and only by a page fetched later (at
    equal times, by the greater request_id).  Order and size of batches, repeated
    pages and restarts therefore don't change the result.  Rejected pages are
    recorded once each.
    """
    _prepare(spark)
    latest = [F.col("fetched_at").desc(), F.col("request_id").desc()]

    def update(batch: DataFrame, _batch_id: int) -> None:
        parsed = parse_statement_pages(batch).checkpoint(eager=True)
        append_new(parse_rejects(parsed).dropDuplicates(["request_id"]), rejects, ["request_id"])
        merge_into(batch.sparkSession, with_bucket(page_ratios(parsed, tickers), ["code"], buckets=8), table, COMPANY_RATIOS,
                   ["code"], ["bucket"], order_by=latest)

    return _run(_source(spark, source, STATEMENT_PAGES, max_files).writeStream.foreachBatch(update)
                .option("checkpointLocation", checkpoint), available_now)


def read_company_ratios(spark: SparkSession, table: str) -> DataFrame:
    """The table of :func:`start_valuation_stream` with one row for each ratio."""
    return spark.read.schema(COMPANY_RATIOS).parquet(table).select("code", F.inline("ratios"), "fetched_at")


def run_stream_valuation_ratios(spark, base_dir):
    """Stream the statement pages to completion and return the ratios they end in."""
    out = run_dir(spark, "stream_valuation_ratios")
    start_valuation_stream(spark, table_path(base_dir, "statement_pages"), read_table(spark, base_dir, "tickers"),
                           f"{out}/valuations", f"{out}/rejects", f"{out}/checkpoint")
    return read_company_ratios(spark, f"{out}/valuations")


def start_response_stream(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None,
                          available_now: bool = True):
    """Rebuild a ``price_feeds`` table from stored response files and go on with files that are added."""
    _prepare(spark)
    return _run(stream_responses(spark, source, max_files).writeStream.format("parquet").option("path", table)
                .option("checkpointLocation", checkpoint), available_now)


def run_reload_price_responses(spark, base_dir):
    """Keep all chart responses as files, rebuild the table from them by a stream, and return the files' rows."""
    out = run_dir(spark, "responses")
    store_responses(read_table(spark, base_dir, "price_feeds"), f"{out}/files")
    start_response_stream(spark, f"{out}/files", f"{out}/price_feeds", f"{out}/checkpoint")
    return read_responses(spark, f"{out}/files")


def run_stream_price_bars(spark, base_dir):
    """Streams the price_feeds table to completion and returns the latest-bar table."""
    out = run_dir(spark, "stream_price_bars")
    table = os.path.join(out, "latest_bars")
    start_price_bar_stream(spark, table_path(base_dir, "price_feeds"), table, os.path.join(out, "rejects"),
                           os.path.join(out, "checkpoint"))
    return spark.read.schema(LATEST_BARS).parquet(table).drop("month")


def run_stream_headline_dedupe(spark, base_dir):
    out = run_dir(spark, "stream_headline_dedupe")
    table = os.path.join(out, "news")
    start_headline_dedupe_stream(spark, table_path(base_dir, "headlines"), table, os.path.join(out, "checkpoint"))
    return spark.read.schema(NEWS_TABLE).parquet(table).drop("bucket")


def run_stream_news_ingest(spark, base_dir):
    out = run_dir(spark, "stream_news_ingest")
    table = os.path.join(out, "news")
    start_news_page_stream(spark, table_path(base_dir, "news_pages"), table, os.path.join(out, "rejects"),
                           os.path.join(out, "checkpoint"))
    return spark.read.schema(NEWS_TABLE).parquet(table).drop("bucket")


# ---------------------------------------------------------------- the same results in SQL

def _stream_sql():
    from quantpanel.plans.feeds import FEED_BARS_CTE
    from quantpanel.plans.news import CLEAN_TITLE_SQL
    bars = f"""WITH {FEED_BARS_CTE}
SELECT code, date, open, high, low, close, volume, fetched_at, request_id FROM (
  SELECT *, row_number() OVER (PARTITION BY code, date ORDER BY fetched_at DESC, request_id DESC) AS r FROM bars) t
WHERE r = 1"""
    news = f"""
SELECT field, title, min(CAST(try_strptime(date, '%Y%m%d') AS DATE)) AS date
FROM (SELECT field, date, {CLEAN_TITLE_SQL} AS title FROM headlines WHERE title IS NOT NULL) t
GROUP BY field, title"""
    return bars, news


STREAM_PRICE_BARS_SQL, STREAM_HEADLINE_DEDUPE_SQL = _stream_sql()
RELOAD_PRICE_RESPONSES_SQL = "SELECT * FROM price_feeds"
