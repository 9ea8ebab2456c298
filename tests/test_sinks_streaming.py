import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quantpanel.plans import news, valuation
from quantpanel.schemas import HEADLINES, PRICE_FEEDS, VALUATIONS
from quantpanel.sources.tables import read_table
from quantpanel.streaming import jobs


def test_append_valuations_rerun_adds_no_duplicates(spark, small_dir, scratch):
    path = os.path.join(scratch, "valuations")
    ratios = valuation.run_valuation_ratios(spark, small_dir)
    valuation.append_valuations(spark, ratios, path)
    valuation.append_valuations(spark, ratios, path)
    stored = spark.read.schema(VALUATIONS).parquet(path)
    assert stored.count() == ratios.count()
    assert stored.groupBy("code", "as_of", "metric").count().where("count > 1").count() == 0


def test_backfill_overwrites_only_recomputed_dates(spark, small_dir, scratch):
    path = os.path.join(scratch, "valuations")
    back = valuation.run_valuation_backfill(spark, small_dir)
    valuation.replace_valuation_dates(back, path)
    dates = sorted(r[0] for r in back.select("as_of").distinct().collect())
    valuation.replace_valuation_dates(back.where(F.col("as_of") == dates[-1]), path)
    stored = spark.read.schema(VALUATIONS).parquet(path)
    assert stored.count() == back.count()


def _split_files(spark, source, schema, folder, parts):
    """Cut ``source`` into ``parts`` arrival batches in a scrambled order."""
    df = spark.read.schema(schema).parquet(source)
    os.makedirs(folder, exist_ok=True)
    pdf = df.toPandas().sample(frac=1.0, random_state=3)
    return [pdf.iloc[i::parts] for i in range(parts)]


def _write_chunk(chunk, folder, i):
    import pyarrow as pa
    table = pa.Table.from_pandas(chunk, preserve_index=False)
    pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"), coerce_timestamps="us",
                   allow_truncated_timestamps=True)


def test_headline_stream_restart_equals_batch(spark, small_dir, scratch):
    source = os.path.join(scratch, "arrivals")
    chunks = _split_files(spark, os.path.join(small_dir, "headlines.parquet"), HEADLINES, source, 4)
    table, ckpt = os.path.join(scratch, "news"), os.path.join(scratch, "ckpt")
    for i in range(2):
        _write_chunk(chunks[i], source, i)
    jobs.start_headline_dedupe_stream(spark, source, table, ckpt, max_files=1)
    for i in range(2, 4):  # the rest arrives after a stop; the query restarts from its checkpoint
        _write_chunk(chunks[i], source, i)
    jobs.start_headline_dedupe_stream(spark, source, table, ckpt, max_files=1)
    got = spark.read.schema(jobs.NEWS_TABLE).parquet(table).drop("bucket")
    exp = news.run_dedupe_headlines(spark, small_dir).drop("n_rows")
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0


def test_price_stream_keeps_newest_request(spark, odd_dir, scratch):
    source = os.path.join(scratch, "feeds")
    chunks = _split_files(spark, os.path.join(odd_dir, "price_feeds.parquet"), PRICE_FEEDS, source, 3)
    table, rejects, ckpt = (os.path.join(scratch, n) for n in ("bars", "rejects", "ckpt"))
    for i, chunk in enumerate(chunks):
        _write_chunk(chunk, source, i)
        jobs.start_price_bar_stream(spark, source, table, rejects, ckpt, max_files=1)
    got = spark.read.schema(jobs.LATEST_BARS).parquet(table).drop("month")
    batch = jobs.run_stream_price_bars(spark, odd_dir)
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0
    assert got.groupBy("code", "date").count().where("count > 1").count() == 0
    assert spark.read.parquet(rejects).count() == 1


def test_quarantine_and_scale_stats(spark, odd_dir, scratch):
    from quantpanel.operators.features import with_split
    from quantpanel.operators.scaling import inverse_min_max, min_max_scale
    from quantpanel.plans import panel
    from quantpanel.schemas import PRICES
    prices = read_table(spark, odd_dir, "prices")
    report = panel.quarantine_conflicts(prices, os.path.join(scratch, "quarantine"))
    stored = spark.read.schema(PRICES).parquet(os.path.join(scratch, "quarantine"))
    assert stored.count() == report.agg(F.sum("n_rows")).first()[0]
    cols = ["open", "high", "low", "close", "volume"]
    scaled, stats = min_max_scale(with_split(panel.load_clean_bars(spark, odd_dir)), cols)
    panel.store_scale_stats(stats, os.path.join(scratch, "stats"))
    kept = spark.read.parquet(os.path.join(scratch, "stats"))
    back = inverse_min_max(scaled.select("code", "date", *cols), kept, cols)
    clean = panel.load_clean_bars(spark, odd_dir).select("code", "date", *cols)
    joined = back.alias("b").join(clean.alias("c"), ["code", "date"])
    diff = joined.where(F.abs(F.col("b.close") - F.col("c.close")) > 1e-6 * F.abs(F.col("c.close")) + 1e-9)
    assert diff.count() == 0


def test_distinct_estimate_within_five_percent(spark, data_root):
    from quantpanel.functions import clean_title
    base = os.path.join(data_root, "sf0.01")
    est = news.run_headline_distinct_estimate(spark, base)
    exact = (read_table(spark, base, "headlines").where(F.col("title").isNotNull())
             .groupBy("field", F.substring("date", 1, 6).alias("month"))
             .agg(F.count_distinct(clean_title("title")).alias("exact")))
    joined = est.join(exact, ["field", "month"], "full")
    assert joined.where(F.col("estimate").isNull() | F.col("exact").isNull()).count() == 0
    assert joined.where(F.abs(F.col("estimate") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_feed_ingest_appends_bars_and_rejects_once(spark, odd_dir, scratch):
    from quantpanel.plans import feeds
    from quantpanel.schemas import PRICES
    raw = read_table(spark, odd_dir, "price_feeds")
    prices, rejects = os.path.join(scratch, "prices"), os.path.join(scratch, "rejects")
    feeds.ingest_price_feeds(spark, raw, prices, rejects)
    bars = feeds.run_ingest_price_feeds(spark, odd_dir)
    rejected = feeds.run_price_feed_rejects(spark, odd_dir).count()
    for _ in range(2):  # a rerun adds nothing
        assert spark.read.schema(PRICES).parquet(prices).count() == bars.count() > 0
        assert spark.read.parquet(rejects).count() == rejected
        feeds.ingest_price_feeds(spark, raw, prices, rejects)


def test_jobs_return_the_rows_they_stored(spark, odd_dir):
    from quantpanel.plans import feeds, panel
    jobs = {feeds.run_ingest_price_feeds: "price-feeds", feeds.run_upsert_price_bars: "current-bars",
            news.run_dedupe_headlines: "distinct-headlines", panel.run_price_key_conflicts: "quarantine"}
    for job, folder in jobs.items():
        files = job(spark, odd_dir).inputFiles()
        assert files and all(f"/{folder}/" in file for file in files), job
    assert any("/scale-ranges/" in file for file in panel.run_min_max_scale(spark, odd_dir).inputFiles())


def test_price_upsert_rerun_is_stable(spark, odd_dir, scratch):
    from quantpanel.plans import feeds
    from quantpanel.sources import feeds as fd
    bars = fd.feed_bars(fd.classify_feeds(read_table(spark, odd_dir, "price_feeds")))
    path = os.path.join(scratch, "latest")
    feeds.upsert_price_bars(spark, bars, path)
    first = spark.read.parquet(path)
    n = first.count()
    feeds.upsert_price_bars(spark, bars, path)
    again = spark.read.parquet(path)
    assert again.count() == n == bars.select("code", "date").distinct().count()
    assert again.groupBy("code", "date").count().where("count > 1").count() == 0


def test_news_page_ingest_writes_news_and_rejects(spark, odd_dir, scratch):
    pages = read_table(spark, odd_dir, "news_pages")
    news_path, rejects = os.path.join(scratch, "news"), os.path.join(scratch, "rejects")
    news.ingest_news_pages(spark, pages, news_path, rejects)
    assert spark.read.parquet(news_path).count() == news.run_ingest_news_pages(spark, odd_dir).count()
    assert spark.read.parquet(rejects).count() == pages.where("status <> 200").count()


def test_listing_page_stream_restart_equals_batch(spark, odd_dir, scratch):
    from quantpanel.schemas import NEWS_PAGES
    source = os.path.join(scratch, "pages")
    chunks = _split_files(spark, os.path.join(odd_dir, "news_pages.parquet"), NEWS_PAGES, source, 3)
    table, rejects, ckpt = (os.path.join(scratch, n) for n in ("news", "rejects", "ckpt"))
    _write_chunk(chunks[0], source, 0)
    jobs.start_news_page_stream(spark, source, table, rejects, ckpt, max_files=1)
    for i in (1, 2):  # later pages arrive after a stop; the restart resumes from the checkpoint
        _write_chunk(chunks[i], source, i)
    jobs.start_news_page_stream(spark, source, table, rejects, ckpt, max_files=1)
    got = spark.read.schema(jobs.NEWS_TABLE).parquet(table).drop("bucket")
    exp = news.run_ingest_news_pages(spark, odd_dir)
    assert got.count() == exp.count() and got.exceptAll(exp).count() == 0
    assert spark.read.parquet(rejects).count() == news.run_news_page_rejects(spark, odd_dir).count()


def test_greater_request_wins_at_equal_fetch_times(spark, scratch):
    from quantpanel.plans import feeds
    at, day = dt.datetime(2023, 6, 14), dt.date(2023, 6, 13)
    rows = [(request, "005930", "x", at, day, *[float(request)] * 5) for request in (20, 10)]
    schema = "request_id long, code string, name string, fetched_at timestamp, date date, open double, high double, low double, close double, volume double"
    for order in (rows, rows[::-1]):
        path = os.path.join(scratch, str(order[0][0]))
        for row in order:
            feeds.upsert_price_bars(spark, spark.createDataFrame([row], schema), path)
        assert [r["close"] for r in spark.read.parquet(path).collect()] == [20.0]
