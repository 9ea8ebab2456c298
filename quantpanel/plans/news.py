"""Headline jobs: listing-page extraction, cleaning, de-duplication, request grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.functions.dates import yyyymmdd_to_date
from quantpanel.functions.text import clean_title
from quantpanel.operators import headlines as hl
from quantpanel.operators.mentions import news_price_reaction
from quantpanel.operators.valuation import latest_common_snapshot
from quantpanel.plans.panel import CLEAN_PRICES_SQL, load_clean_bars
from quantpanel.plans.valuation import LATEST_COMMON_SNAPSHOT_SQL
from quantpanel.session import run_dir
from quantpanel.sources.pages import extract_headlines
from quantpanel.sources.sinks import append_new, write_table
from quantpanel.sources.tables import read_table


def accepted_pages(news_pages: DataFrame) -> DataFrame:
    return news_pages.where(F.col("status") == 200)


def run_extract_headlines(spark, base_dir):
    return extract_headlines(accepted_pages(read_table(spark, base_dir, "news_pages")))


def distinct_page_headlines(titles: DataFrame) -> DataFrame:
    """(field, cleaned title) with the earliest page date, from extracted link texts."""
    named = titles.select(hl.field_name_expr("field_id").alias("field"), clean_title("title").alias("title"),
                          yyyymmdd_to_date("date").alias("date"))
    return named.where(F.col("field").isNotNull()).groupBy("field", "title").agg(F.min("date").alias("date"))


def run_ingest_news_pages(spark, base_dir):
    """Distinct headlines of the stored listing pages, written to a news table with the rejected pages beside it."""
    out = run_dir(spark, "news")
    ingest_news_pages(spark, read_table(spark, base_dir, "news_pages"), f"{out}/news", f"{out}/rejects")
    return spark.read.parquet(f"{out}/news")


def run_news_page_rejects(spark, base_dir):
    return hl.news_page_rejects(read_table(spark, base_dir, "news_pages"))


def run_clean_headlines(spark, base_dir):
    return hl.clean_headlines(read_table(spark, base_dir, "headlines"))


def run_dedupe_headlines(spark, base_dir):
    """Distinct headlines with their first day, written to a news table."""
    found, path = hl.dedupe_headlines(read_table(spark, base_dir, "headlines")), run_dir(spark, "distinct-headlines")
    write_table(found, path)
    return spark.read.schema(found.schema).parquet(path)


def run_headline_distinct_estimate(spark, base_dir):
    return hl.headline_distinct_estimate(read_table(spark, base_dir, "headlines"))


def run_headline_daily_counts(spark, base_dir):
    return hl.headline_daily_counts(read_table(spark, base_dir, "headlines"))


def run_headline_term_trends(spark, base_dir):
    """The 20 words of each field and month that stand out most against the year before."""
    return hl.term_trends(read_table(spark, base_dir, "headlines"))


def run_news_price_reaction(spark, base_dir):
    """Days on which headlines name a listed company, with the change in its share price around them."""
    companies = latest_common_snapshot(read_table(spark, base_dir, "tickers")).where("market IS NOT NULL")
    return news_price_reaction(read_table(spark, base_dir, "headlines"), companies, load_clean_bars(spark, base_dir))


def run_news_request_grid(spark, base_dir):
    return hl.news_request_grid(spark, read_table(spark, base_dir, "news_pages"))


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages that add no headlines, with the reason: the fetch failed, or the section has no name."""
    unnamed = accepted_pages(pages).where(hl.field_name_expr("field_id").isNull()).select("request_id", "field_id", "date", "page", "status")
    return (hl.news_page_rejects(pages).withColumn("reason", F.lit("fetch failed"))
            .unionByName(unnamed.withColumn("reason", F.lit("unknown section"))))


def ingest_news_pages(spark: SparkSession, pages: DataFrame, news_path: str, rejects_path: str) -> None:
    """Add rejected pages to the rejects table, once each, and write the distinct headlines to the news table."""
    append_new(rejected_pages(pages), rejects_path, ["request_id"])
    write_table(distinct_page_headlines(extract_headlines(accepted_pages(pages))), news_path)


def store_news(news: DataFrame, news_path: str) -> None:
    """Replace the news table."""
    write_table(news.select("field", "title", "date"), news_path)


# ---------------------------------------------------------------- the same results in SQL

WS = (r"\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
      r"\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}")
CLEAN_TITLE_SQL = ("trim(regexp_replace(regexp_replace(title, '\\n|[^\\x{3131}-\\x{314E}\\x{314F}-\\x{3163}"
                   "\\x{AC00}-\\x{D7A3}a-zA-Z0-9" + WS + "]', '', 'g'), '[" + WS + "]+', ' ', 'g'))")

CLEAN_HEADLINES_SQL = f"SELECT field, date, page, pos, press, crawled_at, {CLEAN_TITLE_SQL} AS title FROM headlines"

DEDUPE_HEADLINES_SQL = f"""
SELECT field, title, min(CAST(try_strptime(date, '%Y%m%d') AS DATE)) AS date, count(*) AS n_rows
FROM (SELECT field, date, {CLEAN_TITLE_SQL} AS title FROM headlines WHERE title IS NOT NULL) t
GROUP BY field, title"""

NEWS_PAGE_REJECTS_SQL = "SELECT request_id, field_id, date, page, status FROM news_pages WHERE status <> 200"

NEWS_REQUEST_GRID_SQL = """
WITH f(field, field_id) AS (VALUES ('금융', 259), ('증권', 258), ('산업/재계', 261), ('중기/벤처', 771),
                                   ('부동산', 260), ('글로벌 경제', 262), ('생활경제', 310), ('경제일반', 263)),
d AS (SELECT strftime(CAST(unnest(generate_series(DATE '2019-01-01', DATE '2023-05-31', INTERVAL 1 DAY)) AS DATE),
                      '%Y%m%d') AS date),
p AS (SELECT CAST(unnest(generate_series(1, 29)) AS INTEGER) AS page),
done AS (SELECT DISTINCT field_id, date, page FROM news_pages WHERE status = 200)
SELECT f.field, CAST(f.field_id AS INTEGER) AS field_id, d.date, p.page, done.field_id IS NOT NULL AS fetched
FROM f, d, p LEFT JOIN done ON done.field_id = f.field_id AND done.date = d.date AND done.page = p.page"""

HEADLINE_DAILY_COUNTS_SQL = f"""
SELECT field, date, count(*) AS n_titles, sum(n) AS n_rows
FROM (SELECT field, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date, {CLEAN_TITLE_SQL} AS title, count(*) AS n
      FROM headlines WHERE title IS NOT NULL GROUP BY ALL) t
GROUP BY field, date"""

NEWS_PRICE_REACTION_SQL = f"""WITH bars AS ({CLEAN_PRICES_SQL}),
names AS (SELECT code, {CLEAN_TITLE_SQL.replace('title', 'name')} AS name FROM ({LATEST_COMMON_SNAPSHOT_SQL}) s WHERE market IS NOT NULL),
titles AS (SELECT DISTINCT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date, {CLEAN_TITLE_SQL} AS title FROM headlines WHERE title IS NOT NULL),
named AS (SELECT code, date, count(DISTINCT title) AS n_headlines
          FROM titles JOIN names ON name <> '' AND contains(' ' || title, ' ' || name) WHERE date IS NOT NULL GROUP BY code, date),
closes AS (SELECT *, (SELECT arg_max(close, b.date) FROM bars b WHERE b.code = n.code AND b.date < n.date AND close IS NOT NULL) AS close_before,
                  (SELECT arg_min(close, b.date) FROM bars b WHERE b.code = n.code AND b.date >= n.date AND close IS NOT NULL) AS close_after
           FROM named n)
SELECT code, date, n_headlines, close_before, close_after,
       CASE WHEN close_before <> 0 THEN close_after / close_before - 1 END AS change FROM closes"""

HEADLINE_TERM_TRENDS_SQL = f"""WITH titles AS (
  SELECT DISTINCT field, CAST(date_trunc('month', try_strptime(date, '%Y%m%d')) AS DATE) AS m, {CLEAN_TITLE_SQL} AS title
  FROM headlines WHERE title IS NOT NULL AND try_strptime(date, '%Y%m%d') IS NOT NULL),
totals AS (SELECT field, m, count(*) AS total FROM titles WHERE title <> '' GROUP BY field, m),
used AS (SELECT field, m, word, count(*) AS n FROM
           (SELECT field, m, unnest(list_distinct(string_split(lower(title), ' '))) AS word FROM titles WHERE title <> '') w GROUP BY field, m, word),
summed AS (SELECT field, m, word, n, total,
             (SELECT sum(total) FROM totals b WHERE b.field = u.field AND b.m < u.m AND b.m >= u.m - INTERVAL 12 MONTH) AS total_before,
             coalesce(sum(n) OVER (PARTITION BY field, word ORDER BY m RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING), 0) AS before
           FROM used u JOIN totals t USING (field, m)),
scored AS (SELECT *, total * before / total_before AS expected FROM summed WHERE total_before > 0),
ranked AS (SELECT *, (n - expected) / sqrt(expected + 1) AS score FROM scored)
SELECT field, strftime(m, '%Y%m') AS month, CAST(row_number() OVER (PARTITION BY field, m ORDER BY score DESC, word) AS INTEGER) AS position,
       word, n AS n_titles, expected, score
FROM ranked WHERE score > 0 QUALIFY row_number() OVER (PARTITION BY field, m ORDER BY score DESC, word) <= 20"""
