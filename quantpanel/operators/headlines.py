"""Headline cleaning, de-duplication and distinct counts.

Automated titles recur on many dates and one press holds a large share of all
rows, so the grouping keys can be very hot; every aggregate here is
decomposable (min, count, HyperLogLog sketch) and is combined on the map side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.functions.dates import yyyymmdd_to_date
from quantpanel.functions.text import clean_title
from quantpanel.schemas import NEWS_FIELDS


def clean_headlines(headlines: DataFrame) -> DataFrame:
    """Every stored row with its title cleaned; repeats stay."""
    return headlines.select("field", "date", "page", "pos", "press", "crawled_at",
                            clean_title("title").alias("title"))


def dedupe_headlines(headlines: DataFrame, with_counts: bool = True) -> DataFrame:
    """One row per (field, cleaned title) dated by its first appearance."""
    df = headlines.where(F.col("title").isNotNull()).select(
        "field", clean_title("title").alias("title"), yyyymmdd_to_date("date").alias("date"))
    aggs = [F.min("date").alias("date")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    return df.groupBy("field", "title").agg(*aggs)


def headline_daily_counts(headlines: DataFrame) -> DataFrame:
    """Exact distinct cleaned headlines and stored rows per field and day.

    Two-level aggregation: (field, day, title) first, which also collapses
    re-crawled copies of a hot title map-side, then (field, day).
    """
    df = headlines.where(F.col("title").isNotNull()).select(
        "field", yyyymmdd_to_date("date").alias("date"), clean_title("title").alias("title"))
    per_title = df.groupBy("field", "date", "title").agg(F.count(F.lit(1)).alias("n"))
    return per_title.groupBy("field", "date").agg(F.count(F.lit(1)).alias("n_titles"), F.sum("n").alias("n_rows"))


def headline_distinct_estimate(headlines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cleaned titles per field and month (HyperLogLog++).

    ``rsd`` is the relative standard deviation of each estimate.
    """
    df = headlines.where(F.col("title").isNotNull()).select(
        "field", F.substring("date", 1, 6).alias("month"), clean_title("title").alias("title"))
    return df.groupBy("field", "month").agg(F.approx_count_distinct("title", rsd).cast("double").alias("estimate"))


def term_trends(headlines: DataFrame, top: int = 20, months: int = 12) -> DataFrame:
    """The words per field and month that titles use far more than in the ``months`` before.

    Each distinct cleaned title counts once a month, and so does each word in it.
    ``expected`` is the number of titles with the word if its share had stayed as
    before; score = (n_titles - expected) / sqrt(expected + 1).  Months without any
    title in the months before are absent, and so are words that aren't used more.
    """
    day = yyyymmdd_to_date("date")
    titles = headlines.select("field", (F.year(day) * 12 + F.month(day)).alias("at"), F.date_format(day, "yyyyMM").alias("month"),
                              clean_title("title").alias("title")).where("title <> '' AND at IS NOT NULL").distinct()
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("at").rangeBetween(-months, -1)
    # At most one row per month in each window.
    totals = titles.groupBy("field", "at").agg(F.count("*").alias("total")).withColumn("total_before", F.sum("total").over(earlier("field")))
    words = titles.select("field", "at", "month", F.explode(F.array_distinct(F.split(F.lower("title"), " "))).alias("word"))
    used = words.groupBy("field", "word", "at", "month").agg(F.count("*").alias("n_titles")).withColumn(
        "before", F.coalesce(F.sum("n_titles").over(earlier("field", "word")), F.lit(0)))
    expected = F.col("total") * F.col("before") / F.col("total_before")
    scored = (used.join(totals.where("total_before > 0"), ["field", "at"]).withColumn("expected", expected)
              .withColumn("score", (F.col("n_titles") - F.col("expected")) / F.sqrt(F.col("expected") + 1)).where("score > 0"))
    best = Window.partitionBy("field", "month").orderBy(F.desc("score"), "word")
    return scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top).select(
        "field", "month", "position", "word", "n_titles", "expected", "score")


def field_names(spark, fields: dict | None = None) -> DataFrame:
    """The (field, field_id) map as a tiny table; its size is the number of fields."""
    items = list((fields or NEWS_FIELDS).items())
    return spark.createDataFrame(items, "field string, field_id int")


def field_name_expr(field_id_col: str = "field_id", fields: dict | None = None):
    """Field name for a numeric section id, as an inline CASE expression."""
    out = None
    for name, fid in (fields or NEWS_FIELDS).items():
        cond = F.col(field_id_col) == F.lit(fid)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def news_page_rejects(news_pages: DataFrame) -> DataFrame:
    """Listing pages whose fetch failed (status other than 200), one row per page."""
    return news_pages.where(F.col("status") != 200).select("request_id", "field_id", "date", "page", "status")


def news_request_grid(spark, news_pages: DataFrame, start: str = "2019-01-01", end: str = "2023-05-31",
                      fields: dict | None = None, pages: int = 29) -> DataFrame:
    """Every field x day x page of the range, flagged when a status-200 fetch exists.

    Days come from ``spark.range`` (spread over tasks); fields and pages are
    generated per day with ``explode`` of constant arrays, so there is no
    cross join.  The fetched flag is a left join on the full page key against
    the distinct successful fetches.
    """
    from quantpanel.operators.calendar import date_range
    items = list((fields or NEWS_FIELDS).items())
    field_arr = F.array(*[F.struct(F.lit(n).alias("field"), F.lit(i).alias("field_id")) for n, i in items])
    grid = (date_range(spark, start, end)
            .select(F.date_format("date", "yyyyMMdd").alias("date"), F.explode(field_arr).alias("f"))
            .select("f.field", "f.field_id", "date", F.explode(F.sequence(F.lit(1), F.lit(pages))).alias("page")))
    done = (news_pages.where(F.col("status") == 200).select("field_id", "date", "page").distinct()
            .withColumn("fetched", F.lit(True)))
    return (grid.join(done, ["field_id", "date", "page"], "left")
            .select("field", "field_id", "date", "page", F.coalesce("fetched", F.lit(False)).alias("fetched")))
