"""Daily-chart responses: validation, rejection reasons and bar extraction.

Parsing stays in the JVM: items are pulled out with ``regexp_extract_all``
and checked with higher-order functions, so a malformed page becomes a
rejected request instead of a failed job, and nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_TAG = r"<item\b([^>]*)>"
DATA_ATTR = r"""data\s*=\s*"([^"]*)\""""
# One bar: yyyyMMdd date and five plain numbers (optional minus, digits, optional decimals).
BAR_PATTERN = r"^[0-9]{8}(\|-?[0-9]+(\.[0-9]+)?){5}$"
BAR_FIELDS = ["open", "high", "low", "close", "volume"]


def _item_data():
    attrs = F.regexp_extract_all(F.col("body"), F.lit(ITEM_TAG), 1)
    return F.transform(attrs, lambda a: F.regexp_extract(a, DATA_ATTR, 1))


def _valid_item(d):
    return d.rlike(BAR_PATTERN) & F.try_to_date(F.substring(d, 1, 8), "yyyyMMdd").isNotNull()


def classify_feeds(feeds: DataFrame) -> DataFrame:
    """Adds ``items`` (data attributes in page order) and ``reason`` (NULL when accepted).

    The first failing check names the reason: 'status', 'empty', 'truncated', 'bad_item'.
    """
    body = F.coalesce(F.col("body"), F.lit(""))
    reason = (F.when(F.col("status") != 200, "status")
              .when(body.rlike(r"^\s*$"), "empty")
              .when(~body.contains("</chartdata>"), "truncated")
              .when(~F.forall("items", _valid_item), "bad_item"))
    return feeds.withColumn("items", _item_data()).withColumn("reason", reason)


def feed_rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("request_id", "code", "fetched_at", "reason")


def feed_bars(classified: DataFrame) -> DataFrame:
    """One typed bar per item of every accepted request; repeats across requests stay."""
    ok = classified.where(F.col("reason").isNull()).select("request_id", "code", "name", "fetched_at",
                                                           F.explode("items").alias("item"))
    parts = F.split(F.col("item"), r"\|")
    return ok.select("request_id", "code", "name", "fetched_at",
                     F.to_date(parts[0], "yyyyMMdd").alias("date"),
                     *[parts[i + 1].cast("double").alias(c) for i, c in enumerate(BAR_FIELDS)])
