"""Raw chart responses kept as files, so that bars can be rebuilt without fetching again.

A file holds many responses, one JSON object in each line, which keeps every
character of a page and can be read by other tools.  Files lie in one folder
per day of fetching, such as ``day=2023-06-12``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quantpanel.schemas import PRICE_FEEDS
from quantpanel.sources.sinks import table_exists

#: Times to the microsecond; a damaged line stops the job instead of becoming a row of nulls.
JSON_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "mode": "FAILFAST", "encoding": "UTF-8"}
RESPONSE_FILES = StructType([*PRICE_FEEDS, StructField("day", StringType())])


def store_responses(responses: DataFrame, path: str, per_file: int = 20_000) -> None:
    """Add responses to the folder ``path``; requests that it already holds are left as they are.

    Only the days of the new responses are searched for known requests.
    """
    spark = responses.sparkSession
    day = F.coalesce(F.date_format("fetched_at", "yyyy-MM-dd"), F.lit("unknown"))
    new = responses.select(*PRICE_FEEDS.fieldNames()).withColumn("day", day).dropDuplicates(["request_id"])
    if table_exists(spark, path):
        days = [row["day"] for row in new.select("day").distinct().collect()]  # at most one for each calendar day
        known = _files(spark.read, path).where(F.col("day").isin(days)).select("request_id")
        new = new.join(known, "request_id", "left_anti")
    (new.hint("rebalance", "day").write.mode("append").partitionBy("day").options(**JSON_FORMAT)
     .option("compression", "gzip").option("maxRecordsPerFile", per_file).json(path))


def _files(reader, path: str) -> DataFrame:
    return reader.schema(RESPONSE_FILES).options(**JSON_FORMAT).json(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """The stored responses as a ``price_feeds`` table."""
    return _files(spark.read, path).select(*PRICE_FEEDS.fieldNames())


def stream_responses(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The same rows as a stream, which goes on with files that are added later."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files) if max_files else spark.readStream
    return _files(reader, path).select(*PRICE_FEEDS.fieldNames())
