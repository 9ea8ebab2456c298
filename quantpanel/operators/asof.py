"""Closes before and after given days, without comparing every day with every bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def closes_around(points: DataFrame, bars: DataFrame) -> DataFrame:
    """``points`` (code, date and more) with the closes nearest to each date.

    close_before is the code's newest non-null close dated before the date,
    close_by the newest dated on or before it, and close_after the oldest dated
    on or after it; each is null if there is none.  Points and clean bars of a
    code are merged by date, and one pass in each direction carries the closes along.
    """
    days = F.datediff("date", F.lit("1970-01-01").cast("date"))
    merged = (points.withColumn("_point", F.lit(True)).unionByName(
        bars.where("close IS NOT NULL").select("code", "date", F.col("close").alias("_close")), allowMissingColumns=True)
        .withColumn("_day", days))
    forward, backward = Window.partitionBy("code").orderBy("_day"), Window.partitionBy("code").orderBy(F.desc("_day"))
    newest = lambda window, end: F.last("_close", ignorenulls=True).over(window.rangeBetween(Window.unboundedPreceding, end))
    found = merged.select("*", newest(forward, -1).alias("close_before"), newest(forward, 0).alias("close_by"), newest(backward, 0).alias("close_after"))
    return found.where("_point").select(*points.columns, "close_before", "close_by", "close_after")
