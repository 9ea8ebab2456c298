import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantpanel.operators import frames
from quantpanel.sources.fetch import fetch_pages
from quantpanel.sources.sinks import write_csv_by_ticker


def test_conform_by_name_and_position(spark):
    df = spark.createDataFrame([("005930", "x", "12")], "`종목코드` string, extra string, v string")
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("value", T.DoubleType()),
                           T.StructField("missing", T.DateType())])
    out = frames.conform(df, schema, {"code": 0, "value": "v"}).first()
    assert out["code"] == "005930" and out["value"] == 12.0 and out["missing"] is None


def test_stack_tag_and_split_failures(spark):
    a = frames.tag_rows(spark.createDataFrame([(1, None), (2, "boom")], "n int, error string"), code="A")
    b = frames.tag_rows(spark.createDataFrame([(3,)], "n int"), code="B")
    both = frames.stack_batches(a, b)
    assert both.count() == 3 and set(both.columns) == {"n", "error", "code"}
    ok, bad = frames.split_failures(both, ["code"])
    assert [r["code"] for r in ok.collect()] == ["B"] and bad.count() == 1


def test_unpivot_keeps_nulls_and_drop_empty_rows(spark):
    wide = spark.createDataFrame([("A", "매출액", 1.0, None), ("A", "X", None, None)],
                                 "code string, account string, `2022-12` double, `2023-03` double")
    long = frames.unpivot_statements(frames.drop_empty_rows(wide, ["code", "account"]), ["code", "account"])
    assert sorted((r["period"], r["value"]) for r in long.collect()) == [("2022-12", 1.0), ("2023-03", None)]


def test_select_align_profile(spark):
    prices = spark.createDataFrame([("A", dt.date(2023, 1, 2), 1.0), ("B", dt.date(2023, 1, 2), None)],
                                   "code string, date date, close double")
    assert frames.select_series(prices, ["B"]).count() == 1
    assert frames.select_series(prices, prices.where("code = 'A'")).count() == 1
    pred = spark.createDataFrame([("A", dt.date(2023, 1, 2), 1.5)], "code string, date date, predicted double")
    assert frames.align_predictions(prices, pred).first()["predicted"] == 1.5
    prof = frames.profile(prices, ["code"]).orderBy("code").collect()
    assert [(r["n_rows"], r["nn_close"]) for r in prof] == [(1, 1), (1, 0)]


def test_fetch_pages_records_errors_per_request(spark, scratch):
    def _local_fetcher(url):
        """Serves made-up pages from local files; 'missing' raises like a failed request."""
        if url.endswith("missing"):
            raise OSError("no such page")
        with open(url, encoding="utf-8") as fh:
            return 200, fh.read()

    path = os.path.join(scratch, "page.html")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("<html>made-up page</html>")
    reqs = spark.createDataFrame([(1, path), (2, path + ".missing")], "request_id bigint, url string")
    got = {r["request_id"]: r for r in fetch_pages(reqs, _local_fetcher, partitions=2).collect()}
    assert got[1]["status"] == 200 and got[1]["body"] == "<html>made-up page</html>" and got[1]["error"] is None
    assert got[2]["status"] is None and got[2]["error"].startswith("OSError")


def test_csv_by_ticker_round_trip(spark, scratch):
    df = spark.createDataFrame([("005930", "매출액", 1.0), ("00541K", "자본", 2.0)],
                               "code string, account string, value double")
    path = os.path.join(scratch, "by_ticker")
    write_csv_by_ticker(df, path)
    back = spark.read.schema("account string, value double, code string").option("header", True).csv(path)
    assert sorted(tuple(r) for r in back.select("code", "account", "value").collect()) == \
        sorted(tuple(r) for r in df.collect())
