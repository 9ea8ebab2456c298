"""Price-feed validation and merging.  Feed bodies here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from quantpanel.plans.feeds import latest_bars
from quantpanel.sources import feeds as fd


def body(*items, closed=True):
    lines = "".join(f'<item data="{d}" />\n' for d in items)
    return ('<?xml version="1.0"?><protocol><chartdata symbol="x">\n' + lines +
            ("</chartdata></protocol>" if closed else ""))


T = dt.datetime(2023, 6, 14, 10)
GOOD = body("20230612|100|110|90|105|1000", "20230613|105|106|-1.5|100.25|0")


def feeds(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, code string, name string, fetched_at timestamp, "
                                       "status int, body string")


def test_reasons_in_order(spark):
    rows = [(1, "000001", "a", T, 200, GOOD), (2, "000002", "b", T, 500, "<html>err</html>"),
            (3, "000003", "c", T, 200, "  \n"), (4, "000004", "d", T, 200, body("20230612|1|1|1|1|1", closed=False)),
            (5, "00000K", "e", T, 200, body("20230612|1|null|1|1|1")), (6, "000006", "f", T, 200, body("20230612|1|1|1|1|-")),
            (7, "000007", "g", T, 200, body("20230612|1|1|1|1|1,234")), (8, "000008", "h", T, 200, body()),
            (9, "000009", "i", T, 200, body("20230230|1|1|1|1|1")), (10, "000010", "j", T, 200, body("2023061|1|1|1|1|1"))]
    c = fd.classify_feeds(feeds(spark, rows))
    got = {r["request_id"]: r["reason"] for r in c.collect()}
    assert got == {1: None, 2: "status", 3: "empty", 4: "truncated", 5: "bad_item", 6: "bad_item", 7: "bad_item",
                   8: None, 9: "bad_item", 10: "bad_item"}
    bars = fd.feed_bars(c).orderBy("date").collect()
    assert [(r["code"], r["date"], r["low"], r["close"]) for r in bars] == [
        ("000001", dt.date(2023, 6, 12), 90.0, 105.0), ("000001", dt.date(2023, 6, 13), -1.5, 100.25)]
    assert fd.feed_rejects(c).count() + c.where(F.col("reason").isNull()).count() == len(rows)


def test_latest_bar_wins(spark):
    prices = spark.createDataFrame(
        [("000001", "old", dt.date(2023, 6, 12), 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, dt.datetime(2023, 6, 12)),
         ("000001", "old", dt.date(2023, 6, 1), 1.0, 1.0, 1.0, float("nan"), 1.0, 5.0, dt.datetime(2023, 6, 12))],
        "code string, name string, date date, open double, high double, low double, close double, volume double, "
        "marketcap double, loaded_at timestamp")
    later = body("20230612|2|2|2|2|2")
    same_time_lower_id = body("20230612|3|3|3|3|3")
    c = fd.classify_feeds(feeds(spark, [(20, "000001", "new", T, 200, later), (10, "000001", "new", T, 200,
                                                                                same_time_lower_id)]))
    out = {r["date"]: r for r in latest_bars(prices, fd.feed_bars(c)).collect()}
    assert out[dt.date(2023, 6, 12)]["close"] == 2.0 and out[dt.date(2023, 6, 12)]["marketcap"] is None
    assert out[dt.date(2023, 6, 12)]["name"] == "new"
    assert out[dt.date(2023, 6, 1)]["close"] is None and out[dt.date(2023, 6, 1)]["marketcap"] == 5.0
