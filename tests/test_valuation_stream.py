"""Ratios that follow arriving statement pages, and chart responses kept as files."""

import datetime as dt
import os

from quantpanel.operators.valuation import valuation_ratios
from quantpanel.schemas import PRICE_FEEDS
from quantpanel.sources.responses import read_responses, store_responses
from quantpanel.sources.tables import read_table
from quantpanel.streaming import jobs


def test_responses_come_back_character_by_character(spark, scratch):
    at = dt.datetime(2023, 6, 12, 23, 59, 59, 123456)
    # Bodies made up for the test.
    bodies = ["", " \t삼성 \r\n<item data=\"a|b\" />\r\n\n", "<?xml version=\"1.0\" encoding=\"EUC-KR\" ?><chartdata", "\\N\"'\u2028\u0085\x01😀", "null"]
    rows = [(k, f"00{k}K", " 이름 ", at + dt.timedelta(hours=k), 200, body) for k, body in enumerate(bodies)]
    files, table, checkpoint = (os.path.join(scratch, n) for n in ("files", "table", "checkpoint"))
    for upto in (3, 5, 5):  # later runs bring known requests again
        store_responses(spark.createDataFrame(rows[:upto], PRICE_FEEDS), files)
        jobs.start_response_stream(spark, files, table, checkpoint)
        assert sorted(tuple(r) for r in read_responses(spark, files).collect()) == rows[:upto]
        assert sorted(tuple(r) for r in spark.read.schema(PRICE_FEEDS).parquet(table).collect()) == rows[:upto]


def test_all_responses_reload(spark, odd_dir):
    stored = read_table(spark, odd_dir, "price_feeds")
    loaded = jobs.run_reload_price_responses(spark, odd_dir)
    assert loaded.schema == stored.schema
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(map(tuple, stored.collect()), key=repr)
