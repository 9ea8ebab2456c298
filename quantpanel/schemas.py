"""Declared schemas of every input and output table.

Codes are six-character text with meaningful leading zeros, so no schema is
ever inferred.  Money and prices are doubles, dates are dates.
"""

from pyspark.sql import types as T

S, D, DT, TS, I, L = T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType(), T.IntegerType(), T.LongType()


def table_schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TICKERS = table_schema(("code", S), ("name", S), ("market", S), ("close", D), ("market_cap", D), ("as_of", DT),
                  ("eps", D), ("forward_eps", D), ("bps", D), ("dps", D), ("share_class", S))

PRICES = table_schema(("code", S), ("name", S), ("date", DT), ("open", D), ("high", D), ("low", D), ("close", D),
                 ("volume", D), ("marketcap", D), ("loaded_at", TS))

PRICE_FEEDS = table_schema(("request_id", L), ("code", S), ("name", S), ("fetched_at", TS), ("status", I), ("body", S))

STATEMENTS = table_schema(("code", S), ("account", S), ("frequency", S), ("period_end", DT), ("value", D))

STATEMENT_PAGES = table_schema(("request_id", L), ("code", S), ("fetched_at", TS), ("status", I), ("body", S))

HEADLINES = table_schema(("field", S), ("date", S), ("page", I), ("pos", I), ("press", S), ("title", S),
                    ("crawled_at", TS))

NEWS_PAGES = table_schema(("request_id", L), ("field_id", I), ("date", S), ("page", I), ("fetched_at", TS),
                     ("status", I), ("body", S))

VALUATIONS = table_schema(("code", S), ("as_of", DT), ("metric", S), ("value", D))

NEWS = table_schema(("field", S), ("title", S), ("date", DT))

TABLES = {
    "tickers": TICKERS,
    "prices": PRICES,
    "price_feeds": PRICE_FEEDS,
    "statements": STATEMENTS,
    "statement_pages": STATEMENT_PAGES,
    "headlines": HEADLINES,
    "news_pages": NEWS_PAGES,
}

# News field names and the numeric section ids of the listing pages.
NEWS_FIELDS = {
    "금융": 259,
    "증권": 258,
    "산업/재계": 261,
    "중기/벤처": 771,
    "부동산": 260,
    "글로벌 경제": 262,
    "생활경제": 310,
    "경제일반": 263,
}
