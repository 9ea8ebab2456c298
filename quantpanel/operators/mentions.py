"""Companies named in headlines, and how their shares moved around that day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantpanel.functions.dates import yyyymmdd_to_date
from quantpanel.functions.text import clean_title
from quantpanel.operators.asof import closes_around

#: Letters of a name that it is looked up by.
KEY_LETTERS = 2


def company_mentions(headlines: DataFrame, companies: DataFrame) -> DataFrame:
    """(code, date, n_headlines): distinct cleaned titles per day that name a company of ``companies`` (code, name).

    ``companies`` has one row per code.  A title names a company if the cleaned name stands at its start or after a
    space; anything may follow, as particles attach to names.  Names are filed
    under their first letters, and a title looks up only the letters that its
    own words start with, so no title is compared with every name.  A name
    shared by several codes counts for each; empty names match nothing.
    """
    names = companies.select("code", clean_title("name").alias("name")).where("name != ''")
    filed = names.select("name", F.left("name", F.lit(KEY_LETTERS)).alias("key")).distinct()
    titles = headlines.select(yyyymmdd_to_date("date").alias("date"), clean_title("title").alias("title")).where(
        "date IS NOT NULL AND title != ''").distinct()
    # Letters after each space; names shorter than a key are looked up as a whole.
    spaced = F.concat(F.lit(" "), "title")
    keys = F.array_distinct(F.flatten(F.array(*[F.regexp_extract_all(spaced, F.lit(f"(?= (.{{{n}}}))"), F.lit(1)) for n in range(1, KEY_LETTERS + 1)])))
    # A name has one key, so it meets a title once at most.
    found = (titles.select("date", "title", F.explode(keys).alias("key")).join(filed, "key")
             .where(F.contains(spaced, F.concat(F.lit(" "), "name"))))
    counts = found.groupBy("name", "date").agg(F.count("*").alias("n_headlines"))
    return counts.join(names, "name").select("code", "date", "n_headlines")


def news_price_reaction(headlines: DataFrame, companies: DataFrame, bars: DataFrame) -> DataFrame:
    """Each company's days in the headlines with its closes before and after, and the change between them."""
    around = closes_around(company_mentions(headlines, companies), bars)
    change = F.try_divide("close_after", "close_before") - 1
    return around.select("code", "date", "n_headlines", "close_before", "close_after", change.alias("change"))
