"""Search for licence notices that tolerates small edits.

A notice with at most k edits keeps one of k + 1 pieces unharmed, so an exact
search for the pieces finds every place worth a closer look.  There the regex
library matches the whole notice with a bounded number of errors and reports
the span.  Texts are compared as words: A-Z in lower case, and everything else
in ASCII but digits and letters taken as a gap.
"""

from __future__ import annotations

import bisect
import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.common import read_documents
from quantpanel.session import ship_package


class Notice(NamedTuple):
    label: str
    words: str
    edits: int  #: most letters inserted, left out or replaced
    firm: str = ""  #: a word too short to be told from others once edited


#: Short names of licences; their exact places are counted on their own.
PHRASES = (
    Notice("mit", "mit license", 1, "mit"),
    Notice("apache", "apache license", 2),
    Notice("gpl", "general public license", 3),
)
NOTICES = (
    *PHRASES,
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    Notice("cc-by", "licensed under cc by 4 0", 1),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", 1),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", 1),
    Notice("mpl", "mozilla public license", 2),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 6),
)

#: Upper to lower case; ASCII that is in no word to a blank.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class Found(NamedTuple):
    notice: int  #: place in the list of notices
    start: int  #: first word's number, from 0
    end: int  #: number of the word after the last
    edits: int


@functools.cache
def _search_plan(notices: tuple[Notice, ...]) -> list[tuple[bytes, list[tuple[int, bytes]], regex.Pattern]]:
    """Of each notice: its words between blanks, its pieces with their places, and its pattern."""
    plan = []
    for notice in notices:
        whole = f" {notice.words} ".encode()
        cuts = [len(whole) * k // (notice.edits + 1) for k in range(notice.edits + 2)]
        pieces = [(a, whole[a:b]) for a, b in zip(cuts, cuts[1:])]
        pattern = regex.compile(b"(?b)(?<= )(?:" + regex.escape(notice.words.encode(), literal_spaces=True) + b"){e<=%d}(?= )" % notice.edits)
        plan.append((whole, pieces, pattern))
    return plan


def normal_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_TO_WORDS).split()


def find_notices(words: list[bytes], notices: tuple[Notice, ...] = NOTICES) -> list[Found]:
    """All exact places of each notice, and the best match at each place that looks like it, in order of their starts."""
    text = b" " + b" ".join(words) + b" "
    found: list[Found] = []
    word_starts: list[int] = []
    for number, (notice, (whole, pieces, pattern)) in enumerate(zip(notices, _search_plan(notices), strict=True)):
        near: set[int] = set()
        for offset, piece in pieces:
            at = text.find(piece)
            while at >= 0:
                near.add(at - offset)
                at = text.find(piece, at + 1)
        exact = sorted(start for start in near if start >= 0 and text.startswith(whole, start))
        # Spans in order; a new one can only overlap those beside its place.
        spans = [(start + 1, start + len(whole) - 1, 0) for start in exact]
        firm = f" {notice.firm} ".encode()
        for start in sorted(near.difference(exact)):
            match = pattern.search(text, max(0, start - notice.edits), min(len(text), start + len(whole) + notice.edits))
            if not match or (notice.firm and firm not in text[match.start() - 1:match.end() + 1]):
                continue
            place = bisect.bisect(spans, (match.start(),))
            if not any(a < match.end() and match.start() < b for a, b, _ in spans[max(0, place - 1):place + 1]):
                spans.insert(place, (*match.span(), sum(match.fuzzy_counts)))
        if spans and not word_starts:
            word_starts = list(itertools.accumulate((len(word) + 1 for word in words), initial=1))
        for start, end, edits in spans:
            found.append(Found(number, bisect.bisect_right(word_starts, start) - 1, bisect.bisect_left(word_starts, end), edits))
    return sorted(found, key=lambda f: (f.start, f.notice))


def scan_licenses(docs: DataFrame, text: str = "text", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``docs`` with n_words and ``notices``: label, phrase, start, end and edits of every notice found.

    start and end count words from 0, end excluded.  A null text counts as
    empty and has no notices.  Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_words long, notices array<struct<label:string,phrase:string,start:long,end:long,edits:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for x in texts:
                words = normal_words(x or "")
                rows.append((len(words), [
                    {"label": notices[f.notice].label, "phrase": notices[f.notice].words, "start": f.start, "end": f.end, "edits": f.edits}
                    for f in find_notices(words, notices)]))
            yield pd.DataFrame(rows, columns=["n_words", "notices"])

    kept = [c for c in docs.columns if c not in ("n_words", "notices")]
    return docs.withColumn("_scan", scan(F.col(text))).select(*kept, "_scan.*")


def run_license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of each document: labels, places of the short names, and how sure the best match is.

    n_base, first_word, last_word and base_labels are of exact short names alone;
    labels and score (1 for an exact match, less by the share of edited letters,
    0 for none) are of all notices.
    """
    found = scan_licenses(read_documents(spark, base_dir).select("doc_id", "text"))
    phrases = [F.lit(p.words) for p in PHRASES]
    base = F.filter("notices", lambda x: x["phrase"].isin(*phrases) & (x["edits"] == 0))
    joined = lambda column: F.array_join(F.array_sort(F.array_distinct(column["label"])), ",")
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base.start")).alias("first_word"), F.array_max(F.col("base.start")).alias("last_word"),
        joined(F.col("base")).alias("base_labels"), joined(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: 1.0 - x["edits"] / F.length(x["phrase"]))), F.lit(0.0)).alias("score"))
