"""Numbers that describe the shape of a text, for the quality and toxicity models."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantpanel.llm.common import bounded_sample, held_out, stored
from quantpanel.session import ship_package

#: Groups of ASCII characters whose share of the text is a feature.
CHARACTERS = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "stops": ".,;:",
    "shouts": "!?",
    "symbols": "#$%&*@^~+=<>\\",
    "bars": "|/_-",
    "brackets": "()[]{}\"'`",
    "lines": "\n",
}
SHAPE_NAMES = (*CHARACTERS, "other_bytes", "log_words", "word_length", "distinct_words", "distinct_pairs",
               "repeated_next", "line_length", "distinct_lines")
_GROUPS = np.array([[chr(byte) in group for group in CHARACTERS.values()] + [byte >= 128] for byte in range(256)], float)


def shape_features(data: bytes, words: list[bytes]) -> list[float]:
    """Values of ``SHAPE_NAMES`` for a text in UTF-8 and its words; zeros for an empty text."""
    if not words:
        return [0.0] * len(SHAPE_NAMES)
    n = len(words)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _GROUPS / len(data)
    lines = data.split(b"\n")
    return [*shares.tolist(), np.log1p(n), sum(map(len, words)) / n, len(set(words)) / n,
            len(set(zip(words, words[1:]))) / max(1, n - 1), sum(map(operator.eq, words, words[1:])) / n,
            np.log1p(len(data) / len(lines)), len(set(lines)) / len(lines)]


def describe_texts(docs: DataFrame, describe: Callable[[str], list[float]]) -> DataFrame:
    """A stored table of doc_id and features, the numbers that ``describe`` finds in each text (null: empty)."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([describe(x or "") for x in texts], dtype=object)

    return stored(docs.select("doc_id", features("text").alias("features")), "text-features")


def training_rows(rows: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Rows of ``rows`` with their ``label`` as a double, held-out documents left aside.

    At most about ``most`` rows, chosen by a hash of their id.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    return rows.join(bounded_sample(known, most, "doc_id"), "doc_id")
