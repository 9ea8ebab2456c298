"""Text quality by an additive model of binned features and pairs of them.

Shallow trees are boosted one feature at a time, in turns, so each feature ends
up with a table of one value per bin; the strongest pairs get a table each as
well.  A score is a sum of table entries, which anyone can read.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.common import held_out, read_documents
from quantpanel.llm.text_features import describe_texts, shape_features, training_rows
from quantpanel.session import ship_package

#: Most labelled documents that the model is fitted on.
TRAINING_DOCS = 20_000
ACCEPTED_SCORE = 0.3


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Where to cut a row of bins in two, and what that gains."""
    g, h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    if not len(g):
        return 0, 0.0
    gain = g**2 / (h + 1) + (gradient.sum() - g)**2 / (weight.sum() - h + 1) - gradient.sum()**2 / (weight.sum() + 1)
    best = int(np.argmax(gain))
    return best + 1, float(gain[best])


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A shallow tree over ordered bins: the value of each bin's leaf."""
    cut, gain = _best_cut(gradient, weight) if depth else (0, 0.0)
    if gain <= 1e-9:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])


class AdditiveModel:
    """Logistic additive model with pairwise interactions."""

    def __init__(self, bins: int = 32, turns: int = 150, pairs: int = 8, pair_bins: int = 8, rate: float = 0.15):
        self.bins, self.turns, self.pairs, self.pair_bins, self.rate = bins, turns, pairs, pair_bins, rate

    def _binned(self, x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(edges, x.T, strict=True)])

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        cuts = lambda n: [np.unique(np.quantile(column, np.arange(1, n) / n)) for column in x.T]
        self.edges, self.pair_edges = cuts(self.bins), cuts(self.pair_bins)
        share = np.clip(y.mean(), 1e-4, 1 - 1e-4)
        self.start = float(np.log(share / (1 - share)))
        raw = np.full(len(y), self.start)
        places = self._binned(x, self.edges)
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self._boost(raw, y, places, self.tables, lambda g, h: _tree(g, h, 2))
        coarse = self._binned(x, self.pair_edges)
        error = y - 1 / (1 + np.exp(-raw))
        side = self.pair_bins
        together = lambda a, b: coarse[a] * side + coarse[b]
        strength = {}
        for a, b in itertools.combinations(range(x.shape[1]), 2):
            sums, n = (np.bincount(together(a, b), w, side * side) for w in (error, None))
            strength[a, b] = float((sums**2 / (n + 1)).sum())
        self.chosen = sorted(sorted(strength, key=strength.get)[-self.pairs:]) if strength else []
        self.pair_tables = [np.zeros(side * side) for _ in self.chosen]

        def quarters(g: np.ndarray, h: np.ndarray) -> np.ndarray:
            g, h = g.reshape(side, side), h.reshape(side, side)
            row, column = _best_cut(g.sum(1), h.sum(1))[0], _best_cut(g.sum(0), h.sum(0))[0]
            value = np.zeros((side, side))
            for part in itertools.product((slice(row), slice(row, None)), (slice(column), slice(column, None))):
                value[part] = g[part].sum() / (h[part].sum() + 1)
            return value.ravel()

        self._boost(raw, y, [together(a, b) for a, b in self.chosen], self.pair_tables, quarters)
        return self

    def _boost(self, raw: np.ndarray, y: np.ndarray, places, tables: list[np.ndarray], grow) -> None:
        for _ in range(self.turns):
            for place, table in zip(places, tables, strict=True):
                chance = 1 / (1 + np.exp(-raw))
                step = self.rate * grow(np.bincount(place, y - chance, len(table)),
                                        np.bincount(place, chance * (1 - chance), len(table)))
                table += step
                raw += step[place]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        raw = np.full(len(x), self.start)
        for table, place in zip(self.tables, self._binned(x, self.edges), strict=True):
            raw += table[place]
        coarse = self._binned(x, self.pair_edges)
        for table, (a, b) in zip(self.pair_tables, self.chosen, strict=True):
            raw += table[coarse[a] * self.pair_bins + coarse[b]]
        return 1 / (1 + np.exp(-raw))


def _describe(text: str) -> list[float]:
    data = text.encode("utf-8", "replace")
    return shape_features(data, data.split())


def score_quality(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """doc_id and score of ``docs`` (doc_id, text): the probability that ``labels.quality`` is 1.

    The model is fitted on at most about ``training_docs`` labelled documents
    outside the held-out fifth.  A null text counts as empty; without any label
    every score is 0.5.
    """
    features = describe_texts(docs, _describe)
    ship_package(docs.sparkSession)
    known = training_rows(features, labels, "quality", training_docs).toPandas()
    if known.empty:
        return features.select("doc_id", F.lit(0.5).alias("score"))
    known = known.sort_values("doc_id")
    model = AdditiveModel().fit(np.stack(known["features"]), known["label"].to_numpy())

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(model.predict(np.stack(rows)) if len(rows) else [], dtype=float)

    return features.select("doc_id", score("features").alias("score"))


def run_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document and whether it is accepted."""
    scores = score_quality(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
