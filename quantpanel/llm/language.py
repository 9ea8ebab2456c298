"""Language identification by words first and character n-grams for the rest.

A known word votes by its relative frequency in each language.  An unseen word
falls back to its longest character n-grams that are known, then to shorter ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quantpanel.llm.common import held_out, read_documents
from quantpanel.session import ship_package

#: Label of texts without a letter.
UNKNOWN = "und"
#: Most labelled documents of each language that the frequencies are counted over, and most words kept from them.
TRAINING_DOCS = 10_000
TRAINING_WORDS = 30_000
LONGEST_GRAM = 4
#: Rated words that a Python worker remembers before it starts afresh.
MEMORY_WORDS = 300_000
_LETTERS = regex.compile(r"\p{L}+")


def _keys(texts: Iterable[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(x.encode("utf-8", "surrogatepass")) for x in texts), np.uint64)


class VoteTable:
    """Votes of texts, found by their hashes: the log of each language's share of their frequency."""

    def __init__(self, keys: np.ndarray, places: np.ndarray, counts: np.ndarray, languages: int):
        """``keys`` with the number of a language and how often the text stands there; keys may repeat."""
        self.keys, rows = np.unique(keys, return_inverse=True)
        table = np.bincount(rows * languages + places, counts, len(self.keys) * languages).reshape(len(self.keys), languages)
        rates = (table + 0.5) / (table.sum(axis=0) + 0.5 * len(table))
        self.votes = np.log(rates / rates.sum(axis=1, keepdims=True)).astype(np.float32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are known, and their rows of ``votes``."""
        rows = np.searchsorted(self.keys, keys)
        known = rows < len(self.keys)
        known[known] = self.keys[rows[known]] == keys[known]
        return known, rows[known]


class LanguageModel:
    """Votes of words, and of character n-grams for words that aren't known."""

    def __init__(self, counts: pd.DataFrame, longest_gram: int = LONGEST_GRAM):
        """``counts``: lang, word and n, how often the word stands in texts of the language."""
        self.languages = sorted(counts["lang"].unique())
        self.longest_gram = longest_gram
        places = np.searchsorted(np.array(self.languages, dtype=object), counts["lang"].to_numpy(object)) if self.languages else np.zeros(0, np.int64)
        words = counts["word"].tolist()
        self.words = VoteTable(_keys(words), places, counts["n"].to_numpy(float), len(self.languages))
        sizes = range(1, longest_gram + 1)
        lengths = [sum(max(0, len(word) + 3 - size) for size in sizes) for word in words]
        grams = _keys(gram for word in words for size in sizes for gram in self._grams(word, size))
        self.grams = VoteTable(grams, np.repeat(places, lengths), np.ones(len(grams)), len(self.languages))

    @staticmethod
    def _grams(word: str, size: int) -> list[str]:
        marked = f" {word} "
        return [marked[k:k + size] for k in range(len(marked) - size + 1)]

    def vote(self, words: list[str]) -> np.ndarray:
        """One row per word in lower case: its own vote, else the mean of its longest known n-grams, else zeros."""
        votes = np.zeros((len(words), len(self.languages)), np.float32)
        known, rows = self.words.find(_keys(words))
        votes[known] = self.words.votes[rows]
        open_words = np.flatnonzero(~known)
        for size in range(self.longest_gram, 0, -1):
            grams = [self._grams(words[k], size) for k in open_words]
            known, rows = self.grams.find(_keys(gram for found in grams for gram in found))
            owners = np.repeat(np.arange(len(grams)), [len(found) for found in grams])[known]
            times = np.bincount(owners, minlength=len(grams))
            for place in range(len(self.languages)):
                votes[open_words, place] = np.bincount(owners, self.grams.votes[rows, place], len(grams)) / np.maximum(times, 1)
            open_words = open_words[times == 0]
        return votes


class LanguageScorer:
    """Sums the votes of a text's words, remembering each run of visible characters."""

    def __init__(self, model: LanguageModel, memory_words: int = MEMORY_WORDS):
        self.model = model
        self.memory: dict[str, int] = {}
        # Row 0 is for runs without letters.
        self.votes = np.zeros((memory_words + 1, len(model.languages)), np.float32)

    def score(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability."""
        total, letters = np.zeros(len(self.model.languages)), False
        if not len(total):
            return UNKNOWN, 0.0
        runs = text.split()
        for start in range(0, len(runs), 50_000):
            part = runs[start:start + 50_000]
            new = set(part).difference(self.memory)
            if len(self.memory) + len(new) >= len(self.votes):
                self.memory.clear()
                new = set(part)
            if new:
                words = [_LETTERS.findall(run.lower()) for run in new]
                first = len(self.memory) + 1
                owners = np.repeat(np.arange(len(words)), [len(found) for found in words])
                votes = self.model.vote([word for found in words for word in found])
                self.votes[first:first + len(new)] = np.stack([np.bincount(owners, column, len(words)) for column in votes.T], axis=1)
                self.memory.update((run, k if found else 0) for k, (run, found) in enumerate(zip(new, words, strict=True), first))
            places = np.fromiter(map(self.memory.__getitem__, part), np.int64, len(part))
            total += self.votes[places].sum(axis=0, dtype=float)
            letters = letters or bool(places.any())
        if not letters:
            return UNKNOWN, 0.0
        shares = np.exp(total - total.max())
        best = int(np.argmax(shares))
        return self.model.languages[best], float(shares[best] / shares.sum())


def learn_languages(docs: DataFrame, training_docs: int = TRAINING_DOCS, training_words: int = TRAINING_WORDS) -> LanguageModel:
    """Word frequencies by language from ``docs`` (doc_id, text, lang), held-out documents left aside.

    Counts over at most about ``training_docs`` documents of each language and
    keeps its ``training_words`` most frequent words, so that a rare language
    has a say like any other.  The number of languages bounds the model's size.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("docs"))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < F.lit(1_000_000.0 * training_docs) / F.col("docs")
    words = (labelled.select("doc_id", "lang", "text").join(F.broadcast(sizes), "lang").where(drawn)  # one row per language
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")))
    counts = words.groupBy("lang", "word").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    return LanguageModel(counts.withColumn("place", place).where(F.col("place") <= training_words).select("lang", "word", "n").toPandas())


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, the probability of that language.

    A text that is null or has no letter gets ``und`` and score 0; so does every
    text if the model has no language.  Columns of these names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # bounded by the number of training words

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = LanguageScorer(shared.value)
        for texts in batches:
            yield pd.DataFrame([scorer.score(x or "") for x in texts], columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_language", identify(F.col(text))).select(*kept, "_language.*")


def run_language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, base_dir)
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
