"""Toxicity by gradient-boosted trees over a few dense features, with calibrated scores.

The features are the densities of insulting words, plain and disguised, how near
they stand to an address in the second person, and the shape of the text.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.ml import functions as ML
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.common import held_out, read_documents, stored
from quantpanel.llm.text_features import describe_texts, shape_features, training_rows

#: Most labelled documents that words are counted over and the model is fitted on.
TRAINING_DOCS = 20_000
#: How telling a word must be to join the lexicon.
LEAST_DOCS, LEAST_SHARE = 5, 0.6
TOXIC_SCORE = 0.5
INSULTS = frozenset("""
    idiot idiots moron morons stupid dumb loser losers scum trash garbage worthless pathetic disgusting clown
    imbecile fool hate vermin filth
""".split())
ADDRESS = frozenset("you your yours yourself youre u ur du dich dir dein tu te toi ton vous usted ti".split())

#: A-Z in lower case; other ASCII but letters to a blank.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
#: The same, with digits and signs that stand for letters read as those.
_DISGUISES = dict(zip(b"013457@$!", b"oieastasi", strict=True))
_UNDISGUISED = bytes(_DISGUISES.get(c, _TO_WORDS[c]) for c in range(256))
#: Words within which an address counts as near.
NEAR_WORDS = 5


def describe(text: str, lexicon: frozenset[bytes]) -> list[float]:
    """Features of a text: counts and densities of insults, then its shape."""
    data = text.encode("utf-8", "replace")
    words = data.translate(_TO_WORDS).split()
    n = max(1, len(words))
    hits = [k for k, insult in enumerate(map(lexicon.__contains__, words)) if insult]
    disguised = sum(map(lexicon.__contains__, data.translate(_UNDISGUISED).split())) - len(hits)
    near = sum(any(w in _ADDRESS for w in words[max(0, k - NEAR_WORDS):k + NEAR_WORDS + 1]) for k in hits)
    different = len({words[k] for k in hits})
    return [float(len(hits)), len(hits) / n, float(different), max(0, disguised) / n, near / n, *shape_features(data, data.split())]


_ADDRESS = frozenset(w.encode() for w in ADDRESS)


def learn_insults(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> frozenset[str]:
    """Words that stand mostly in texts labelled toxic; the sample of documents bounds their number."""
    words = training_rows(docs.select("doc_id", "text"), labels, "toxic", training_docs).select(
        "label", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    telling = (words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
               .where((F.col("toxic") >= LEAST_DOCS) & (F.col("toxic") >= LEAST_SHARE * F.col("n")))
               .select("word"))
    return frozenset(row["word"] for row in telling.collect())


def score_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """doc_id and score of ``docs`` (doc_id, text): the probability that ``labels.toxic`` is 1.

    Fitted on at most about ``training_docs`` labelled documents outside the
    held-out fifth; a quarter of those calibrates the scores, unless that leaves
    either part without toxic or clean documents.  A null text counts as empty; if the labels lack one of the two classes, every score is
    their share of toxic documents, or 0 without labels.
    """
    lexicon = frozenset(w.encode() for w in INSULTS | learn_insults(docs, labels, training_docs))
    features = describe_texts(docs, functools.partial(describe, lexicon=lexicon))
    known = stored(training_rows(features, labels, "toxic", training_docs), "toxicity-training").select(
        "doc_id", "label", ML.array_to_vector("features").alias("features"))
    share, classes = known.agg(F.avg("label"), F.count_distinct("label")).first()
    if classes < 2:
        return features.select("doc_id", F.lit(share or 0.0).alias("score"))
    calibrates = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(4)) == 0
    parts = known.groupBy(calibrates.alias("part")).agg(F.count_distinct("label").alias("classes"))
    calibrated = parts.where("classes = 2").count() == 2
    learned = known.where(~calibrates) if calibrated else known
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(learned.coalesce(2).orderBy("doc_id"))
    chance = ML.vector_to_array("probability")[1]
    scored = trees.transform(features.select("doc_id", ML.array_to_vector("features").alias("features"))).select("doc_id", chance.alias("chance"))
    if not calibrated:
        return scored.withColumnRenamed("chance", "score")
    rated = trees.transform(known.where(calibrates)).select("label", chance.alias("chance"))
    curve = IsotonicRegression(featuresCol="chance").fit(rated.withColumn("weight", F.lit(1.0)))
    return curve.transform(scored).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def run_toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of each document and whether it counts as toxic."""
    scores = score_toxicity(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
