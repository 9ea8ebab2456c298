"""Near-duplicate texts by a multi-index over MinHash signatures.

A signature has one short value per hash function.  It is split into chunks; if
two signatures differ in few places, then by the pigeonhole principle some chunk
differs in one place at most.  Each chunk is therefore indexed under all keys
that leave one of its places out, which finds every pair of signatures within
the guaranteed distance.  The full shingle sets confirm each pair.

Only classes are wanted, so texts in one bucket aren't paired all with all:
first each is compared with the bucket's likely original.  Texts of a bucket
that are still in different classes after that are paired only if they share
one of their rarest shingles, as any two similar sets do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from pyspark.sql.window import Window

from quantpanel.llm.common import mix, read_documents, shingle_hashes, shuffled, stored
from quantpanel.llm.components import connected_components
from quantpanel.session import ship_package

CHUNKS, CHUNK_PLACES = 8, 5
#: Signatures that differ in at most so many of their places are found for certain.
GUARANTEED_DISTANCE = 2 * CHUNKS - 1
_PLACES = CHUNKS * CHUNK_PLACES
_FACTORS = np.random.default_rng(4711).integers(1, 2**63, _PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the least hash of a non-empty set under each hash function."""
    least = np.full(_PLACES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 20_000):
        part = shingles[start:start + 20_000, None] * _FACTORS
        np.minimum(least, part.min(axis=0), out=least)
    return (mix(least) >> np.uint64(48)).astype("<u2")


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """Index keys of signatures, one per row: each chunk with each one of its places left out."""
    chunks = signatures.astype(np.uint64).reshape(-1, CHUNKS, CHUNK_PLACES)
    keys = np.empty(chunks.shape, np.uint64)
    for gap in range(CHUNK_PLACES):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_PLACES) + np.uint64(gap)
        for place in range(CHUNK_PLACES):
            if place != gap:
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + chunks[:, :, place])
        keys[:, :, gap] = key
    return keys.reshape(len(signatures), _PLACES)


def sketch_texts(docs: DataFrame, words: int) -> DataFrame:
    """A stored table of doc_id, n_shingles, set_key (equal for equal sets) and signature."""

    @F.pandas_udf("n_shingles long, set_key binary, signature binary")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = shingle_hashes(text or "", words)
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), signature(found).tobytes())
                            if len(found) else (0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "signature"])

    return stored(docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"), "sketches")


@F.pandas_udf(ArrayType(LongType()))
def _index_keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for rows in batches:
        if len(rows):
            keys = chunk_keys(np.frombuffer(b"".join(rows), "<u2").reshape(len(rows), _PLACES)).view(np.int64)
            yield pd.Series(list(keys))
        else:
            yield pd.Series([], dtype=object)


def exploded(rows: DataFrame, values: str) -> DataFrame:
    """``rows`` with one row and ``key`` for each element of the array ``values``, which a Python function made.

    A plain explode has Spark look for empty arrays first, and so call that
    function twice, by two Python workers at a time for each task.
    """
    kept = [c for c in rows.columns if c != values]
    return rows.select(*kept, F.explode_outer(values).alias("key")).where("key IS NOT NULL")


def index_entries(sets: DataFrame) -> DataFrame:
    """first_id, n and ``key`` of ``sets``, a row for each index key of the signature."""
    return exploded(sets.select("first_id", "n", _index_keys("signature").alias("keys")), "keys")


def shingle_entries(texts: DataFrame, words: int) -> DataFrame:
    """first_id, class, n and ``key`` of ``texts``, a row for each of a text's ``n`` distinct shingles."""

    @F.pandas_udf(ArrayType(LongType()))
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingle_hashes(x or "", words).view(np.int64) for x in texts], dtype=object)

    sets = texts.select("first_id", "class", shingles("text").alias("set"))
    return exploded(sets.select("first_id", "class", F.size("set").alias("n"), "set"), "set")


def confirm_pairs(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose texts' shingle sets share ``percent`` of their union at least."""
    wanted = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    texts = stored(docs.select("doc_id", "text").join(stored(wanted, "wanted-texts"), "doc_id", "left_semi"), "compared-texts")

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, other = None, np.zeros(0, np.uint64)
        for batch in batches:
            same = []
            for a, b, text_a, text_b in zip(*(batch[c] for c in ("a", "b", "text_a", "text_b")), strict=True):
                if last != (b, len(text_b)):
                    last, other = (b, len(text_b)), shingle_hashes(text_b, words)
                one = shingle_hashes(text_a, words)
                both = len(np.intersect1d(one, other, assume_unique=True))
                same.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.loc[same, ["a", "b"]]

    rows = (pairs.join(shuffled(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))), "a")
            .join(shuffled(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))), "b"))
    return stored(rows.select("a", "b", "text_a", "text_b").mapInPandas(confirm, "a long, b long"), "confirmed-pairs")


def pairs_by_rare_shingles(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (first_id, class) in different classes that may be similar enough.

    If two sets are similar enough, then the rarest shingle that they share is
    among the rarest of either.  Texts that merely quote the same passage don't
    meet this way, however many there are, and no similar pair is missed.
    """
    # Stored first, so that only these texts are cut into shingles.
    texts = stored(docs.select(F.col("doc_id").alias("first_id"), "text").join(members, "first_id"), "texts-apart")
    found = stored(shingle_entries(texts, words), "shingles-apart")
    times = found.groupBy("key").agg(F.count("*").alias("times"))
    place = F.row_number().over(Window.partitionBy("first_id").orderBy("times", "key"))
    # So many shingles, from this one on, must be shared with a set of size m: percent * (n + m) / (100 + percent).
    remaining = F.col("n") - F.col("place") + 1
    rare = stored(found.join(shuffled(times), "key").withColumn("place", place).withColumn("remaining", remaining)
                  .where((F.col("times") > 1) & (100 * F.col("remaining") >= percent * F.col("n")))
                  .select("key", "first_id", "class", "n", "remaining"), "rare-shingles")
    sizes = rare.groupBy("key", "class").agg(F.count("*").alias("members"))
    mixed = sizes.groupBy("key").agg(F.max_by("class", F.struct("members", "class")).alias("main"), F.count("*").alias("classes")).where("classes > 1")
    # Only texts outside a shingle's largest class look for partners, which spares that class its own pairs.
    outside = rare.join(shuffled(mixed), "key").where("class != main").select(
        "key", F.col("first_id").alias("x"), F.col("class").alias("class_x"), F.col("n").alias("n_x"), F.col("remaining").alias("remaining_x"))
    enough = (100 + percent) * F.least("remaining", "remaining_x") >= percent * (F.col("n") + F.col("n_x"))
    return (outside.join(shuffled(rare), (outside["key"] == rare["key"]) & (F.col("class") != F.col("class_x")) & enough)
            .select(F.greatest("x", "first_id").alias("a"), F.least("x", "first_id").alias("b")).distinct())


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of ``docs`` (doc_id, text).

    Texts are linked if the intersection of their sets of ``words``-word
    shingles is at least ``percent`` hundredths of the union, and a class is all
    that links reach; its smallest doc_id stays.  A text without words is linked
    with nothing.  A row without doc_id is linked with nothing and stays.  Rows
    that share a doc_id count as one document.
    """
    ship_package(docs.sparkSession)
    sketches = sketch_texts(docs, words)
    # One text stands for all with the same set.
    sets = stored(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
                  .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").cast("int").alias("n"), F.first("signature").alias("signature")), "shingle-sets")
    entries = index_entries(sets)
    shared = entries.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = stored(entries.join(shuffled(shared), "key"), "buckets")

    # The text that meets most others is likely the one they were copied from.
    meetings = buckets.groupBy(F.col("first_id").alias("id")).agg(F.sum("members").alias("met"))
    centers = (buckets.join(shuffled(meetings), F.col("first_id") == F.col("id")).groupBy("key")
               .agg(F.max(F.struct("met", (-F.col("first_id")).alias("minus_id"), "n")).alias("top"))
               .select("key", (-F.col("top.minus_id")).alias("center"), F.col("top.n").alias("center_n")))
    # Sets whose sizes differ too much can't be similar.
    near_size = 100 * F.least("n", "center_n") >= percent * F.greatest("n", "center_n")
    tried = stored(buckets.join(shuffled(centers), "key").where((F.col("first_id") != F.col("center")) & near_size)
                   .select(F.col("first_id").alias("a"), F.col("center").alias("b")).distinct(), "pairs")
    links = confirm_pairs(tried, docs, words, percent)
    classes = connected_components(links)

    members = buckets.join(shuffled(classes), F.col("first_id") == F.col("id"), "left").select(
        "key", "first_id", F.coalesce("component_id", "first_id").alias("class"))
    mixed = members.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    apart = stored(members.join(shuffled(mixed), "key", "left_semi").select("first_id", "class").distinct(), "texts-apart")
    rest = pairs_by_rare_shingles(apart, docs, words, percent)
    links = links.unionByName(confirm_pairs(stored(rest, "pairs"), docs, words, percent))
    classes = connected_components(links)

    found = sets.join(shuffled(classes), F.col("first_id") == F.col("id"), "left").select(
        "set_key", F.coalesce("component_id", "first_id").alias("component_id"))
    return sketches.join(shuffled(stored(found, "text-classes")), "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of documents that share 85 hundredths of their three-word shingles."""
    return near_duplicate_classes(read_documents(spark, base_dir), words=3, percent=85)
