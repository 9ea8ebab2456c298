"""Exact deduplication by exchanging compressed fingerprints instead of texts.

Every scan partition sorts its 64-bit text fingerprints and sends each range of
them to the range's owner as a Golomb-coded list of gaps.  An owner merges the
lists it got and answers each with a bitmap of the fingerprints that occur more
than once in the corpus.  Only texts under such fingerprints are then shuffled
and compared byte by byte; all others are known to be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.common import read_documents, stored
from quantpanel.session import ship_package

#: Fingerprints that an owner merges at once, on average.
OWNER_ROWS = 2_000_000


def golomb_encode(values: np.ndarray) -> tuple[bytes, int]:
    """Sorted unsigned 64-bit integers as gaps, and the number of low bits in each code.

    A gap's high part is written in unary (as many zeros, then a one), its low
    bits as they are; the two streams stand one after the other.
    """
    if not len(values):
        return b"", 0
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = max(1, int(values[-1]) // len(values))
    low_bits = min(63, mean.bit_length() - 1)
    high = (gaps >> np.uint64(low_bits)).astype(np.int64)
    ends = np.cumsum(high + 1)
    unary = np.zeros(int(ends[-1]), np.uint8)
    unary[ends - 1] = 1
    low = np.zeros((len(gaps), low_bits), np.uint8)
    for bit in range(low_bits):
        low[:, bit] = (gaps >> np.uint64(bit)) & np.uint64(1)
    return np.packbits(low).tobytes() + np.packbits(unary).tobytes(), low_bits


def golomb_decode(data: bytes, low_bits: int, n: int) -> np.ndarray:
    """The integers that :func:`golomb_encode` packed."""
    if not n:
        return np.zeros(0, np.uint64)
    split = (n * low_bits + 7) // 8
    low = np.unpackbits(np.frombuffer(data[:split], np.uint8), count=n * low_bits).reshape(n, low_bits)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(data[split:], np.uint8)))
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(low_bits)
    for bit in range(low_bits):
        gaps |= low[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64)


def repeated_fingerprints(docs: DataFrame, fingerprint: Column, owners: int | None = None) -> DataFrame:
    """Distinct values of ``fingerprint`` (a 64-bit integer) that occur in more than one row.

    ``owners`` is the number of fingerprint ranges; by default it grows with the table.
    """
    spark = docs.sparkSession
    ship_package(spark)
    owners = owners or 1 + docs.count() // OWNER_ROWS
    width = (1 << 64) // owners + 1

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [batch["fp"].to_numpy(np.int64).view(np.uint64) for batch in batches]
        if not found:
            return
        values, times = np.unique(np.concatenate(found), return_counts=True)
        sender = TaskContext.get().partitionId()
        cuts = np.searchsorted(values, np.array([k * width for k in range(owners)] , np.uint64)).tolist() + [len(values)]
        for owner, (start, end) in enumerate(zip(cuts, cuts[1:])):
            if end > start:
                codes, low_bits = golomb_encode(values[start:end] - np.uint64(owner * width))
                yield pd.DataFrame({"owner": [owner], "sender": [sender], "n": [end - start], "low_bits": [low_bits],
                                    "codes": [codes], "own": [np.packbits(times[start:end] > 1).tobytes()]})

    # ``own`` marks what a partition already holds twice.
    sent = stored(docs.select(fingerprint.alias("fp")).mapInPandas(
        send, "owner int, sender int, n int, low_bits int, codes binary, own binary"), "fingerprints")

    def answer(lists: pd.DataFrame) -> pd.DataFrame:
        values = [golomb_decode(*x) for x in zip(lists["codes"], lists["low_bits"], lists["n"], strict=True)]
        twice = [np.unpackbits(np.frombuffer(own, np.uint8), count=n).astype(bool)
                 for own, n in zip(lists["own"], lists["n"], strict=True)]
        every = np.sort(np.concatenate([*values, *(v[t] for v, t in zip(values, twice, strict=True))]))
        repeated = np.unique(every[1:][every[1:] == every[:-1]])
        return pd.DataFrame({"owner": lists["owner"], "sender": lists["sender"],
                             "bitmap": [np.packbits(np.isin(v, repeated)).tobytes() for v in values]})

    bitmaps = sent.groupBy("owner").applyInPandas(answer, "owner int, sender int, bitmap binary")

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for owner, n, low_bits, codes, bitmap in zip(*(batch[c] for c in ("owner", "n", "low_bits", "codes", "bitmap"))):
                marked = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=n).astype(bool)
                values = golomb_decode(codes, low_bits, n)[marked] + np.uint64(owner * width)
                yield pd.DataFrame({"fp": values.view(np.int64)})

    return sent.join(bitmaps, ["owner", "sender"]).mapInPandas(mark, "fp long").distinct()


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group rows of identical text: every row with keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest ``key`` stays; a null text counts as
    empty.  A null key is the smallest, and rows that repeat both key and text
    are all marked alike.  Only ``key`` and the new columns are returned.
    """
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    fingerprint = F.xxhash64("_text")
    repeated = stored(repeated_fingerprints(rows, fingerprint), "repeated-fingerprints")
    suspects = rows.withColumn("fp", fingerprint).join(repeated, "fp", "left_semi")
    # Grouping by the text itself is the byte comparison; copies within a partition are merged before the shuffle.
    groups = stored(suspects.groupBy("_text").agg(F.max("_key").alias("keep_id"), F.count("*").alias("group_size"))
                    .select(F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size"),
                    "equal-texts")
    digests = rows.select("_key", F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"))
    return digests.join(groups, "text_sha256", "left").select(
        F.col("_key").alias(key),
        F.when(F.col("group_size").isNull(), F.col("_key")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("_key").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256")


def run_exact_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of each group stays."""
    return exact_groups(read_documents(spark, base_dir))
