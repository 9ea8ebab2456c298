"""Helpers shared by the corpus operators."""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.sources.staging import staged as stored

#: Every fifth document, by the checksum of its id, is held out of all training.
FOLDS = 5


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def held_out(key: str = "doc_id") -> Column:
    """Whether a document belongs to the held-out fifth; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % FOLDS == 0


def bounded_sample(df: DataFrame, most: int, *keys: str) -> DataFrame:
    """About ``most`` rows of ``df`` at the most, the same ones on every run.

    Rows are chosen by a hash of ``keys``; a smaller table is kept whole.
    """
    n = df.count()
    if n <= most:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(1_000_000)) < int(1_000_000 * most / n))


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join that must not send it whole to the driver and every executor.

    Spark guesses a table's size from its files, which says little after an
    explode or an aggregate.  Tables that grow with the corpus are joined by
    sorting, which spills to disk.
    """
    return df.hint("merge")


# Random odd multipliers and byte codes for hashing; fixed seed, so hashes agree between runs.
_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ASCII_SPACE = np.zeros(256, bool)
_ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = _BYTE_CODES[_LOWER]


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    with np.errstate(over="ignore"):
        up, down = np.full(n, _STEP), np.full(n, inverse)
        up[0] = down[0] = 1
        return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of a text's words: runs free of ASCII white space, with A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _ASCII_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(16, (len(data) + 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(_LOWER_CODES[data] * up[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A shorter text is one shingle as a whole; a text without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            total = mix(total * _STEP + hashes[k:k + count])
    return np.unique(total)
