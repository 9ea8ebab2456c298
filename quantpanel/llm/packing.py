"""Packing of tokenised documents into training sequences with hardly any padding.

Documents longer than a window are first cut into full windows.  What is left
is packed by best-fit decreasing: the longest piece first, each into the open
window with the least room that still takes it.  A segment tree over the room
left finds that window in logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.common import read_documents, stored
from quantpanel.llm.token_store import TOKENIZER_FILE, shipped_encoder
from quantpanel.session import ship_package

WINDOW = 4096
END_ID = 2
#: A window with more empty places than this is cut into sequences that need no padding.
MOST_PADDING = 64
#: Tokens that one task packs at a time, on average.
BLOCK_TOKENS = 1 << 20


class OpenWindows:
    """Windows by the room left in them; each node of the tree counts the windows below it."""

    def __init__(self, most: int):
        self.width = 1 << most.bit_length()
        self.counts = [0] * (2 * self.width)
        self.windows: list[list[int]] = [[] for _ in range(most + 1)]

    def _count(self, room: int, by: int) -> None:
        node = room + self.width
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return a window with the least room of ``length`` or more, and its room."""
        counts, node = self.counts, length + self.width
        while not counts[node]:
            # Go up to the first node that has a subtree to its right, and look there.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node + (not counts[2 * node])
        room = node - self.width
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, window: int) -> list[list[int]]:
    """Places of ``lengths`` (1 to ``window``) by window, in the order in which they were put there."""
    packed: list[list[int]] = []
    rooms = OpenWindows(window)
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        number, room = rooms.take_tightest(length) or (len(packed), window)
        if number == len(packed):
            packed.append([])
        packed[number].append(k)
        if room > length:
            rooms.add(number, room - length)
    return packed


def sequence_lengths(filled: int, window: int, most_padding: int) -> list[int]:
    """Cuts a window's ``filled`` places into powers of two if more than ``most_padding`` would stay empty."""
    if window - filled <= most_padding:
        return [filled]
    return [1 << bit for bit in reversed(range(filled.bit_length())) if filled >> bit & 1]


def lay_out(lengths: np.ndarray, window: int, most_padding: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(piece, start in it, length, first piece of the window, sequence in the window, offset) of every part."""
    for pieces in best_fit_decreasing(lengths, window):
        ends = iter(enumerate(np.cumsum(sequence_lengths(int(lengths[pieces].sum()), window, most_padding)).tolist()))
        (number, end), start, at = next(ends), 0, 0
        for piece in pieces:
            done, length = 0, int(lengths[piece])
            while done < length:
                part = min(length - done, end - at)
                yield piece, done, part, pieces[0], number, at - start
                done, at = done + part, at + part
                if at == end and (following := next(ends, None)):
                    start, (number, end) = end, following


def tokenised_windows(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """A stored table of ``docs`` (doc_id, text) as token ids: doc_id, doc_tokens, start and ids.

    Every document ends with ``end_id`` and is cut after each ``window`` ids;
    ids are little-endian unsigned 32-bit integers.  A null text counts as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(tokenizer_path)
    name, end = os.path.basename(tokenizer_path), np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("array<struct<doc_tokens:long,start:long,ids:binary>>")
    def windows(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shipped_encoder(name)
        for texts in batches:
            found = (encoder.encode(x or "") + end for x in texts)
            yield pd.Series([[{"doc_tokens": len(ids) // 4, "start": k // 4, "ids": ids[k:k + 4 * window]} for k in range(0, len(ids), 4 * window)]
                             for ids in found], dtype=object)

    # The function stands there once only, so that no text is encoded twice.
    return stored(docs.select("doc_id", F.inline(windows("text"))).withColumn("piece", F.monotonically_increasing_id()), "token-windows")


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID,
                   most_padding: int = MOST_PADDING, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Sequences of at most ``window`` tokens that hold every token of ``docs`` (doc_id, text) once.

    Returns one row per piece of a document: doc_id, doc_tokens, start (the
    document's tokens before the piece), ids, sequence_id and offset (the
    sequence's tokens before the piece).  A sequence is padded to ``window``
    unless its length is a power of two.  Blocks of about ``block_tokens`` are
    packed apart from each other; only the emptiest windows of each are cut
    once more.  Rows that share a doc_id are documents of their own.
    """
    pieces = tokenised_windows(docs, tokenizer_path, window, end_id)
    full = F.octet_length("ids") == 4 * window
    # A window is cut into fewer sequences than it has bits, so these numbers are never given twice.
    spread = 2 * window.bit_length()
    columns = ["doc_id", "doc_tokens", "start", "ids"]
    tokens = pieces.where(~full).agg(F.sum(F.octet_length("ids").cast("long") / 4)).first()[0] or 0

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        ids, numbers = table["ids"].to_pylist(), table["piece"].to_pylist()
        parts = list(lay_out(np.array([len(x) // 4 for x in ids]), window, most_padding))
        piece, done, length, first, sequence, offset = zip(*parts)
        moved = table.take(pa.array(piece))
        return pa.table({
            "doc_id": moved["doc_id"], "doc_tokens": moved["doc_tokens"],
            "start": pa.array(moved["start"].to_numpy() + np.array(done)),
            "ids": pa.array([ids[p][4 * d:4 * (d + n)] for p, d, n in zip(piece, done, length)], pa.binary()),
            "sequence_id": pa.array([numbers[f] * spread + s for f, s in zip(first, sequence)], pa.int64()),
            "offset": pa.array(offset, pa.int64())})

    block = F.pmod(F.xxhash64("piece"), F.lit(1 + int(tokens) // block_tokens))
    packed = pieces.where(~full).groupBy(block).applyInArrow(
        pack, "doc_id long, doc_tokens long, start long, ids binary, sequence_id long, offset long")
    return pieces.where(full).select(*columns, (F.col("piece") * spread).alias("sequence_id"), F.lit(0).cast("long").alias("offset")).unionByName(packed)


def run_packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids.

    ``tokenizer_dir`` holds the tokenizer file; it defaults to the environment
    variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack_documents(read_documents(spark, base_dir).select("doc_id", "text"), path)
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
