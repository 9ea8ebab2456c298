"""Byte-level BPE encoding and decoding by a table of merge ranks.

A text is cut by a split pattern; each piece is merged on its own, lowest rank
first and leftmost among equal ranks.  A short piece keeps its pair ranks in a
list.  For longer ones a segment tree over the byte positions holds the lowest
pair rank below each node, so a merge costs a few logarithmic updates and a
piece of a million bytes stays affordable.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.common import read_documents
from quantpanel.session import ship_package

#: Split pattern of the 50k byte-level vocabularies.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: White space and then visible characters.  Python's ``\s`` also holds the four
#: separator controls, which the split pattern counts as visible.
WORD_PATTERN = r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+"
#: Encoded words that a Python worker remembers before it starts afresh.
MEMORY_WORDS = 300_000
NO_RANK = 1 << 32
#: Up to so many bytes, searching a list for the lowest rank is faster than keeping a tree.
SHORT_PIECE = 100


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    find = ranks.get
    starts = list(range(len(piece) + 1))
    pairs = [find(piece[i:i + 2], NO_RANK) for i in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) < NO_RANK:
        k = pairs.index(least)
        del starts[k + 1], pairs[k]
        if k < len(pairs):
            pairs[k] = find(piece[starts[k]:starts[k + 2]], NO_RANK)
        if k:
            pairs[k - 1] = find(piece[starts[k - 1]:starts[k + 1]], NO_RANK)
    return [ranks[piece[start:end]] for start, end in zip(starts, starts[1:])]


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece after all merges."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    if n <= SHORT_PIECE:
        return _merge_short(piece, ranks)
    find = ranks.get
    # Each node holds the least ``rank * n + start`` of the pairs below it, which
    # is the leftmost among those of the lowest rank.
    none = NO_RANK * n
    width = 1 << (n - 1).bit_length()
    level = [find(piece[i:i + 2], NO_RANK) * n + i for i in range(n - 1)] + [none] * (width - n + 1)
    levels = [level]
    while len(level) > 1:
        level = list(map(min, level[::2], level[1::2]))
        levels.append(level)
    tree = [none]
    for level in reversed(levels):
        tree += level
    after = list(range(1, n + 2))  # start of the next live token
    before = list(range(-1, n))
    while (least := tree[1]) < none:
        start = least % n
        gone = after[start]
        end = after[start] = after[gone]
        before[end] = start
        previous = before[start]
        changed = [(gone, none),
                   (start, find(piece[start:after[end]], NO_RANK) * n + start if end < n else none)]
        if previous >= 0:
            changed.append((previous, find(piece[previous:end], NO_RANK) * n + previous))
        for leaf, value in changed:
            node = leaf + width
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    ids, start = [], 0
    while start < n:
        end = after[start]
        ids.append(ranks[piece[start:end]])
        start = end
    return ids


class ByteBpe:
    """Encoder and decoder over one rank table.

    Tokens never span a step from a visible character to white space, so a
    text is first cut there and each word with its leading white space is
    encoded once and then remembered.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, memory_words: int = MEMORY_WORDS):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern)
        self.words = re.compile(WORD_PATTERN)
        self.memory_words = memory_words
        self.memory: dict[str, bytes] = {}

    def encode_word(self, word: str) -> bytes:
        ids = [token for piece in self.pieces.findall(word) for token in merge_piece(piece.encode("utf-8", "surrogatepass"), self.ranks)]
        return struct.pack(f"={len(ids)}I", *ids)

    def encode(self, text: str) -> np.ndarray:
        """Token ids as unsigned 32-bit integers."""
        if len(self.memory) > self.memory_words:
            self.memory.clear()
        memory, ids = self.memory, []
        for word in self.words.findall(text):
            known = memory.get(word)
            if known is None:
                known = self.encode_word(word)
                if len(word) < 100:
                    memory[word] = known
            ids.append(known)
        return np.frombuffer(b"".join(ids), np.uint32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_ENCODERS: dict[str, ByteBpe] = {}


def shipped_encoder(name: str) -> ByteBpe:
    """The encoder of a rank file that the session sent to every executor."""
    if name not in _ENCODERS:
        _ENCODERS[name] = ByteBpe(read_ranks(SparkFiles.get(name)))
    return _ENCODERS[name]


def _ship_ranks(spark: SparkSession, path: str) -> str:
    ship_package(spark)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with a column of token ids; a null or empty text has none.

    All other columns pass through; a column already named ``into`` is replaced.
    """
    name = _ship_ranks(docs.sparkSession, ranks_path)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shipped_encoder(name)
        for texts in batches:
            yield pd.Series([encoder.encode(x or "").view(np.int32) for x in texts], dtype=object)

    return docs.withColumn(into, encode(F.col(text)))


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that a column of token ids stands for; null ids give empty bytes."""
    name = _ship_ranks(docs.sparkSession, ranks_path)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shipped_encoder(name)
        for rows in batches:
            yield pd.Series([b"" if x is None else encoder.decode(x) for x in rows], dtype=object)

    return docs.withColumn(into, decode(F.col(ids)))


def token_digests(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with n_tokens, ids_sha256 and decoded_sha256 in place of the text.

    Encodes and decodes like :func:`encode_texts` and :func:`decode_ids`, but in
    one pass that only sends digests back, for an audit of a whole corpus.
    ids_sha256 is over the decimal ids joined by one space.
    """
    name = _ship_ranks(docs.sparkSession, ranks_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = shipped_encoder(name)
        for texts in batches:
            rows = []
            for x in texts:
                ids = encoder.encode(x or "").tolist()
                rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(encoder.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    kept = [c for c in docs.columns if c not in (text, "n_tokens", "ids_sha256", "decoded_sha256")]
    return docs.withColumn("_digest", digest(F.col(text))).select(*kept, "_digest.*")


def run_token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and decoded bytes of every document.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment
    variable TOKENIZER_DIR.  A null text counts as empty.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return token_digests(read_documents(spark, base_dir).select("doc_id", "text"), path)
