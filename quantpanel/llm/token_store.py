"""Token-id files for training: fixed-size blocks of ids, stored as compressed byte planes.

A shard file holds the ids of consecutive documents.  Ids are cut into blocks of
a fixed size; a block's 32-bit ids are transposed into four byte planes, each
compressed by zstandard, so the mostly equal high bytes cost next to nothing.
A footer keeps the index of blocks and documents, so any block can be read on
its own.

Layout: ``planes... footer footer_length(8 bytes) magic(8 bytes)``; the footer is
a compressed NumPy archive of ``blocks`` (offset, ids, four plane lengths) and
``documents`` (doc_id, ids).
"""

from __future__ import annotations

import io
import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quantpanel.llm.common import read_documents, stored
from quantpanel.session import run_dir, ship_package

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1 << 16
MAGIC = b"IDPLANE1"
#: Normalisation and split pattern of tokenizers that ignore case and white space.
WORD_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Stands for a null doc_id in the footer.
NULL_ID = -(1 << 63)
#: Encoded words that a Python worker remembers before it starts afresh.
MEMORY_WORDS = 1_200_000


def pack_block(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of a block of unsigned 32-bit ids, lowest byte first."""
    planes = np.ascontiguousarray(ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T)
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(plane.tobytes()) for plane in planes]


def unpack_block(planes: list[bytes], n: int) -> np.ndarray:
    """The ids that :func:`pack_block` packed."""
    expand = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(expand(plane, max_output_size=n), np.uint8) for plane in planes])
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class ShardWriter:
    """Writes documents' ids to one open binary stream, a block at a time."""

    def __init__(self, out, block_ids: int = BLOCK_IDS):
        self.out, self.block_bytes = out, 4 * block_ids
        self.waiting = bytearray()
        self.offset = 0
        self.blocks: list[tuple[int, ...]] = []
        self.doc_ids: list[int] = []
        self.counts: list[int] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        """``ids``: little-endian unsigned 32-bit integers."""
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids) // 4)
        self.waiting += ids
        whole = len(self.waiting) - len(self.waiting) % self.block_bytes
        if whole:
            for start in range(0, whole, self.block_bytes):
                self._flush(bytes(self.waiting[start:start + self.block_bytes]))
            del self.waiting[:whole]

    def _flush(self, data: bytes) -> None:
        planes = pack_block(np.frombuffer(data, "<u4"))
        self.blocks.append((self.offset, len(data) // 4, *map(len, planes)))
        for plane in planes:
            self.out.write(plane)
            self.offset += len(plane)

    def close(self) -> int:
        """Write what is left and the footer; returns the number of ids."""
        if self.waiting:
            self._flush(bytes(self.waiting))
        footer = io.BytesIO()
        np.savez_compressed(footer, blocks=np.array(self.blocks, np.int64).reshape(-1, 6),
                            documents=np.array([self.doc_ids, self.counts], np.int64))
        self.out.write(footer.getvalue())
        self.out.write(len(footer.getvalue()).to_bytes(8, "little") + MAGIC)
        return sum(self.counts)


def read_shard(source) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """(doc_id, first id's place in the shard, ids in parts) of each document of a seekable stream."""
    end = source.seek(0, io.SEEK_END)
    source.seek(end - 16)
    tail = source.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a token-id shard")
    size = int.from_bytes(tail[:8], "little")
    source.seek(end - 16 - size)
    footer = np.load(io.BytesIO(source.read(size)))
    blocks = iter(footer["blocks"].tolist())
    block, start = np.zeros(0, "<u4"), 0
    for doc_id, n in footer["documents"].T.tolist():
        parts, missing = [], n
        while missing:
            if not len(block):
                offset, count, *lengths = next(blocks)
                source.seek(offset)
                block = unpack_block([source.read(length) for length in lengths], count)
            parts.append(block[:missing])
            missing -= len(parts[-1])
            block = block[len(parts[-1]):]
        yield doc_id, start, parts
        start += n


def _splits_words(settings: dict) -> bool:
    """Whether a tokenizer file ignores case, drops white space and cuts words by ``WORD_SPLIT``."""
    normalizers = (settings.get("normalizer") or {}).get("normalizers", [])
    first = next(iter((settings.get("pre_tokenizer") or {}).get("pretokenizers", [])), {})
    return [x["type"] for x in normalizers] == WORD_NORMALIZERS and first.get("pattern") == {"Regex": WORD_SPLIT}


class WordEncoder:
    """Encodes texts with a tokenizer file, remembering each word's ids if the tokenizer allows it.

    Some tokenizers ignore case and cut a text at white space, and before a
    comma or full stop that follows a letter or digit.  A text's ids are then
    those of such parts one after the other, and each part is encoded
    once.  Only ASCII words are looked up in lower case: a letter and its accent
    may compose in lower case alone, and the tokenizer composes first.  Other
    tokenizers get whole texts.  Special tokens' strings count as text.
    """

    def __init__(self, path: str, memory_words: int = MEMORY_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            self.by_word = _splits_words(json.load(file))
        self.memory: dict[bytes, bytes] = {}
        self.memory_words = memory_words

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            whole = text.encode("utf-8", "replace").decode()
            return np.array(self.tokenizer.encode(whole, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.memory) > self.memory_words:
            self.memory.clear()
        data = text.encode("utf-8", "replace")
        words = data.lower().split() if data.isascii() else [w.lower() if w.isascii() else w for w in data.split()]
        new = set(words).difference(self.memory)
        if new:
            ends = {w: w[:-1] for w in new if w[-1:] in (b",", b".") and w[-2:-1].isalnum()}
            parts = list(new.difference(ends).union(ends.values(), (b",", b".")).difference(self.memory))
            found = self.tokenizer.encode_batch_fast([w.decode() for w in parts], add_special_tokens=False)
            self.memory.update((w, struct.pack(f"<{len(x.ids)}I", *x.ids)) for w, x in zip(parts, found, strict=True))
            self.memory.update((w, self.memory[part] + self.memory[w[-1:]]) for w, part in ends.items())
        return b"".join(map(self.memory.__getitem__, words))


_ENCODERS: dict[str, WordEncoder] = {}


def shipped_encoder(name: str) -> WordEncoder:
    """The encoder of a tokenizer file that the session sent to every executor."""
    if name not in _ENCODERS:
        _ENCODERS[name] = WordEncoder(SparkFiles.get(name))
    return _ENCODERS[name]


def write_token_shards(docs: DataFrame, tokenizer_path: str, out_dir: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) to shard files, in ascending doc_id order.

    Returns the stored list of shards: shard (0, 1, ... in order), path, n_ids
    and start, the ids in all shards before it.  A null text counts as empty, a
    null doc_id comes first, rows that share a doc_id are ordered by a hash of
    their texts, and every document ends with ``end_id``.  Each
    attempt at a task writes a file of its own and only finished ones are
    listed, so lost executors leave no half-written shard in the list.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shipped_encoder(name)
        writer = None
        for batch in batches:
            if writer is None:
                store, folder = fs.FileSystem.from_uri(out_dir)
                store.create_dir(folder, recursive=True)
                shard, path = int(batch["shard"].iloc[0]), f"{folder}/{uuid.uuid4().hex}.ids"
                out = store.open_output_stream(path)
                writer = ShardWriter(out)
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                writer.add(int(doc_id), encoder.encode(text) + end)
        if writer is not None:
            n_ids = writer.close()
            out.close()
            yield pd.DataFrame({"shard": [shard], "path": [os.path.basename(path)], "n_ids": [n_ids]})

    rows = docs.select(F.coalesce("doc_id", F.lit(NULL_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("order", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "order").sortWithinPartitions("doc_id", "order").drop("order")
    written = stored(ordered.withColumn("shard", F.spark_partition_id())
                     .mapInPandas(write, "shard int, path string, n_ids long"), "token-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return stored(written.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))), "token-index")


def read_token_shards(shards: DataFrame, out_dir: str) -> DataFrame:
    """Documents read back from the files that ``shards`` lists.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, the checksum of the ids as little-endian unsigned 32-bit integers.
    """
    ship_package(shards.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(out_dir)
        for batch in batches:
            for path, base in zip(batch["path"], batch["start"], strict=True):
                rows = []
                with store.open_input_file(f"{folder}/{path}") as source:
                    for doc_id, start, parts in read_shard(source):
                        crc = 0
                        for part in parts:
                            crc = zlib.crc32(np.ascontiguousarray(part), crc)
                        rows.append((doc_id, base + start, sum(map(len, parts)), crc))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = shards.repartitionByRange(max(1, shards.count()), "shard")
    found = spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != NULL_ID, F.col("doc_id")))


def run_token_files(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to shard files and read them back.

    ``tokenizer_dir`` holds the tokenizer file; it defaults to the environment
    variable TOKENIZER_DIR.  The files stay in the cluster's shared folder.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    out_dir = run_dir(spark, "token-ids")
    return read_token_shards(write_token_shards(read_documents(spark, base_dir), path, out_dir), out_dir)
