"""Tokenisation round trips, token files and the mix of sources."""

import io
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from quantpanel.llm import byte_bpe
from quantpanel.llm.byte_bpe import RANKS_FILE, SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts, merge_piece, read_ranks, token_digests
from quantpanel.llm.mixing import draw_mix, mix_sources, source_targets, word_counts
from quantpanel.llm.token_store import TOKENIZER_FILE, ShardWriter, read_shard, read_token_shards, write_token_shards

ODD = [None, "", " ", "a\x1c b\x85c  \n\n d", "It's 123 déjà vu 中文 😀", "<|endoftext|>", "ab" * 50_000]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def test_byte_bpe_equals_the_library(ranks_path):
    ranks = read_ranks(ranks_path)
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = ByteBpe(ranks, memory_words=500)
    draw = random.Random(5)
    letters = "abcdest '.,!1\n\t\r\x1c\x1f\x85  　éß中😀́"
    texts = ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(3000)] + [t for t in ODD[1:]]
    for text in texts:
        ids = own.encode(text).tolist()
        assert ids == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_equal_ranks_merge_leftmost_first():
    ranks = {b"a": 0, b"b": 1, b"aa": 2, b"aaa": 3}
    assert merge_piece(b"aaab", ranks) == [3, 1]
    assert merge_piece(b"aaaaab", ranks) == [2, 3, 1]


def test_short_pieces_merge_like_long_ones(ranks_path, monkeypatch):
    ranks, chance = read_ranks(ranks_path), random.Random(5)
    pieces = ["".join(chance.choices("aeinst \u00e9", k=n)).encode() for n in range(1, 60)]
    short = [merge_piece(piece, ranks) for piece in pieces]
    monkeypatch.setattr(byte_bpe, "SHORT_PIECE", 0)
    assert [merge_piece(piece, ranks) for piece in pieces] == short


def test_encoded_column_decodes_to_the_text(spark, ranks_path):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(ODD)], "doc_id long, text string, decoded string")
    rows = decode_ids(encode_texts(docs, ranks_path), ranks_path).orderBy("doc_id").collect()
    assert [bytes(r["decoded"]).decode() for r in rows] == [t or "" for t in ODD]
    assert [r["n_tokens"] for r in token_digests(docs, ranks_path).orderBy("doc_id").collect()] == [len(r["token_ids"]) for r in rows]


def test_shard_round_trip():
    draw = np.random.default_rng(6)
    docs = [(k - 2, draw.integers(0, 2**32, draw.choice([0, 1, 7, 300]), dtype=np.uint32)) for k in range(40)]
    out = io.BytesIO()
    writer = ShardWriter(out, block_ids=64)
    for doc_id, ids in docs:
        writer.add(doc_id, ids.astype("<u4").tobytes())
    assert writer.close() == sum(len(ids) for _, ids in docs)
    place = 0
    for (doc_id, ids), (found, start, parts) in zip(docs, read_shard(out), strict=True):
        assert (found, start) == (doc_id, place) and np.array_equal(np.concatenate([np.zeros(0, int), *parts]), ids)
        place += len(ids)


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = dict(enumerate([*ODD, "J\u030c H\u0331 T\u0308 W\u030a Y\u030a, aJ\u030c.", "MiXed Case words, don't", "Σίσυφος ΟΔΟΣ é ́x"]))
    docs = spark.createDataFrame([(k, t, 1) for k, t in reversed(texts.items())], "doc_id long, text string, shard int").repartition(4)
    rows = sorted(read_token_shards(write_token_shards(docs, path, scratch), scratch).collect())
    place = 0
    for row, (doc_id, text) in zip(rows, texts.items(), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row) == (doc_id, place, len(ids), zlib.crc32(ids.tobytes()))
        place += len(ids)
    empty = spark.createDataFrame([], docs.schema)
    assert read_token_shards(write_token_shards(empty, path, scratch), scratch).count() == 0


def test_targets_are_shared_by_weight_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, size long")
    found = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # 450 words: a stops at 20; b, c and the source without a name weigh 2, 1 and 5, which stops at 180; b stops at 200 of the rest.
    assert {k: round(v, 6) for k, v in found.items()} == {"a": 20, None: 180, "b": 166.666667, "c": 83.333333}


def test_mix_meets_targets_over_many_blocks(spark):
    draw = random.Random(7)
    rows = [(k, draw.choice("aaaab"), draw.randrange(200)) for k in range(3000)] + [(9000, "c", 0), (None, None, 5)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    drawn = draw_mix(sizes, source_targets(sizes), block_rows=200)
    found = drawn.collect()
    assert len(found) == len(rows) and sorted(map(str, found)) == sorted(map(str, drawn.collect()))
    for source in "ab":
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) < 30
        assert {r["copies"] for r in own} <= {0, 1, 2}


def test_mixed_documents_keep_their_columns(spark):
    rows = [(k, "some words " * (k % 5), f"s{k % 3}", "clash") for k in range(60)] + [(None, None, None, ""), (1, "twice", "s1", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(mixed.intersect(docs)).count() <= 62
    assert mixed.subtract(docs).count() == 0
    assert mix_sources(docs.limit(0)).count() == 0
    assert {r["doc_id"]: r["size"] for r in word_counts(docs).where("doc_id != 1 AND doc_id < 5 OR doc_id IS NULL").collect()} == {0: 0, 2: 4, 3: 6, 4: 8, None: 0}
