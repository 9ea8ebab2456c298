"""Packed sequences hold every token once, with little padding."""

import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quantpanel.llm.packing import best_fit_decreasing, lay_out, pack_documents
from quantpanel.llm.token_store import TOKENIZER_FILE, WordEncoder


def plain_best_fit(lengths, window):
    """The same rule by looking at every open window."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else window) - length)
    return sorted(rooms)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 37), min_size=1, max_size=60))
def test_best_fit_takes_the_tightest_window(lengths):
    packed = best_fit_decreasing(np.array(lengths), 37)
    assert sorted(k for pieces in packed for k in pieces) == list(range(len(lengths)))
    assert sorted(37 - sum(lengths[k] for k in pieces) for pieces in packed) == plain_best_fit(lengths, 37)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 64), min_size=1, max_size=30), st.integers(0, 10))
def test_layout_has_no_gaps_and_little_padding(lengths, most_padding):
    sequences, places = defaultdict(int), defaultdict(list)
    for piece, start, length, first, number, offset in lay_out(np.array(lengths), 64, most_padding):
        assert offset == sequences[first, number]
        sequences[first, number] += length
        places[piece] += range(start, start + length)
    assert all(places[k] == list(range(n)) for k, n in enumerate(lengths))
    assert all(size & (size - 1) == 0 or 64 - size <= most_padding for size in sequences.values())


def test_packed_documents_hold_the_tokenizers_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    texts = [None, "", "One. Two, three", "x " * 9000, "one", "one", "déjà vu " * 40]
    docs = spark.createDataFrame([(k // 2 if k else None, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = pack_documents(docs, path, window=256, block_tokens=500).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = sorted((k // 2 if k else -1, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])) for k, t in enumerate(texts))
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["start"]):
        found[-1 if row["doc_id"] is None else row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    together = defaultdict(list)
    for doc_id, ids in expected:
        together[doc_id] += ids
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in together.items()}
    assert found[-1] == [2] and found[3] == list(expected[-1][1])
    sequences = defaultdict(int)
    for row in sorted(rows, key=lambda r: r["offset"]):
        assert row["offset"] == sequences[row["sequence_id"]]
        sequences[row["sequence_id"]] += len(row["ids"]) // 4
    assert max(sequences.values()) == 256
    assert pack_documents(docs.limit(0), path).collect() == []


def test_tokenizers_that_keep_case_get_whole_texts():
    folder = os.environ["TOKENIZER_DIR"]
    for name in ("byte_bpe_50k.json", TOKENIZER_FILE):
        tokenizer = Tokenizer.from_file(os.path.join(folder, name))
        encoder = WordEncoder(os.path.join(folder, name))
        for text in ("Hello,  World.\n\nIt's 3.5 OK", " a", ""):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
