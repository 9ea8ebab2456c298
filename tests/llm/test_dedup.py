"""Deduplication of texts and vectors, against brute force over small rows."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from quantpanel.llm import components, embedding_dedup, minhash_dedup
from quantpanel.llm.components import connected_components
from quantpanel.llm.embedding_dedup import near_duplicate_vectors, nearest_e8
from quantpanel.llm.exact_dedup import exact_groups, golomb_decode, golomb_encode, repeated_fingerprints
from quantpanel.llm.minhash_dedup import CHUNK_PLACES, CHUNKS, chunk_keys, near_duplicate_classes

DOCS = "doc_id long, text string, key string, fp string"


def classes(ids, links):
    """Smallest id that links reach from each id."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


@pytest.mark.parametrize("n", [0, 1, 2, 1000])
def test_golomb_code_round_trip(n):
    values = np.sort(np.random.default_rng(n).integers(0, 2**64 - 1, n, dtype=np.uint64))
    codes, low_bits = golomb_encode(values)
    assert (golomb_decode(codes, low_bits, n) == values).all()
    assert len(codes) <= 8 * n + 2  # both bit streams end on a whole byte


def test_exact_groups_keep_the_largest_id(spark):
    rows = [(1, "same", "x", "y"), (5, "same", "x", "y"), (3, "Same", None, None), (4, "", "a", "b"), (9, None, "a", "b"),
            (None, "alone", "", ""), (7, "x" * 300_000, "", ""), (8, "x" * 300_000, "", ""), (2, "same ", "", "")]
    found = {r["doc_id"]: r for r in exact_groups(spark.createDataFrame(rows, DOCS).repartition(4)).collect()}
    assert len(found) == len(rows)
    assert {i: (r["keep_id"], r["group_size"], r["kept"]) for i, r in found.items()} == {
        1: (5, 2, False), 5: (5, 2, True), 3: (3, 1, True), 4: (9, 2, False), 9: (9, 2, True), None: (None, 1, True),
        7: (8, 2, False), 8: (8, 2, True), 2: (2, 1, True)}
    assert found[9]["text_sha256"] == hashlib.sha256(b"").hexdigest()


def test_fingerprints_over_several_owners(spark):
    values = [random.Random(k).randrange(-2**63, 2**63) for k in range(500)]
    rows = spark.createDataFrame([(v,) for v in values + values[::7] + values[::7]], "v long").repartition(5)
    found = [r["fp"] for r in repeated_fingerprints(rows, rows["v"], owners=7).collect()]
    assert sorted(found) == sorted(values[::7])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert exact_groups(docs).count() == 0
    assert near_duplicate_classes(docs).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_connected_components_of_chain_and_star(spark):
    links = [(k, k + 1) for k in range(20, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (3, 5), (5, 3)]
    found = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = classes({i for link in links for i in link}, links)
    assert {i: found.get(i, i) for i in want} == want


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, words, percent):
    draw = random.Random(words)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = {}
    for base in range(12):
        text = draw.choices(vocabulary, k=draw.choice([4, 30, 200]))
        for _ in range(10):
            copy = list(text)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts[len(texts) * 3] = " ".join(copy)
    texts |= {1001: "one two", 1002: "ONE  two", 1003: "one", 1004: None, 1005: " \n", 1006: "", 1007: "long " * 50_000}
    rows = [(i, t, "clash", "clash") for i, t in texts.items()] + [(None, "one two", "", "")]
    found = {r["doc_id"]: r for r in near_duplicate_classes(spark.createDataFrame(rows, DOCS).repartition(3), words, percent).collect()}
    sets = {i: shingles(t, words) for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(texts, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = classes(texts, links)
    assert {i: found[i]["component_id"] for i in texts} == want
    assert all(found[i]["n_shingles"] == len(s) and found[i]["kept"] == (want[i] == i) for i, s in sets.items())
    assert found[None]["component_id"] is None and found[None]["kept"]


def test_index_misses_hardly_any_pair_at_the_threshold():
    # Signatures of sets that share 80 % of their union agree in each place with that probability.
    draw = np.random.default_rng(8)
    one = draw.integers(0, 2**16, (100_000, CHUNKS * CHUNK_PLACES), dtype=np.uint16)
    other = np.where(draw.random(one.shape) < 0.8, one, one + np.uint16(1))
    met = (chunk_keys(one) == chunk_keys(other)).any(axis=1)
    assert (~met).sum() <= 15


def test_nearest_lattice_point_beats_its_neighbours():
    points = np.random.default_rng(0).normal(size=(300, 8)) * 2
    found = nearest_e8(points)
    assert np.allclose(found.sum(1) % 2, 0) and np.allclose(2 * found, np.rint(2 * found))
    assert (((points - found)**2).sum(1) <= 1 + 1e-9).all()  # the lattice's covering radius is 1


def test_near_duplicate_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    rows, base = [], draw.normal(size=(20, 16))
    for k in range(200):
        vector = base[k % 20] + draw.normal(size=16) * draw.choice([0, 0.05, 0.12, 0.2])
        rows.append((k, [float(x) for x in vector], int(k % 3)))
    rows += [(300, rows[0][1], None), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, [None] + [1.0] * 15, 0),
             (305, [float("inf")] * 16, 0), (306, rows[0][1], 0), (307, [], 0)]
    found = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [r for r in rows if r[0] < 300 or r[0] == 306]
    cosine = lambda x, y: np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y)
    links = [(a[0], b[0]) for a, b in itertools.combinations(good, 2) if a[2] == b[2] and cosine(a[1], b[1]) >= 0.98]
    want = classes([r[0] for r in rows], links)
    assert {i: r["component_id"] for i, r in found.items()} == want
    assert {i: r["n_links"] for i, r in found.items()} == {i: sum(i in link for link in links) for i in want}


def test_growing_tables_are_not_broadcast(spark, monkeypatch):
    plans = []
    for module in (components, embedding_dedup, minhash_dedup):
        def noted(df, purpose, store=module.stored):
            if purpose in ("links", "buckets", "pairs", "vector-links", "rare-shingles", "confirmed-pairs"):
                plans.append(df._jdf.queryExecution().executedPlan().toString())
            return store(df, purpose)
        monkeypatch.setattr(module, "stored", noted)
    words = [f"w{i}" for i in range(60)]
    texts = [(i, " ".join([*words, f"end{i}"])) for i in range(20)]
    assert near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).where("kept").count() == 1
    vectors = [(i, 1, [1.0, 2.0, i / 1000]) for i in range(20)]
    near_duplicate_vectors(spark.createDataFrame(vectors, "vec_id long, label int, embedding array<float>")).count()
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_texts_are_cut_by_one_python_worker_a_task(spark, monkeypatch):
    calls = {}

    def noted(df, purpose, store=minhash_dedup.stored):
        calls[purpose] = df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        return store(df, purpose)
    monkeypatch.setattr(minhash_dedup, "stored", noted)
    texts = [(i, " ".join(f"w{i}-{k}" for k in range(30))) for i in range(5)] + [(7, None), (8, "")]
    assert near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).where("kept").count() == 7
    assert calls["shingles-apart"] == 1
    assert calls["buckets"] == 2  # the keys are counted first, then joined with the counts
