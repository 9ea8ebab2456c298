"""The hash-tree manifest against a plain recursive tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quantpanel.llm.merkle import GrowingTree, check_copies, fold_witness, prove_rows, record_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of ``nodes``, and the (before, after) steps of each of them."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[k:k + 8] for k in range(0, len(nodes), 8)]
    root, above = plain_tree([sha("".join(run)) for run in runs])
    return root, [[("".join(run[:k]), "".join(run[k + 1:])), *above[r]] for r, run in enumerate(runs) for k in range(len(run))]


@pytest.mark.parametrize("n", [1, 2, 8, 9, 64, 65, 75, 513])
def test_growing_tree_equals_a_plain_one(n):
    leaves = [sha(str(k)) for k in range(n)]
    tree = GrowingTree()
    nodes = [tree.append(leaf) for leaf in leaves]
    root, steps = plain_tree(leaves)
    assert tree.finish() == root
    for node, expected in zip(nodes, steps, strict=True):
        found = []
        while node.parent:
            found.append((node.before, node.after))
            node = node.parent
        assert found == expected


def test_witnesses_of_groups_larger_than_a_block(spark):
    sizes = {None: 1, "": 3, "a": 1100, "é": 9}
    rows = spark.createDataFrame([(k, g, sha(f"{g}{k}"), "own") for g, n in sizes.items() for k in range(n)],
                                 "n int, g string, leaf string, root string")
    # Every partition stays on its own, as on large tables.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prove_rows(rows, "leaf", "g", "n").withColumn("folded", fold_witness("leaf", "witness")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    trees = {g: plain_tree([sha(f"{g}{k}") for k in range(n)]) for g, n in sizes.items()}
    root, above = plain_tree([trees[g][0] for g in sizes])
    upper = dict(zip(sizes, above))
    assert len(found) == sum(sizes.values())
    for row in found:
        assert (row["subroot"], row["root"], row["folded"]) == (trees[row["g"]][0], root, root)
        assert [tuple(step) for step in row["witness"]] == trees[row["g"]][1][row["n"]] + upper[row["g"]]


def test_odd_rows_and_altered_copies(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, copy string, leaf int"
    rows = [(1, "s", "en", 2, "é1", "é1", 0), (1, "s", "en", 2, "é1", "e1", 0), (None, None, None, None, None, None, 0), (3, "", "en", 0, "", None, 0)]
    found = check_copies(spark.createDataFrame(rows, schema), "copy").collect()
    assert sorted((r["doc_id"] or 0, r["verified"]) for r in found) == [(0, True), (1, False), (1, True), (3, False)]
    assert {r["leaf"] for r in found} == {sha("1:11:s2:en1:23:é1"), sha("-----"), sha("1:30:2:en1:00:")}
    assert check_copies(spark.createDataFrame([], schema), "copy").collect() == []


def test_record_digest_separates_values(spark):
    row = spark.range(1).select(record_digest(F.lit("ab"), F.lit("c")).alias("x"), record_digest(F.lit("a"), F.lit("bc")).alias("y")).first()
    assert row["x"] == sha("2:ab1:c") != row["y"]
