"""The prefix trie and its parts against plain Python."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from quantpanel.llm.conversation_trie import conversation_trie, prefix_report
from quantpanel.llm.list_ranking import rank_list


def plain_report(turns, ids):
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved, digest of the ends) of every node."""
    talks = {c: tuple((role or "", text or "") for _, role, text in sorted(turns.get(c, []), key=lambda t: (t[0] is not None, t[0]))) for c in ids}
    members = defaultdict(list)
    for c, talk in sorted(talks.items()):
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(c)
    rows = []
    for node, found in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in found if talks[c] == node)
        rows.append((found[0], len(node), members[node[:-1]][0] if node else None, len(found), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return set(rows)


def test_report_equals_a_plain_trie(spark):
    # Turns made up for the test: few different texts, so that many beginnings are shared.
    draw = random.Random(3)
    turns = {c: [(k or None, draw.choice(["user", None]), draw.choice(["a", "bb", "", None, "ccc"])) for k in range(draw.randrange(5))] for c in range(60)}
    rows = [(c, *turn) for c, talk in turns.items() for turn in talk]
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 0, "user", "a")], "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("clash"))
    ids = spark.createDataFrame([(c,) for c in [*turns, *turns, None]], "conv_id long")
    assert {tuple(r) for r in prefix_report(table, ids).collect()} == plain_report(turns, list(turns))
    nodes, ends = conversation_trie(table, walked_rows=5, chained_children=3)
    written = [c for c in turns if turns[c]]
    assert {tuple(r)[:7] for r in nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars").collect()} == {
        r[:7] for r in plain_report(turns, written)}
    assert sorted(r["conv_id"] for r in ends.collect()) == written
    assert prefix_report(table.limit(0)).collect() == []


def test_list_ranking(spark):
    order = list(range(300))
    random.Random(4).shuffle(order)
    links = [(x, order[k - 1] if k else None, order[k + 1] if k + 1 < len(order) else None) for k, x in enumerate(order)]
    found = rank_list(spark.createDataFrame(links, "id long, before long, after long"), walked_rows=20).collect()
    assert sorted((r["position"], r["id"]) for r in found) == list(enumerate(order))
