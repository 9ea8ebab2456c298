"""The prefix trie of a set of conversations, and what sharing prefixes saves.

Every beginning that conversations have in common is one node.  A tour of the
trie enters and leaves each node once; its steps form a linked list, whose
positions are found by list ranking.  All of a node's subtree lies between its
two steps, so sums over subtrees are differences of running totals along the tour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quantpanel.llm.common import stored
from quantpanel.llm.list_ranking import WALKED_ROWS, rank_list
from quantpanel.operators.ordering import in_order, running_totals
from quantpanel.session import ship_package

#: Children that are chained within one task, on average at the most.
CHAINED_CHILDREN = 10_000


def _prefixes(turns: DataFrame) -> DataFrame:
    """A stored table of conv_id, depth, keys of the beginning that ends with the turn (k1, k2) and of the one before it (p1, p2), and chars.

    A key is the exclusive-or of one hash for each turn and its place, so that
    even a conversation of many millions of turns is not worked off in one task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, role).alias("h2"), F.char_length(text).cast("long").alias("chars"))
    placed = running_totals(in_order(hashed, "conv_id", "turn", "h1", "h2"), ["conv_id"], sums={"depth": F.lit(1)})
    placed = stored(placed.withColumn("h1", F.xxhash64("depth", "h1")).withColumn("h2", F.xxhash64("depth", "h2")), "turns")
    keyed = running_totals(placed, ["conv_id"], xors={"k1": F.col("h1"), "k2": F.col("h2")})
    return stored(keyed.select("conv_id", "depth", "k1", "k2", F.col("k1").bitwiseXOR(F.col("h1")).alias("p1"),
                               F.col("k2").bitwiseXOR(F.col("h2")).alias("p2"), "chars"), "prefixes")


def _nodes(prefixes: DataFrame, ids: DataFrame) -> DataFrame:
    """A stored table of the trie's nodes with their parents; ``ids`` lists all conversations."""
    zero = F.lit(0).cast("long")
    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        zero.alias("depth"), zero.alias("k1"), zero.alias("k2"), "n_convs", "conv_id", *(F.lit(None).cast("long").alias(p) for p in ("p1", "p2")), zero.alias("chars"))
    found = prefixes.groupBy("depth", "k1", "k2").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), *(F.first(c).alias(c) for c in ("p1", "p2", "chars")))
    nodes = stored(found.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"),
                           F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return stored(nodes.join(parents, ["depth", "p1", "p2"], "left").drop("p1", "p2"), "trie")


def _tour(nodes: DataFrame, chained_children: int) -> tuple[DataFrame, DataFrame]:
    """Steps of a tour of the trie as a linked list (id, before, after), and the number of each parent's children.

    Node v is entered by step 2v and left by step 2v + 1.  Siblings are chained in
    groups of bounded size, and the groups of a parent are chained in turn.
    """
    groups = 1 + nodes.count() // chained_children
    children = nodes.select("node", "parent", F.pmod(F.xxhash64("node"), F.lit(groups)).alias("group"))
    own, of_parent = Window.partitionBy("parent", "group").orderBy("node"), Window.partitionBy("parent").orderBy("group")
    ends = stored(children.where("parent IS NOT NULL").groupBy("parent", "group").agg(
        F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n")), "siblings")
    beside = ends.select("parent", "group", F.lag("last").over(of_parent).alias("last_before"), F.lead("first").over(of_parent).alias("first_after"))
    family = stored(ends.groupBy(F.col("parent").alias("node")).agg(
        F.min_by("first", "group").alias("first"), F.max_by("last", "group").alias("last"), F.sum("n").alias("n_children")), "families")
    chained = (children.select("*", F.lag("node").over(own).alias("left"), F.lead("node").over(own).alias("right"))
               .join(beside, ["parent", "group"], "left").join(family, "node", "left"))
    left, right = F.coalesce("left", "last_before"), F.coalesce("right", "first_after")
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    steps = F.array(
        F.struct(enter.alias("id"), F.coalesce(left * 2 + 1, F.col("parent") * 2).alias("before"), F.coalesce(F.col("first") * 2, leave).alias("after")),
        F.struct(leave.alias("id"), F.coalesce(F.col("last") * 2 + 1, enter).alias("before"), F.coalesce(right * 2, F.col("parent") * 2 + 1).alias("after")))
    return chained.select(F.inline(steps)), family.select("node", "n_children")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, walked_rows: int = WALKED_ROWS,
                      chained_children: int = CHAINED_CHILDREN) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of ``turns`` (conv_id, turn, role, text), and where each conversation ends.

    A conversation's turns are ordered by turn, null first, ties in a fixed
    order; a null role or text counts as empty, and rows without conv_id are left
    out.  ``conversations`` (conv_id) names those without turns as well.

    Nodes: node, parent, depth, conv_id (the smallest that starts with the node's
    turns), parent_conv_id, n_convs, n_children, n_leaves (childless nodes in the
    subtree) and saved_chars: what the subtree's nodes spare if the last text of
    each is stored once for all its conversations.  The root has depth 0; without
    conversations there is none.  Ends: conv_id and node.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    prefixes = _prefixes(turns)
    ids = prefixes.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id")).distinct()
    ids = stored(ids, "conversations")
    nodes = _nodes(prefixes, ids)
    tour, family = _tour(nodes, chained_children)
    nodes = nodes.join(family, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    values = nodes.select((F.col("node") * 2).alias("id"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                          ((F.col("n_convs") - 1) * F.col("chars")).alias("spared"))
    steps = rank_list(tour, walked_rows).join(values, "id", "left").fillna(0, ["leaf", "spared"])
    totals = running_totals(in_order(steps, "position"), [], sums={"leaves": F.col("leaf"), "saved": F.col("spared")})
    # What is summed up after entering a node until leaving it, and the node's own value.
    inside = lambda total, value: F.sum(F.when(F.col("id") % 2 == 1, F.col(total)).otherwise(F.col(value) - F.col(total)))
    subtrees = totals.groupBy(F.shiftright("id", 1).alias("node")).agg(inside("leaves", "leaf").alias("n_leaves"), inside("saved", "spared").alias("saved_chars"))

    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "k1", "k2")).alias("end"))
    zero = F.lit(0).cast("long")
    last = ids.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(F.col(f"end.{c}"), zero).alias(c) for c in ("depth", "k1", "k2")))
    ends = last.join(nodes.select("depth", "k1", "k2", "node"), ["depth", "k1", "k2"]).select("conv_id", "node")
    return nodes.join(subtrees, "node").select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"), ends


def list_digests(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and sha256 of its integers ``value``, in ascending order and joined by commas.

    A long list is joined in parts; only the digest goes over all of them, one after the other.
    """
    ship_package(rows.sparkSession)
    parts = in_order(rows.select(key, value), key, value).groupBy(key, "_part").agg(
        F.array_join(F.sort_array(F.collect_list(value)).cast("array<string>"), ",").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = found = None
        for batch in batches:
            keys, digests = [], []
            for at, text in zip(batch[key].to_pylist(), batch["text"].to_pylist()):
                if found and at == current:
                    found.update(b"," + text.encode())
                    continue
                if found:
                    keys.append(current)
                    digests.append(found.hexdigest())
                current, found = at, hashlib.sha256(text.encode())
            yield pa.record_batch({key: pa.array(keys, pa.int64()), "sha256": pa.array(digests, pa.string())})
        if found:
            yield pa.record_batch({key: pa.array([current], pa.int64()), "sha256": pa.array([found.hexdigest()])})

    return parts.repartition(key).sortWithinPartitions(key, "_part").select(key, "text").mapInArrow(digest, f"{key} long, sha256 string")


def prefix_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of :func:`conversation_trie`, with ends_sha256: the digest of the conversations that end there."""
    nodes, ends = conversation_trie(turns, conversations)
    return nodes.join(list_digests(ends, "node", "conv_id"), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
