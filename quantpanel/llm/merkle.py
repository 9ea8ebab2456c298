"""A hash-tree manifest of a table, with a witness for every row.

Each row has a digest.  The digests of a group are the leaves of a tree in which
eight consecutive nodes have one parent; the roots of all groups, in order, are
the leaves of one more tree.  A row's witness holds the digests beside its path,
so that anybody who has the row and the root can check that it belongs to the table.

Witnesses grow as leaves are appended: a new node takes along what its run holds
already, and each node that joins the run later is added to those before it.
Aligned blocks of leaves are worked off apart from each other, and their roots
are then appended in the same way one storey above.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantpanel.llm.common import stored
from quantpanel.operators.ordering import in_order, running_totals
from quantpanel.session import ship_package

#: Nodes under one parent.
RUN = 8
#: Levels of a block, and its leaves.
BLOCK_LEVELS = 3
BLOCK = RUN**BLOCK_LEVELS
#: One step for each level from the leaf up: the digests before and after the node in its run, each joined.
WITNESS = "array<struct<before:string,after:string>>"
_WITNESS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


class Node:
    """A subtree's root: its digest, its parent once known, and its witness within its run so far."""

    __slots__ = ("digest", "parent", "before", "after")

    def __init__(self, digest: str, before: str = ""):
        self.digest, self.before, self.after, self.parent = digest, before, "", None


class GrowingTree:
    """Takes leaves one after the other; ``open`` holds the unfinished run of each level."""

    def __init__(self):
        self.open: list[list[Node]] = []

    def append(self, digest: str, level: int = 0) -> Node:
        if level == len(self.open):
            self.open.append([])
        run = self.open[level]
        node = Node(digest, "".join(x.digest for x in run))
        for earlier in run:
            earlier.after += digest
        run.append(node)
        if len(run) == RUN:
            self._close(level)
        return node

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        parent = self.append(hashlib.sha256("".join(x.digest for x in run).encode()).hexdigest(), level + 1)
        for node in run:
            node.parent = parent

    def finish(self, levels: int | None = None) -> str:
        """Close the open runs and return the root: the only node left, or the one ``levels`` above the leaves."""
        level = 0
        while True:
            top = level == len(self.open) - 1
            if top and len(self.open[level]) == 1 and levels in (None, level):
                return self.open[level][0].digest
            if self.open[level]:
                self._close(level)
            level += 1


def _grow(table: pa.Table) -> tuple[list[Node], str]:
    """Nodes of a block in order, and its root.  A block of a larger tree reaches its full height."""
    tree = GrowingTree()
    nodes = [tree.append(digest) for digest in table["_digest"].to_pylist()]
    return nodes, tree.finish(BLOCK_LEVELS if table["_size"][0].as_py() > BLOCK else None)


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The next storey: the root of each block of ``nodes`` (_tree, _number, _size, _digest)."""

    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("_number")
        return pa.table({"_tree": table["_tree"][:1], "_number": pa.array([table["_number"][0].as_py() // BLOCK], pa.int64()),
                         "_size": pa.array([-(-table["_size"][0].as_py() // BLOCK)], pa.int64()), "_digest": [_grow(table)[1]]})

    blocks = nodes.select("_tree", "_number", "_size", "_digest").groupBy("_tree", F.expr(f"_number DIV {BLOCK}"))
    return stored(blocks.applyInArrow(root, "_tree string, _number long, _size long, _digest string"), "tree-nodes")


def _extend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with subroot, root and witness, from the rows of ``above`` that stand for their blocks."""

    def extend(table: pa.Table, top: pa.Table) -> pa.Table:
        table = table.sort_by("_number")
        rest = top["witness"][0].as_py()
        witnesses = []
        for node in _grow(table)[0]:
            steps = []
            while node.parent:
                steps.append({"before": node.before, "after": node.after})
                node = node.parent
            witnesses.append(steps + rest)
        for name in ("subroot", "root"):
            table = table.append_column(name, pa.array([top[name][0].as_py()] * len(table), pa.string()))
        return table.append_column("witness", pa.array(witnesses, _WITNESS))

    schema = ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in nodes.schema),
                        "subroot string", "root string", f"witness {WITNESS}"])
    return (nodes.groupBy("_tree", F.expr(f"_number DIV {BLOCK}")).cogroup(
        above.select("_tree", "_number", "subroot", "root", "witness").groupBy("_tree", "_number")).applyInArrow(extend, schema))


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """All storeys from ``leaves`` to the one that has a single node for each tree."""
    storeys = [leaves, _block_roots(leaves)]
    while not storeys[-1].where("_size > 1").isEmpty():
        storeys.append(_block_roots(storeys[-1]))
    return storeys


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their _number in their _tree, from 0, and its _size."""
    found = running_totals(in_order(rows, "_tree", *order), ["_tree"], sums={"_number": F.lit(1)}, whole="_size")
    return stored(found.withColumn("_number", F.col("_number") - 1).drop("_part", "_place"), "numbered")


def prove_rows(rows: DataFrame, digest: str, group: str, *order: str) -> DataFrame:
    """``rows`` with subroot, root and witness.

    ``digest`` is a column of hexadecimal SHA-256 digests.  The rows of a
    ``group`` (a string column, null being a group of its own that comes first)
    are appended by ``order``, ties by their digest; subroot is their tree's root.
    The group roots, ordered by group, form the tree above, whose root is the
    same for all rows.  A tree of one leaf has that leaf as its root.  Repeated
    rows are leaves of their own.  Columns of the new names are replaced.
    """
    ship_package(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group)), F.lit(""))  # "+" keeps an empty name apart from null
    rows = rows.drop("subroot", "root", "witness")
    storeys = _climb(_numbered(rows.withColumn("_tree", tree).withColumn("_digest", F.col(digest)), *order, "_digest"))

    groups = storeys[-1].select(F.col("_tree").alias("_group"), F.lit("").alias("_tree"), "_digest")
    group_storeys = _climb(_numbered(groups, "_group"))
    above = group_storeys[-1].select("*", F.col("_digest").alias("subroot"), F.col("_digest").alias("root"),
                                     F.array().cast(WITNESS).alias("witness"))
    for storey in reversed(group_storeys[:-1]):
        above = stored(_extend(storey, above), "witnesses")
    above = above.select(F.col("_group").alias("_tree"), F.lit(0).cast("long").alias("_number"), F.col("_digest").alias("subroot"), "root", "witness")
    for storey in reversed(storeys[1:-1]):
        above = stored(_extend(storey, above), "witnesses")
    return _extend(storeys[0], above).drop("_tree", "_number", "_size", "_digest")


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: each with its length in bytes before it, ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def witness_digest(witness: str) -> Column:
    """SHA-256 of all digests in a witness, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold_witness(leaf: str, witness: str) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    return F.aggregate(witness, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def check_copies(docs: DataFrame, copy: str) -> DataFrame:
    """Build the manifest of ``docs`` and check the text in column ``copy`` of each document against it.

    ``docs``: doc_id, source, lang, n_chars and text; leaves ascend by doc_id in
    each language.  Returns doc_id, leaf, subroot, root, proof_sha256 (digest of
    the witness), folded_root (the root that the copy leads to) and verified.
    """
    record = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", record_digest(*record, F.col("text")).alias("leaf"),
                         record_digest(*record, F.col(copy)).alias("copied_leaf"))
    # Digests are stored first, so that sorting them doesn't read the texts twice.
    proved = prove_rows(stored(leaves, "leaves"), "leaf", "lang", "doc_id")
    return (proved.select("doc_id", "leaf", "subroot", "root", witness_digest("witness").alias("proof_sha256"),
                          fold_witness("copied_leaf", "witness").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
