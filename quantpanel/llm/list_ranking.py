"""Positions in a linked list that is a table.

Independent links are taken out round after round, each leaving its distance to
the neighbour behind it, until the list is short enough to walk along.  Then the
links come back in reverse order, each placed after the one before it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantpanel.llm.common import stored
from quantpanel.session import ship_package

#: Longest list that one task walks along.
WALKED_ROWS = 20_000


def _walk(table: pa.Table) -> pa.Table:
    """Positions in a short list."""
    follow = dict(zip(table["before"].to_pylist(), zip(table["id"].to_pylist(), table["gap"].to_pylist())))
    ids, positions, at, place = [], [], None, 0
    while at in follow:
        at, gap = follow[at]
        place += gap
        ids.append(at)
        positions.append(place)
    return pa.table({"id": pa.array(ids, pa.int64()), "position": pa.array(positions, pa.int64())})


def rank_list(links: DataFrame, walked_rows: int = WALKED_ROWS) -> DataFrame:
    """id and position, from 0, of every row of ``links`` (id, before, after).

    ``before`` and ``after`` are the neighbours' ids, null at the ends; all rows form one list.
    """
    ship_package(links.sparkSession)
    gap = F.when(F.col("before").isNull(), 0).otherwise(1).cast("long")
    links = stored(links.select("id", "before", "after", gap.alias("gap")), "list")
    removed = []
    while links.count() > walked_rows:
        # A link goes if its number drawn for this round is below both neighbours', so no two neighbours go at once.
        number = lambda column: F.xxhash64(F.lit(len(removed)), column)
        goes = F.col("before").isNotNull() & F.col("after").isNotNull() & (number("id") < number("before")) & (number("id") < number("after"))
        gone, kept = links.where(goes), links.where(~goes)
        none = F.lit(None).cast("long")
        news = (kept.select("*", none.alias("new_before"), none.alias("new_after"), none.alias("more"))
                .unionByName(gone.select(F.col("after").alias("id"), F.col("before").alias("new_before"), F.col("gap").alias("more")), True)
                .unionByName(gone.select(F.col("before").alias("id"), F.col("after").alias("new_after")), True))
        removed.append(gone.select("id", "before", "gap"))
        links = stored(news.groupBy("id").agg(
            F.coalesce(F.max("new_before"), F.max("before")).alias("before"), F.coalesce(F.max("new_after"), F.max("after")).alias("after"),
            (F.max("gap") + F.coalesce(F.max("more"), F.lit(0))).alias("gap")), "list")
    ranked = stored(links.groupBy().applyInArrow(_walk, "id long, position long"), "positions")
    for gone in reversed(removed):
        placed = gone.join(ranked.select(F.col("id").alias("before"), "position"), "before")
        ranked = ranked.unionByName(stored(placed.select("id", (F.col("position") + F.col("gap")).alias("position")), "positions"))
    return ranked
