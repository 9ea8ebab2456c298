"""Running totals over ordered groups of any size.

A window over a whole group puts the group into one task.  Here the rows are
sorted over range partitions first, so that a group may span many of them; each
partition sums up its own rows, and the totals of the partitions before it, of
which there are few, are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quantpanel.sources.staging import staged


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """A stored table of ``rows`` sorted by ``order``, with their partition ``_part`` and their ``_place`` in the sequence.

    Rows that are equal in ``order`` may be spread over partitions too.
    """
    ordered = rows.withColumn("_place", F.monotonically_increasing_id()).repartitionByRange(*order, "_place").sortWithinPartitions(*order, "_place")
    return staged(ordered.withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id()), "in-order")


def running_totals(rows: DataFrame, group: Sequence[str], sums: dict[str, Column] | None = None,
                   xors: dict[str, Column] | None = None, whole: str | None = None) -> DataFrame:
    """``rows`` of :func:`in_order` with running sums and exclusive-ors within each group, own row included.

    ``group`` are columns without nulls that the order starts with; without any,
    all rows are one group.  ``whole`` names a column for the number of rows in the group.
    """
    totals = {name: (F.sum, column) for name, column in (sums or {}).items()}
    totals |= {name: (F.bit_xor, column) for name, column in (xors or {}).items()}
    rows = rows.select("*", *[column.alias(f"_own_{name}") for name, (_, column) in totals.items()])
    parts = rows.groupBy(*group, "_part").agg(*[total(f"_own_{name}").alias(f"_sum_{name}") for name, (total, _) in totals.items()],
                                                 F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    size = [F.sum("_rows").over(Window.partitionBy(*group)).alias(whole)] if whole else []
    before = parts.select(*group, "_part", *size, *[F.coalesce(total(f"_sum_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}")
                                             for name, (total, _) in totals.items()])
    so_far = Window.partitionBy(*group, "_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.select("*", *[total(f"_own_{name}").over(so_far).alias(f"_within_{name}") for name, (total, _) in totals.items()])
    found = within.join(before, [*group, "_part"])
    for name, (total, _) in totals.items():
        first, second = F.col(f"_before_{name}"), F.col(f"_within_{name}")
        found = found.withColumn(name, first + second if total is F.sum else first.bitwiseXOR(second))
    return found.drop(*[f"{kind}_{name}" for kind in ("_own", "_before", "_within") for name in totals])
