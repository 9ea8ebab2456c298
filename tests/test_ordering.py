"""Running totals over groups that span partitions, and temporary tables."""

import os

from pyspark.sql import functions as F

from quantpanel.operators.ordering import in_order, running_totals
from quantpanel.session import shared_dir
from quantpanel.sources.staging import staged, temporary_tables


def test_running_totals_cross_partitions(spark):
    rows = [(g, k, k * g) for g in (1, 2) for k in range(50)] + [(3, 7, 1)] * 40
    table = in_order(spark.createDataFrame(rows, "g long, k long, v long").repartition(4), "g", "k")
    found = running_totals(table, ["g"], sums={"total": F.col("v")}, xors={"mixed": F.col("v")}).orderBy("_place").collect()
    for g in (1, 2):
        total = mixed = 0
        for row in sorted((r for r in found if r["g"] == g), key=lambda r: r["k"]):
            total, mixed = total + row["v"], mixed ^ row["v"]
            assert (row["total"], row["mixed"]) == (total, mixed)
    assert sorted(r["total"] for r in found if r["g"] == 3) == list(range(1, 41))
    assert max(r["total"] for r in running_totals(table, [], sums={"total": F.col("v")}).collect()) == sum(r[2] for r in rows)


def test_temporary_tables_are_deleted(spark):
    with temporary_tables(spark) as keep:
        lost = staged(spark.range(3), "lost")
        kept = keep(lost.where("id > 0"), "kept")
    assert kept.count() == 2
    names = os.listdir(f"{shared_dir(spark)}/quantpanel")
    assert any(n.startswith("kept-") for n in names) and not any(n.startswith("lost-") for n in names)
