"""The pooled direction model, its report, and the screening measures, on small series made up for the test."""

import datetime as dt

import pytest

from quantpanel.operators.prices import trailing_performance
from quantpanel.operators.valuation import value_ranking
from quantpanel.plans.direction import direction_report, direction_rows, pooled_direction
from quantpanel.plans.trees import tree_rows

DAY = dt.date(2023, 1, 1)


def bars(spark, sizes, tail=0.0):
    """Rising and falling closes; the last five of each series are raised by ``tail``."""
    rows = [(code, DAY + dt.timedelta(days=k), *[float(100 + k % 7 + (tail if k >= n - 5 else 0))] * 4, 1.0 + k, 5.0)
            for code, n in sizes.items() for k in range(n)]
    return spark.createDataFrame(rows, "code string, date date, open double, high double, low double, close double, volume double, marketcap double")


def test_every_code_is_scored_and_test_labels_do_not_matter(spark, scratch):
    # 60 bars are needed for the longest average and 5 for the label: 'one' has a single row.
    sizes = {"long": 130, "one": 65, "none": 64}
    got, raised = (sorted(map(tuple, pooled_direction(bars(spark, sizes, t), f"{scratch}/{t}").collect())) for t in (0.0, 50.0))
    assert [r[0] for r in got] == ["long"] * 14 + ["one"]
    assert all(0 <= r[3] <= 1 for r in got)
    assert [r[2] for r in got] != [r[2] for r in raised]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in raised])


def test_no_train_rows_give_no_scores(spark, scratch):
    assert pooled_direction(bars(spark, {"one": 65}), f"{scratch}/model").count() == 0


def test_rows_split_and_outcomes_by_hand(spark):
    clean = bars(spark, {"a": 75})
    rows = direction_rows(clean).orderBy("date").collect()
    assert [r["split"] for r in rows] == ["train"] * 8 + ["test"] * 3
    assert [r["label"] for r in rows] == [int((k + 5) % 7 > k % 7) for k in range(59, 70)]
    rows = tree_rows(clean).orderBy("date").collect()
    assert [r["target"] for r in rows] == [100 + (k + 5) % 7 for k in range(59, 70)]
    assert rows[0]["volume"] == 0 and rows[7]["volume"] == 1


def test_tree_rows_read_the_bars_once(spark, scratch):
    bars(spark, {"a": 70}).write.parquet(f"{scratch}/bars")
    plan = tree_rows(spark.read.parquet(f"{scratch}/bars"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange ") == 1


def test_report_counts(spark):
    scores = spark.createDataFrame([("a", 1, 0.55), ("a", 0, 0.45), ("b", 1, 0.3)], "code string, label int, score double")
    got = {(r["scope"], r["code"], r["threshold"]): (r["tn"], r["fp"], r["fn"], r["tp"]) for r in direction_report(scores).collect()}
    assert len(got) == 9
    assert got["all", "", 0.4] == (0, 1, 1, 1)
    assert got["code", "a", 0.5] == (1, 0, 0, 1)
    assert got["code", "b", 0.6] == (0, 0, 1, 0)


def test_trailing_performance_by_hand(spark):
    rows = [("a", DAY + dt.timedelta(days=k), c) for k, c in enumerate([99.0, 10.0, 0.0, 12.0, 9.0])] + [("b", DAY, 3.0)]
    got = {r["code"]: r for r in trailing_performance(spark.createDataFrame(rows, "code string, date date, close double"), 3).collect()}
    assert got["a"]["total_return"] == pytest.approx(-0.1) and got["a"]["max_drawdown"] == pytest.approx(0.25)
    assert (got["b"]["n_bars"], got["b"]["volatility"], got["b"]["max_drawdown"]) == (1, None, 0)


def test_value_ranking_ties_and_gaps(spark):
    values = {"a": (1, 1, 1, 1), "b": (1, 2, 2, 2), "c": (3, 3, 3, 3), "d": (-1, 9, 9, None)}
    rows = [(c, m, None if v is None else float(v)) for c, vs in values.items() for m, v in zip(("PER", "PBR", "PCR", "PSR"), vs)]
    names = spark.createDataFrame([(c, c.upper()) for c in values], "code string, name string")
    got = {r["code"]: (r["score"], r["position"]) for r in value_ranking(spark.createDataFrame(rows, "code string, metric string, value double"), names).collect()}
    assert got == {"a": (4, 1), "b": (7, 2), "c": (12, 3), "d": (None, None)}


def test_value_ranking_over_several_ranges(spark):
    metrics = ("PER", "PBR", "PCR", "PSR")
    values = {f"c{k}": [float(k * step % 37 + 1) for step in (1, 5, 7, 11)] for k in range(90)}
    rows = spark.createDataFrame([(c, m, v) for c, vs in values.items() for m, v in zip(metrics, vs)], "code string, metric string, value double")
    names = spark.createDataFrame([(c, c) for c in values], "code string, name string")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        found = value_ranking(rows, names)
        got = {r["code"]: (r["score"], r["position"]) for r in found.collect()}
    finally:
        spark.conf.set(merge, before)
    scores = {c: sum(1 + sum(other[k] < v for other in values.values()) for k, v in enumerate(vs)) for c, vs in values.items()}
    assert got == {c: (s, 1 + sum(other < s for other in scores.values())) for c, s in scores.items()}
    # No window spans all shares.
    windows = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Window [" in line]
    assert windows and all("range#" in line for line in windows)
