"""Valuation ratios (PER, PBR, PCR, PSR) from trailing statement figures."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.functions.numeric import RATIO_ACCOUNTS, average_balances, metric_name, price_ratio
from quantpanel.functions.text import strip_ws
from quantpanel.operators.asof import closes_around
from quantpanel.operators.ordering import in_order, running_totals
from quantpanel.operators.statements import distinct_statements, filter_statements, latest_ttm
from quantpanel.session import ensure_checkpoint_dir

COMMON_SHARE = "보통주"


def common_snapshot_rows(tickers: DataFrame, share_class: str = COMMON_SHARE) -> DataFrame:
    """One row per (code, as_of) among common shares; copies collapse."""
    return (tickers.where(F.col("share_class") == F.lit(share_class))
            .groupBy("code", "as_of")
            .agg(F.first(strip_ws("name")).alias("name"), F.first("market").alias("market"),
                 F.first("market_cap").alias("market_cap")))


def latest_common_snapshot(tickers: DataFrame, share_class: str = COMMON_SHARE) -> DataFrame:
    """Common shares at the newest snapshot date of the whole table.

    The newest date is taken before the share-class filter.  It is a one-row
    aggregate, so broadcasting it is bounded by construction.
    """
    newest = tickers.agg(F.max("as_of").alias("_newest"))
    snap = tickers.join(F.broadcast(newest), F.col("as_of") == F.col("_newest")).drop("_newest")
    return common_snapshot_rows(snap, share_class).select("code", "name", "market", "market_cap", "as_of")


def valuation_ratios(statements: DataFrame, tickers: DataFrame) -> DataFrame:
    """(code, as_of, metric, value) for every common share at the newest snapshot.

    Newest TTM per code and account (kept even when NULL), joined on code to
    the snapshot; value = market cap / 1e8 / TTM rounded half-even to four
    places, NULL when undefined.  The join side is one row per listed code;
    adaptive execution broadcasts it when its measured size is small and
    falls back to a sort-merge join otherwise.
    """
    ttm = latest_ttm(statements)
    snap = latest_common_snapshot(tickers).select("code", "market_cap", "as_of")
    return (ttm.join(snap, "code", "inner")
            .select("code", "as_of", metric_name("account").alias("metric"),
                    price_ratio("market_cap", "ttm").alias("value")))


def valuation_backfill(statements: DataFrame, tickers: DataFrame) -> DataFrame:
    """The valuation rule re-applied as of every snapshot date.

    For snapshot date S only statements ending on or before S count.  A
    row's TTM depends only on earlier rows, so it is computed once on the full
    series; each snapshot then takes, per account, the newest row ending by S.
    That as-of lookup is a union of statement rows and snapshot markers ordered
    by date within (code, account): linear in the rows, no pairwise join.
    """
    q = distinct_statements(filter_statements(statements, "q", RATIO_ACCOUNTS))
    w = Window.partitionBy("code", "account").orderBy("period_end")
    frame = w.rowsBetween(-3, 0)
    ttm = F.when(F.count("value").over(frame) == 4, F.sum("value").over(frame))
    rows = (q.withColumn("_sum4", ttm)
            .select("code", "account", F.col("period_end").alias("at"), average_balances("account", "_sum4").alias("ttm"))
            .withColumn("is_snap", F.lit(0)).withColumn("market_cap", F.lit(None).cast("double"))
            .withColumn("has_row", F.lit(True)))
    snaps = (common_snapshot_rows(tickers)
             .select("code", F.explode(F.array(*[F.lit(a) for a in RATIO_ACCOUNTS])).alias("account"),
                     F.col("as_of").alias("at"), F.lit(None).cast("double").alias("ttm"),
                     F.lit(1).alias("is_snap"), "market_cap", F.lit(None).cast("boolean").alias("has_row")))
    asof = Window.partitionBy("code", "account").orderBy("at", "is_snap").rowsBetween(Window.unboundedPreceding, 0)
    last_row = F.last(F.when(F.col("is_snap") == 0, F.struct("ttm", "has_row")), ignorenulls=True).over(asof)
    joined = (rows.unionByName(snaps).withColumn("_last", last_row)
              .where((F.col("is_snap") == 1) & F.col("_last.has_row").isNotNull()))
    return joined.select("code", F.col("at").alias("as_of"), metric_name("account").alias("metric"),
                         price_ratio("market_cap", F.col("_last.ttm")).alias("value"))


def valuation_changes(backfill: DataFrame) -> DataFrame:
    """Each ratio next to its value at the code's previous snapshot date.

    change = value - previous value; pct_change = change / |previous value|,
    NULL when either value is NULL or the previous value is 0.  Re-ratings
    show up as large changes between consecutive snapshots.
    """
    w = Window.partitionBy("code", "metric").orderBy("as_of")
    prev = F.lag("value").over(w)
    prev_date = F.lag("as_of").over(w)
    out = backfill.withColumn("prev_as_of", prev_date).withColumn("prev_value", prev)
    change = F.col("value") - F.col("prev_value")
    return out.select("code", "metric", "as_of", "value", "prev_as_of", "prev_value", change.alias("change"),
                      F.try_divide(change, F.abs(F.col("prev_value"))).alias("pct_change"))


def value_ranks(rows: DataFrame, value: str, *groups: str) -> DataFrame:
    """``groups``, ``value`` and rank of each distinct value: 1 for a group's lowest, ties alike.

    Distinct values are dealt out in ranges, so no task holds a whole group.  A
    rank is the place within the range plus the rows in the group's lower ranges;
    only those sums, a few per range, pass through the driver.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keys = [*groups, value]
    counts = (rows.groupBy(*keys).agg(F.count("*").alias("times")).repartitionByRange(*keys)
              .withColumn("range", F.spark_partition_id()).checkpoint(eager=True))
    below, total = [], Counter()
    for *group, part, times in counts.groupBy(*groups, "range").agg(F.sum("times")).orderBy("range").collect():
        below.append((*group, part, total[tuple(group)]))
        total[tuple(group)] += times
    below = rows.sparkSession.createDataFrame(below, counts.select(*groups, "range").schema.add("below", "long"))
    lower = Window.partitionBy(*groups, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    rank = F.col("below") + F.coalesce(F.sum("times").over(lower), F.lit(0)) + 1
    return counts.join(F.broadcast(below), [*groups, "range"]).select(*keys, rank.alias("rank"))


def value_ranking(ratios: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Shares ranked by how cheap they are on all four ratios together.

    Each ratio above 0 is ranked from 1 for the lowest, ties alike.  score is the
    sum of a share's ranks and null unless it has four; position ranks the scores.
    """
    ensure_checkpoint_dir(ratios.sparkSession)
    ratios = ratios.checkpoint(eager=True)
    ranks = value_ranks(ratios.where("value > 0"), "value", "metric")
    value_of = lambda metric: F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(metric.lower())
    shares = ratios.join(ranks, ["metric", "value"], "left").groupBy("code").agg(
        *map(value_of, ("PER", "PBR", "PCR", "PSR")), F.when(F.count("rank") == 4, F.sum("rank")).cast("long").alias("score"))
    positions = value_ranks(shares.where("score IS NOT NULL"), "score").withColumnRenamed("rank", "position")
    return shares.join(positions, "score", "left").join(snapshot.select("code", "name"), "code").select(
        "code", "name", "per", "pbr", "pcr", "psr", "score", "position")


def returns_to_next_snapshot(shares: DataFrame, tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """``shares`` (code, as_of and more) with ``gain``, the return up to the next snapshot date of ``tickers``.

    A return runs between the last closes by either date, so a share delisted in
    between ends at its last close.  Shares without a close above 0 at the start
    are left out, and so is the newest snapshot.
    """
    # One row per snapshot date, however many shares there are.
    dates = tickers.select("as_of").distinct().withColumn("until", F.lead("as_of").over(Window.orderBy("as_of"))).where("until IS NOT NULL")
    spans = shares.select("code", "as_of").distinct().join(dates, "as_of")
    ends = spans.select("code", "as_of", F.inline(F.array(F.struct(F.col("as_of").alias("date"), F.lit("start").alias("end")),
                                                          F.struct(F.col("until").alias("date"), F.lit("stop").alias("end")))))
    close_at = lambda end: F.max(F.when(F.col("end") == end, F.col("close_by")))
    gains = (closes_around(ends, bars).groupBy("code", "as_of").agg(close_at("start").alias("start"), close_at("stop").alias("stop"))
             .where("start > 0").select("code", "as_of", (F.col("stop") / F.col("start") - 1).alias("gain")))
    return shares.join(gains, ["code", "as_of"])


def value_group_returns(backfill: DataFrame, tickers: DataFrame, bars: DataFrame, groups: int = 5) -> DataFrame:
    """Mean return up to the next snapshot of ``groups`` equally large groups of shares, the cheapest first.

    ``backfill`` (code, as_of, metric, value): ratios above 0 are ordered by
    value, ties by code, and cut by snapshot and metric; sizes differ by one at
    most, larger groups first.  Places come from running counts over ranges of
    rows, so no task holds a whole snapshot.
    """
    rows = returns_to_next_snapshot(backfill.where("value > 0"), tickers, bars)
    key = ["as_of", "metric"]
    placed = running_totals(in_order(rows, *key, "value", "code"), key, sums={"place": F.lit(1)}, whole="n")
    size, larger = F.floor(F.col("n") / groups), F.col("n") % groups
    before = F.col("place") - 1
    # The first ``larger`` groups hold one share more.
    number = F.when(before < larger * (size + 1), F.floor(before / (size + 1))).otherwise(larger + F.floor((before - larger * (size + 1)) / F.greatest(size, F.lit(1))))
    return (placed.groupBy(*key, (number + 1).cast("int").alias("value_group"))
            .agg(F.count("*").alias("n_shares"), F.avg("gain").alias("mean_return")))
