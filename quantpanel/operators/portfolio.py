"""Growth of a portfolio that is renewed at every listing snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.operators.asof import closes_around
from quantpanel.operators.ordering import in_order, running_totals
from quantpanel.operators.valuation import value_ranks
from quantpanel.session import ensure_checkpoint_dir


def cheapest_shares(backfill: DataFrame, bars: DataFrame, parts: int = 5) -> DataFrame:
    """What two portfolios buy at each snapshot: portfolio, as_of, code, start (the price) and n_shares.

    A share is scored by the sum of its ranks on four ratios above 0 among that
    snapshot's shares.  'all' buys every share with a score and a price above 0,
    'cheap' the lowest-scored of ``parts`` equal parts, rounded up, ties by code.
    """
    ensure_checkpoint_dir(backfill.sparkSession)
    ratios = backfill.where("value > 0").checkpoint(eager=True)
    ranks = value_ranks(ratios, "value", "as_of", "metric")
    scores = ratios.join(ranks, ["as_of", "metric", "value"]).groupBy("code", F.col("as_of").alias("date")).agg(
        F.count("*").alias("ratios"), F.sum("rank").alias("score")).where("ratios = 4")
    priced = closes_around(scores, bars).where("close_by > 0").select(F.col("date").alias("as_of"), "code", "score", F.col("close_by").alias("start"))
    placed = running_totals(in_order(priced, "as_of", "score", "code"), ["as_of"], sums={"place": F.lit(1)}, whole="n")
    both = F.array(F.struct(F.lit("all").alias("portfolio"), F.col("n").cast("long").alias("n_shares")),
                   F.struct(F.lit("cheap").alias("portfolio"), F.ceil(F.col("n") / parts).alias("n_shares")))
    return placed.select("as_of", "code", "start", "place", F.inline(both)).where("place <= n_shares").drop("place")


def portfolio_growth(held: DataFrame, tickers: DataFrame, bars: DataFrame, days: DataFrame) -> DataFrame:
    """Value of each portfolio at the end of each of ``days`` (date) from the first snapshot on, starting at 1.

    At a snapshot the whole value is spread evenly over the shares of ``held``
    (see :func:`cheapest_shares`) at that day's prices; without any it stays as it
    is.  A share that is no longer traded keeps its last close.  Only price
    changes are added up, so shares aren't copied onto days without a bar.
    """
    names = F.explode(F.array(F.lit("all"), F.lit("cheap"))).alias("portfolio")
    snapshots = tickers.select("as_of").distinct()
    # One row per calendar day and snapshot, whatever the number of shares.
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    newest = lambda end: F.last("as_of", ignorenulls=True).over(Window.orderBy(day).rangeBetween(Window.unboundedPreceding, end))
    marked = days.select("date").distinct().withColumn("as_of", F.lit(None).cast("date")).unionByName(snapshots.select(F.col("as_of").alias("date"), "as_of"))
    calendar = marked.select("date", "as_of", newest(0).alias("renewed"), newest(-1).alias("bought")).where("as_of IS NULL").drop("as_of")

    before = F.lag("close").over(Window.partitionBy("code").orderBy("date"))
    moves = bars.where("close IS NOT NULL").select("code", "date", (F.col("close") - before).alias("move"))
    gains = (moves.join(calendar.select("date", F.col("bought").alias("as_of")), "date").join(held, ["code", "as_of"])
             .groupBy("portfolio", "as_of", "date").agg(F.sum(F.col("move") / F.col("start") / F.col("n_shares")).alias("gain")))

    sizes = held.groupBy("portfolio", "as_of").agg(F.max("n_shares").alias("n_shares"))
    periods = (snapshots.select("as_of", names).join(sizes, ["portfolio", "as_of"], "left")
               .join(gains.groupBy("portfolio", "as_of").agg(F.sum("gain").alias("whole")), ["portfolio", "as_of"], "left"))
    earlier = Window.partitionBy("portfolio").orderBy("as_of").rowsBetween(Window.unboundedPreceding, -1)
    periods = periods.select("portfolio", "as_of", F.coalesce("n_shares", F.lit(0)).cast("long").alias("n_shares"),
                             F.coalesce(F.product(1 + F.coalesce("whole", F.lit(0.0))).over(earlier), F.lit(1.0)).alias("base"))

    ends = calendar.where("renewed IS NOT NULL").select(names, F.col("renewed").alias("as_of"), "date", F.lit(0.0).alias("gain"), F.lit(True).alias("end"))
    so_far = Window.partitionBy("portfolio", "as_of").orderBy(day).rangeBetween(Window.unboundedPreceding, 0)
    grown = ends.unionByName(gains.withColumn("end", F.lit(False))).withColumn("growth", 1 + F.sum("gain").over(so_far)).where("end")
    return grown.join(periods, ["portfolio", "as_of"]).select("portfolio", "date", (F.col("base") * F.col("growth")).alias("value"), "n_shares")
