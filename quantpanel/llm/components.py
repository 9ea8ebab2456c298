"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantpanel.llm.common import shuffled, stored


def connected_components(links: DataFrame) -> DataFrame:
    """id and component_id, the smallest id that can be reached, of every id in ``links`` (a, b).

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Each step
    at least halves long chains, and only aggregates and joins are needed.  A
    component's smallest id is left out unless it is linked to itself.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        larger = both.join(shuffled(least), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # The smallest node of all keeps its tie to each neighbour; others pass theirs on.
        larger = larger.unionByName(least.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(shuffled(least), "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = now
