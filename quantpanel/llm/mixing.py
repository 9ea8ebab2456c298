"""Mixing of sources to target sizes by balanced sampling with the cube method.

Each source gets a target number of words; the ratio of target to size says how
often each of its documents is taken.  Whole repeats are certain; the fraction
left is an inclusion probability.  The cube method moves these probabilities in
directions that change neither the expected words nor the expected documents,
until nearly all of them are 0 or 1.  Blocks of documents are worked off apart
from each other, and what each leaves open is settled in the next, much smaller
round.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quantpanel.llm.common import read_documents, stored
from quantpanel.session import ship_package

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus.
VOLUME = 1.5
#: Most words of a source in the mix for each word that it has.
MOST_REPEATS = 2.0
#: Documents whose probabilities one task moves at a time, on average.
BLOCK_ROWS = 20_000
#: Documents of a block left open on purpose: with so many to choose from, the last round meets the target closely.
OPEN_ROWS = 12
WORD = r"[^\x20\x09-\x0D]+"


def flight(sizes: np.ndarray, chances: np.ndarray, random: np.random.Generator, leave: int = 0) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, all but ``leave`` and two more at most.

    The sums of ``chances`` and of ``sizes * chances`` stay what they were, and
    each probability stays the same in expectation.
    """
    done = chances.copy()
    draws = iter(random.random(len(done) + 1).tolist())
    live: list[tuple[int, float, float]] = []
    for k in np.flatnonzero((chances > 0) & (chances < 1))[leave:].tolist():
        size, chance = float(sizes[k]), float(chances[k])
        live.append((k, size, chance))
        if len(live) < 3:
            continue
        (_, a, _), (_, b, _), (_, c, _) = live
        # Orthogonal to both (a, b, c) and (1, 1, 1).
        way = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        up = min((1 - p) / w if w > 0 else -p / w for (_, _, p), w in zip(live, way) if w)
        down = min(p / w if w > 0 else (p - 1) / w for (_, _, p), w in zip(live, way) if w)
        step = up if next(draws) * (up + down) < down else -down
        still = []
        for (i, size, p), w in zip(live, way):
            p += step * w
            if p < 1e-9 or p > 1 - 1e-9:
                done[i] = round(p)
            else:
                still.append((i, size, p))
        live = still
    for i, _, p in live:
        done[i] = p
    return done


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Round the few open probabilities so that the words taken come nearest to the expected words.

    The number of documents stays within one of the expected number.
    """
    done = chances.copy()
    still = np.flatnonzero((chances > 0) & (chances < 1))
    ways = (np.arange(2 ** len(still))[:, None] >> np.arange(len(still))) & 1
    off = ways - chances[still]
    done[still] = ways[np.argmin(np.where(np.abs(off.sum(axis=1)) <= 1, np.abs(off @ sizes[still]), np.inf))]
    return done


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = VOLUME,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """One row per source of ``sizes`` (source, size): source_size, n_docs and target.

    Sources in order of code points, null last, weigh ``weights`` over and over
    and share ``volume`` times all words.  No target exceeds ``most_repeats``
    times its source's size; what that cuts off goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (number % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    # A source is full if its share is above its limit once all that fill up sooner are full.
    sooner = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    rest = lambda total, column: total - F.coalesce(F.sum(column).over(sooner), F.lit(0.0))
    return (
        totals.select("*", number.alias("number"), weight.alias("weight"), (F.col("source_size") * most_repeats).alias("most"))
        .withColumn("level", rest(F.sum("source_size").over(every) * volume, "most") / rest(F.sum("weight").over(every), "weight"))
        .withColumn("level", F.max(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))).over(every))
        .select("source", "number", "source_size", "n_docs",
                F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target")))


def _mover(last: bool, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Moves the chances in a block of rows, and rounds them all in the last round."""

    def move(rows: pd.DataFrame) -> pd.DataFrame:
        random = np.random.default_rng(zlib.crc32(f"{seed} {rows['number'].iloc[0]} {rows['block'].iloc[0]}".encode()))
        rows = rows.sort_values(["doc_id", "size"], ignore_index=True).iloc[random.permutation(len(rows))]
        sizes = rows["size"].to_numpy(float)
        chances = flight(sizes, rows["chance"].to_numpy(float), random, OPEN_ROWS)
        return rows.assign(chance=land(sizes, chances) if last else chances)

    return move


def draw_mix(sizes: DataFrame, targets: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often the mix takes each row of ``sizes`` (doc_id, source, size).

    ``targets`` is what :func:`source_targets` returns.  Adds source_size,
    target and copies.  The same input gives the same draw on every run.
    """
    ship_package(sizes.sparkSession)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    match = sizes["source"].eqNullSafe(targets["source"])
    rows = (sizes.join(targets, match).drop(targets["source"])
            .withColumn("sure", F.floor(rate)).withColumn("chance", rate - F.floor(rate)).withColumn("left", F.col("n_docs")))
    settled = None
    for turn in range(100):
        blocks = F.ceil(F.col("left") / block_rows)
        rows = rows.withColumn("blocks", blocks).withColumn(
            "block", F.pmod(F.xxhash64(F.lit(turn), "doc_id", "size"), F.greatest(blocks, F.lit(1))))
        last = turn > 0 and rows.where(F.col("blocks") > 1).isEmpty()
        moved = stored(rows.groupBy("number", "block").applyInPandas(_mover(last, turn), rows.schema), "mix")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done = moved.where(~is_open)
        settled = done if settled is None else settled.unionByName(done)
        if last:
            break
        rows = moved.where(is_open).withColumn("left", (OPEN_ROWS + 2) * F.col("blocks"))
    return settled.select("doc_id", "source", "size", "source_size", "target",
                          (F.col("sure") + F.col("chance")).cast("long").alias("copies"))


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and size, the number of words in the text (0 if null), of each document."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: documents left out are gone, repeated ones stand there repeatedly.

    Rows that share a doc_id are taken alike.
    """
    sizes = stored(word_counts(docs), "word-counts")
    drawn = draw_mix(sizes, stored(source_targets(sizes), "source-targets"))
    copies = drawn.groupBy(F.col("doc_id").alias("_drawn")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = docs.join(stored(copies, "copies"), docs["doc_id"].eqNullSafe(F.col("_drawn")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix at the standard weights takes from each document, repeats counted."""
    sizes = stored(word_counts(read_documents(spark, base_dir)), "word-counts")
    drawn = draw_mix(sizes, stored(source_targets(sizes), "source-targets"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
