"""Near-duplicate vectors by lattice hashing.

Vectors are projected to eight dimensions at random, several times over, and
each projection is decoded to the nearest point of the E8 lattice.  A vector is
filed under its own cell and also looks into the neighbouring cells closest to
it; the exact cosine confirms each pair that meets.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from quantpanel.llm.common import mix, shuffled, stored
from quantpanel.llm.components import connected_components
from quantpanel.session import ship_package

TABLES = 4
PROBES = 12
#: Lattice units for each unit of a projected vector.
SCALE = 1.2


def _shortest() -> np.ndarray:
    """The 240 points of E8 next to the origin."""
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in itertools.combinations(range(8), 2) for a in (-1, 1) for b in (-1, 1)]
    halves = [np.array(s) / 2 for s in itertools.product((-1, 1), repeat=8) if np.prod(s) > 0]
    return np.array(pairs + halves)


_NEIGHBOURS = _shortest()


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice to each row."""

    def nearest_d8(x: np.ndarray) -> np.ndarray:
        whole = np.rint(x)
        odd = np.flatnonzero(whole.sum(axis=1) % 2)
        off = x[odd] - whole[odd]
        worst = np.abs(off).argmax(axis=1)
        whole[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
        return whole

    one, two = nearest_d8(points), nearest_d8(points - 0.5) + 0.5
    closer = ((points - one)**2).sum(axis=1) <= ((points - two)**2).sum(axis=1)
    return np.where(closer[:, None], one, two)


def lattice_cells(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """Cell numbers of unit vectors: for each table the own cell, then the ``probes`` closest neighbours.

    Shape: vectors x tables x (1 + probes).
    """
    size = vectors.shape[1]
    cells = np.empty((len(vectors), tables, 1 + probes), np.uint64)
    for table in range(tables):
        points = vectors @ np.random.default_rng([table, size]).normal(size=(size, 8)) * scale
        own = nearest_e8(points)
        near = np.argpartition(-(points - own) @ _NEIGHBOURS.T, probes, axis=1)[:, :probes]
        every = np.concatenate([own[:, None], own[:, None] + _NEIGHBOURS[near]], axis=1)
        key = np.full(every.shape[:2], table * 1_000_003 + size, np.uint64)
        for place in range(8):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + np.rint(2 * every[:, :, place]).astype(np.int64).view(np.uint64))
        cells[:, table] = key
    return cells


@F.pandas_udf(ArrayType(LongType()))
def _cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for rows in batches:
        found = pd.Series([None] * len(rows), dtype=object)
        sizes = rows.map(len)
        for size in sizes.unique():
            at = np.flatnonzero(sizes == size)
            vectors = np.stack(rows.iloc[at])
            cells = lattice_cells(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
            for k, row in zip(at, cells.reshape(len(at), -1).view(np.int64)):
                found.iat[k] = row
        yield found


def _dot(x: str, y: str) -> Column:
    return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda total, z: total + z)


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept of ``rows`` (vec_id, embedding, label).

    Vectors of one label are linked if their cosine is at least ``cosine``;
    n_links counts a vector's links and component_id is the smallest vec_id that
    links reach.  Without label or vec_id, and if the vector is null, zero or
    holds null or non-finite parts, a row is linked with nothing and stays.
    Equal vectors are compared once for all of them.
    """
    ship_package(rows.sparkSession)
    rows = rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    length = F.sqrt(_dot("vector", "vector"))
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (length > 0) & ~F.isnan(length) & (length < float("inf")))
    same = [F.xxhash64("label", "vector").alias("key"), F.xxhash64(F.lit(1), "vector", "label").alias("key2")]
    keyed = rows.where(usable).select("vec_id", "label", "vector", length.alias("length"), *same)
    distinct = stored(keyed.groupBy("key", "key2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector"), F.first("length").alias("length")), "vectors")

    cells = distinct.select("id", "label", F.posexplode(_cells("vector")))
    own = cells.where(F.col("pos") % (1 + PROBES) == 0)
    met = (own.select("label", "col", F.col("id").alias("a"))
           .join(shuffled(cells.select("label", "col", F.col("id").alias("b"))), ["label", "col"]).where("a != b")
           .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    side = lambda x: distinct.select(F.col("id").alias(x), F.col("vector").alias(f"v{x}"), F.col("length").alias(f"l{x}"), F.col("copies").alias(f"n{x}"))
    links = stored(met.join(shuffled(side("a")), "a").join(shuffled(side("b")), "b").where(_dot("va", "vb") / (F.col("la") * F.col("lb")) >= cosine)
                   .select("a", "b", "na", "nb"), "vector-links")

    counts = (links.select(F.col("a").alias("id"), F.col("nb").alias("n")).unionByName(links.select(F.col("b").alias("id"), F.col("na").alias("n")))
              .groupBy("id").agg(F.sum("n").alias("others")))
    found = distinct.select("key", "key2", "id", "copies").join(shuffled(counts), "id", "left").join(shuffled(connected_components(links)), "id", "left").select(
        "key", "key2", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    every = rows.select("vec_id", *(F.when(usable, k).alias(n) for k, n in zip(same, ("key", "key2"), strict=True)))
    return every.join(stored(found, "vector-classes"), ["key", "key2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and classes of embeddings of the same label at a cosine of 0.98."""
    return near_duplicate_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
