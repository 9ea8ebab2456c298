"""Helpers for per-ticker grouped pandas jobs."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from quantpanel.session import ship_package


def spread_by_key(df: DataFrame, key: str = "code", factor: int = 2) -> DataFrame:
    """Range-partition by ``key`` into a fixed number of partitions before CPU-heavy fits.

    An explicit partition count is kept as is by adaptive execution, which
    would otherwise merge small shuffle partitions by byte size and run many
    model fits in one task.  Range bounds come from a sample of the keys, so
    distinct keys land in distinct partitions while there are enough of them,
    and partitions hold similar row counts otherwise; hashing a few keys into
    many partitions collides often.  The following ``groupBy(key)`` reuses
    this partitioning without another shuffle.
    """
    spark = df.sparkSession
    ship_package(spark)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism * factor)
    return df.repartitionByRange(n, key)


def map_series(df: DataFrame, fun: Callable[[list[pd.DataFrame]], pd.DataFrame], schema: str, key: str = "code",
               order: str = "date", at_once: int = 64) -> DataFrame:
    """Apply ``fun`` to up to ``at_once`` whole series at a time, each a frame sorted by ``order``.

    For fits that handle many series faster together than one by one.  A task
    streams its sorted rows and holds no more than ``at_once`` series.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole, parts = [], []
        for frame in frames:
            for value, rows in frame.groupby(key, sort=True, dropna=False):
                if parts and parts[0][key].iloc[0] != value:
                    whole.append(pd.concat(parts, ignore_index=True))
                    parts = []
                    if len(whole) == at_once:
                        yield fun(whole)
                        whole = []
                parts.append(rows)
        if parts:
            yield fun([*whole, pd.concat(parts, ignore_index=True)])

    return spread_by_key(df.where(df[key].isNotNull()), key).sortWithinPartitions(key, order).mapInPandas(run, schema)


def seed_of(key: str, salt: int = 0) -> int:
    """A stable per-key seed, so a ticker's fit never depends on other tickers."""
    return (zlib.crc32(str(key).encode("utf-8")) + salt) % (2 ** 31)
