"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quantpanel.session import shared_dir

_MADE: list[str] = []


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    Cuts the lineage, so a lost executor costs no earlier work, and gives the
    planner the table's true size.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/quantpanel/{purpose}-{uuid.uuid4().hex}"
    _MADE.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete what :func:`staged` writes in this block, at its end.

    Yields a function like ``staged`` whose tables stay.
    """
    first, kept = len(_MADE), []

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        result = staged(df, purpose)
        kept.append(_MADE.pop())
        return result

    try:
        yield keep
    finally:
        for path in _MADE[first:]:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _MADE[first:] = kept
