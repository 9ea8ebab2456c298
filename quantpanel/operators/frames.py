"""Generic DataFrame helpers used by the ingestion and evaluation jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, aliases: dict | None = None) -> DataFrame:
    """Select and rename columns to ``schema``, casting each with ``try_cast``.

    ``aliases`` maps a target column to a source column name or 0-based
    position; other targets are taken by name and are NULL when absent.
    """
    aliases = aliases or {}
    cols = []
    for field in schema.fields:
        src = aliases.get(field.name, field.name)
        if isinstance(src, int):
            src = df.columns[src]
        col = F.col(src) if src in df.columns else F.lit(None)
        cols.append(col.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def tag_rows(df: DataFrame, **tags) -> DataFrame:
    """Add constant columns (code, name, frequency, field, ...) to a batch."""
    return df.withColumns({k: F.lit(v) for k, v in tags.items()})


def stack_batches(*dfs: DataFrame) -> DataFrame:
    """Union by column name; duplicates stay and absent columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def split_failures(df: DataFrame, key: list[str], error: str = "error") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects): a key with any failing row is rejected whole.

    Rejects keep one row per failing row; the accepted side drops every row
    of a failed key with a ``left_anti`` join on the key.
    """
    rejects = df.where(F.col(error).isNotNull())
    accepted = df.where(F.col(error).isNull()).join(rejects.select(*key).distinct(), key, "left_anti")
    return accepted, rejects


def drop_empty_rows(df: DataFrame, ids: list[str]) -> DataFrame:
    """Drop rows whose non-id columns are all NULL."""
    values = [c for c in df.columns if c not in ids]
    return df.dropna(how="all", subset=values) if values else df


def select_series(prices: DataFrame, keys, by: str = "code") -> DataFrame:
    """Rows of the chosen series: ``keys`` is a list of values or a DataFrame of ``by``."""
    if isinstance(keys, DataFrame):
        return prices.join(keys.select(by).distinct(), by, "left_semi")
    return prices.where(F.col(by).isin(list(keys)))


def unpivot_statements(wide: DataFrame, ids: list[str], period_name: str = "period",
                       value_name: str = "value") -> DataFrame:
    """Period columns of a wide statement into (ids..., period, value) rows; NULL cells stay."""
    periods = [c for c in wide.columns if c not in ids]
    typed = wide.select(*ids, *[F.col(c).cast("double").alias(c) for c in periods])
    return typed.unpivot(ids, periods, period_name, value_name)


def align_predictions(actual: DataFrame, predicted: DataFrame, keys=("code", "date")) -> DataFrame:
    """Pair predictions with actuals by key (never by position); unmatched rows drop."""
    return actual.join(predicted, list(keys), "inner")


def profile(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Row count and non-NULL count of every column, per group or overall."""
    by = by or []
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count(c).alias(f"nn_{c}") for c in df.columns if c not in by]
    return df.groupBy(*by).agg(*aggs)
