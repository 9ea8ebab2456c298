"""Per-ticker min-max scaling fitted on a chosen subset of rows.

The statistics are a small table keyed by code (one row per ticker), stored
so that scaled values can be mapped back.  Fitting is one grouped aggregate;
applying it is an equi-join on code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_min_max(df: DataFrame, cols: list[str], fit_on: Column | None = None, by: str = "code") -> DataFrame:
    """Per-``by`` minimum and maximum of each column over rows where ``fit_on`` holds.

    NULLs are ignored.  ``fit_on=None`` fits on all rows.
    """
    aggs = []
    for c in cols:
        x = F.col(c) if fit_on is None else F.when(fit_on, F.col(c))
        aggs += [F.min(x).alias(f"{c}_min"), F.max(x).alias(f"{c}_max")]
    return df.groupBy(by).agg(*aggs)


def scale_expr(c: str, lo: str | None = None, hi: str | None = None) -> Column:
    """(x - min) / (max - min); 0 when max equals min; NULL for NULL x or no fit."""
    x, mn, mx = F.col(c), F.col(lo or f"{c}_min"), F.col(hi or f"{c}_max")
    return F.when(x.isNull() | mn.isNull(), F.lit(None).cast("double")) \
        .when(mx == mn, F.lit(0.0)).otherwise((x - mn) / (mx - mn))


def unscale_expr(c: str, lo: str | None = None, hi: str | None = None) -> Column:
    """x * (max - min) + min; NULL stays NULL."""
    x, mn, mx = F.col(c), F.col(lo or f"{c}_min"), F.col(hi or f"{c}_max")
    return x * (mx - mn) + mn


def apply_min_max(df: DataFrame, stats: DataFrame, cols: list[str], by: str = "code") -> DataFrame:
    joined = df.join(stats, by, "left")
    return joined.withColumns({c: scale_expr(c) for c in cols}).select(*df.columns)


def inverse_min_max(df: DataFrame, stats: DataFrame, cols: list[str], by: str = "code") -> DataFrame:
    joined = df.join(stats, by, "left")
    return joined.withColumns({c: unscale_expr(c) for c in cols}).select(*df.columns)


def min_max_scale(split_bars: DataFrame, cols: list[str], fit_on: str = "train") -> tuple[DataFrame, DataFrame]:
    """Scale ``cols`` per code; returns (scaled rows, statistics).

    ``fit_on``: 'train' (train-split rows only), 'all' (every row) or
    'each_split' (statistics per code and split, as a per-split refit).
    """
    if fit_on == "each_split":
        stats = fit_min_max(split_bars.withColumn("_key", F.concat_ws("\u0001", "code", "split")), cols, None, "_key")
        keyed = split_bars.withColumn("_key", F.concat_ws("\u0001", "code", "split"))
        return apply_min_max(keyed, stats, cols, "_key").drop("_key"), stats
    cond = F.col("split") == F.lit("train") if fit_on == "train" else None
    stats = fit_min_max(split_bars, cols, cond)
    return apply_min_max(split_bars, stats, cols), stats
