"""Per-ticker time-series features over clean bars.

Every frame counts bars (rows), not calendar days.  All expressions share the
window ``partitionBy(code).orderBy(date)``, so a chain of them plans as one
shuffle, one sort and one Window operator.  A code's clean series has at most
one row per calendar day, so each window partition is bounded by the length
of the history, not by the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MA_SIZES = (5, 20, 60)
FEATURES9 = ["open", "high", "low", "close", "volume", "marketcap", "ma5", "ma20", "ma60"]


def by_code(extra: list[str] | None = None) -> Window:
    return Window.partitionBy("code", *(extra or [])).orderBy("date")


def trailing_mean(col: str, k: int, w: Window | None = None) -> Column:
    """Mean over this row and the k-1 before it; NULL unless all k values exist."""
    frame = (w or by_code()).rowsBetween(1 - k, 0)
    return F.when(F.count(col).over(frame) == k, F.avg(col).over(frame))


def with_moving_averages(clean: DataFrame, sizes=MA_SIZES, col: str = "close") -> DataFrame:
    return clean.withColumns({f"ma{k}": trailing_mean(col, k) for k in sizes})


def moving_averages(clean: DataFrame, sizes=MA_SIZES) -> DataFrame:
    """code, date, close and one trailing mean of close per size."""
    return with_moving_averages(clean, sizes).select("code", "date", "close", *[f"ma{k}" for k in sizes])


def forward_target(clean: DataFrame, horizon: int = 5, col: str = "close") -> DataFrame:
    """Close ``horizon`` bars later; bars without a non-null later close are absent."""
    return (clean.withColumn("target", F.lead(col, horizon).over(by_code()))
            .where(F.col("target").isNotNull()).select("code", "date", "close", "target"))


def direction_labels(clean: DataFrame, horizon: int = 5, tail: str = "null") -> DataFrame:
    """1 when close ``horizon`` bars later is strictly higher, 0 if not, NULL if unknown.

    ``tail='zero'`` labels the unknown last bars 0 instead of NULL.
    """
    later = F.lead("close", horizon).over(by_code())
    label = (later > F.col("close")).cast("int")
    if tail == "zero":
        label = F.coalesce(label, F.lit(0))
    return clean.select("code", "date", "close", label.alias("label"))


def step_labels(clean: DataFrame) -> DataFrame:
    """1 when close is strictly above the previous bar's close, 0 if not, NULL first."""
    up = (F.col("close") > F.lag("close").over(by_code())).cast("int")
    return clean.select("code", "date", "close", up.alias("up"))


def split_expr(fractions=(0.8, 0.2), w_part: list[str] | None = None) -> tuple[Column, Column]:
    """(rn, split) columns: position in the series and train/validation/test by floors."""
    part = w_part or ["code"]
    rn = F.row_number().over(Window.partitionBy(*part).orderBy("date"))
    n = F.count(F.lit(1)).over(Window.partitionBy(*part))
    if len(fractions) == 2:
        split = F.when(rn <= F.floor(n * F.lit(fractions[0])), "train").otherwise("test")
    elif len(fractions) == 3:
        n_train = F.floor(n * F.lit(fractions[0]))
        n_val = F.floor(n * F.lit(fractions[1]))
        split = (F.when(rn <= n_train, "train").when(rn <= n_train + n_val, "validation").otherwise("test"))
    else:
        raise ValueError("fractions must have two or three parts")
    return rn, split


def with_split(df: DataFrame, fractions=(0.8, 0.2)) -> DataFrame:
    rn, split = split_expr(fractions)
    return df.withColumn("rn", rn).withColumn("split", split)


def chronological_split(clean: DataFrame, fractions=(0.8, 0.2)) -> DataFrame:
    """Unshuffled per-series split by position; each size is floored separately."""
    return with_split(clean, fractions).select("code", "date", "rn", "split")


def slice_series(clean: DataFrame, start: int = 60, stop: int = 260) -> DataFrame:
    """Bars with 0-based position in [start, stop), averages computed on the whole series first."""
    df = with_moving_averages(clean).withColumn("rn", F.row_number().over(by_code()))
    return (df.where((F.col("rn") > start) & (F.col("rn") <= stop))
            .select("code", "date", "rn", "close", "ma5", "ma20", "ma60"))


def last_bars(clean: DataFrame, n: int = 60) -> DataFrame:
    """The newest ``n`` bars of each series, averages computed on the whole series first.

    rn counts a series' bars from 1, oldest first; shorter series are whole.
    """
    df = with_moving_averages(clean).withColumn("rn", F.row_number().over(by_code()))
    return (df.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("code"))).where(F.col("rn") > F.col("size") - n)
            .select("code", "date", "rn", "close", "ma5", "ma20", "ma60"))


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with none of ``cols`` NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def feature_matrix(clean: DataFrame, features=FEATURES9) -> DataFrame:
    """The nine-feature vector per bar; bars with any NULL feature are absent."""
    df = complete_rows(with_moving_averages(clean), list(features))
    return df.select("code", "date", F.array(*features).alias("features"))
