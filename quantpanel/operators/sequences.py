"""Training windows for sequence models, cut within each (code, split).

A sample ends at a bar that closes a run of ``length`` bars of the same split
and has a bar ``horizon`` rows later in that split.  Windows are gathered with
a sliding ``collect_list`` frame; each element is wrapped in an array first,
because ``collect_list`` drops NULLs and the window would silently shrink.
Rows grow by the window length, so inputs are pruned to the needed columns
before the frame is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantpanel.operators.features import complete_rows, split_expr, with_moving_averages

MULTI_FEATURES = ["open", "high", "low", "close", "volume", "ma5", "ma20", "ma60"]
LABELLED_FEATURES = ["open", "high", "low", "volume", "ma5", "ma20", "ma60"]


def _series_window() -> Window:
    return Window.partitionBy("code", "split").orderBy("date")


def _windows(df: DataFrame, element, length: int, target, horizon: int, target_name: str,
             extra: dict | None = None) -> DataFrame:
    """Gather the block ending at each row.

    ``target`` and the ``extra`` columns are Columns over the same window, so
    everything is computed in one Window operator.
    """
    w = _series_window()
    gathered = F.collect_list(F.array(element)).over(w.rowsBetween(1 - length, 0))
    extra = extra or {}
    return (df.withColumn("_win", gathered)
            .withColumn("_ahead", F.lead("date", horizon).over(w))
            .withColumn(target_name, target)
            .withColumns(extra)
            .where((F.size("_win") == length) & F.col("_ahead").isNotNull())
            .select("code", "split", F.col("date").alias("end_date"),
                    F.transform("_win", lambda x: x[0]).alias("inputs"), target_name, *extra))


def univariate_windows(split_bars: DataFrame, length: int = 10, col: str = "close") -> DataFrame:
    """``length`` consecutive values and the next value as target, per (code, split)."""
    df = split_bars.select("code", "date", "split", col)
    return _windows(df, F.col(col), length, F.lead(col, 1).over(_series_window()), 1, "target")


def model_rows(clean: DataFrame, fractions=(0.8, 0.2), features=MULTI_FEATURES) -> DataFrame:
    """Clean bars with averages, incomplete rows dropped, split on the remaining rows."""
    df = complete_rows(with_moving_averages(clean), list(features))
    rn, split = split_expr(fractions)
    return df.withColumn("rn", rn).withColumn("split", split)


def _needed(features, target) -> list[str]:
    return list(dict.fromkeys(list(features) + [target]))


def multivariate_windows(rows: DataFrame, features=MULTI_FEATURES, target: str = "close", length: int = 10,
                         horizon: int = 1, trim: int = 0, carry: list[str] | None = None) -> DataFrame:
    """``length`` x len(features) blocks with the target ``horizon`` rows after the block.

    ``trim`` drops that many final samples of each (code, split); each column
    in ``carry`` is also taken ``horizon`` rows after the block, as ``<col>_ahead``.
    """
    carry = carry or []
    df = rows.select("code", "date", "split", *_needed(list(features) + carry, target))
    w = _series_window()
    tgt = F.lead(target, horizon).over(w)
    extra = {f"{c}_ahead": F.lead(c, horizon).over(w) for c in carry}
    out = _windows(df, F.array(*features), length, tgt, horizon, "target", extra)
    if trim:
        w = Window.partitionBy("code", "split").orderBy(F.col("end_date").desc())
        out = out.withColumn("_r", F.row_number().over(w)).where(F.col("_r") > trim).drop("_r")
    return out


def labelled_windows(rows: DataFrame, features=LABELLED_FEATURES, target: str = "close",
                     length: int = 5) -> DataFrame:
    """``length``-bar blocks labelled 1 when the next bar's target is above the block's last."""
    df = rows.select("code", "date", "split", *_needed(features, target))
    label = (F.lead(target, 1).over(_series_window()) > F.col(target)).cast("int")
    return _windows(df, F.array(*features), length, label, 1, "label")
