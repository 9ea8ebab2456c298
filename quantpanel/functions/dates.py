"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR_MONTH = r"^\s*([0-9]{4})[-/.]([0-9]{1,2})\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_end(c) -> Column:
    """Year-month text ('2022/12', '2022-12', '2022.12') to the month's last day; else NULL."""
    text = _col(c)
    ok = text.rlike(YEAR_MONTH)
    year = F.regexp_extract(text, YEAR_MONTH, 1).try_cast("int")
    month = F.regexp_extract(text, YEAR_MONTH, 2).try_cast("int")
    valid = ok & month.between(1, 12)
    return F.when(valid, F.last_day(F.make_date(year, month, F.lit(1))))


def yyyymmdd_to_date(c) -> Column:
    """'20230101' to a date; malformed text gives NULL."""
    return F.try_to_date(_col(c), "yyyyMMdd")


def normalize_date(c, in_format: str = "yyyyMMdd", out_format: str | None = None) -> Column:
    """Parse dates written as ``in_format``; optionally print them as ``out_format``."""
    parsed = F.try_to_date(_col(c), in_format)
    return F.date_format(parsed, out_format) if out_format else parsed
