"""Numeric expressions: missing-value normalisation, ratios, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statement accounts that feed the four valuation ratios, and the ratio each gives.
REVENUE = "매출액"
OPERATING_CASH_FLOW = "영업활동으로인한현금흐름"
EQUITY = "자본"
NET_INCOME = "당기순이익"
RATIO_OF_ACCOUNT = {REVENUE: "PSR", OPERATING_CASH_FLOW: "PCR", EQUITY: "PBR", NET_INCOME: "PER"}
RATIO_ACCOUNTS = list(RATIO_OF_ACCOUNT)

NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c) -> Column:
    """NaN and +/-infinity become NULL; the row is kept."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def round_half_even(c, digits: int = 4) -> Column:
    """Round to ``digits`` decimals the way NumPy does: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def price_ratio(market_cap, ttm, unit: float = 1e8, digits: int = 4) -> Column:
    """Market cap in ``unit`` divided by a TTM figure; NULL for 0, NULL or non-finite."""
    raw = F.try_divide(_col(market_cap) / F.lit(unit), _col(ttm))
    return finite_or_null(round_half_even(finite_or_null(raw), digits))


def average_balances(account, ttm, equity: str = EQUITY) -> Column:
    """A four-quarter sum becomes a four-quarter mean for balance-sheet equity."""
    return F.when(_col(account) == F.lit(equity), _col(ttm) / F.lit(4.0)).otherwise(_col(ttm))


def metric_name(account, mapping: dict | None = None) -> Column:
    """Ratio name for a statement account, NULL for any other account."""
    out = None
    for acc, name in (mapping or RATIO_OF_ACCOUNT).items():
        out = F.when(_col(account) == F.lit(acc), F.lit(name)) if out is None else \
            out.when(_col(account) == F.lit(acc), F.lit(name))
    return out


def binarize(score, threshold: float = 0.5) -> Column:
    """1 when the score is strictly above the threshold, else 0; NULL stays NULL."""
    return (_col(score) > F.lit(threshold)).cast("int")


def parse_number(c) -> Column:
    """Text with thousands commas to double; anything else that is not a plain number is NULL."""
    text = F.replace(F.trim(_col(c)), F.lit(","), F.lit(""))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
