"""Column expressions: every function takes and returns a pyspark Column and
stays inside the JVM (no Python UDF), so plans keep whole-stage codegen."""

from quantpanel.functions.dates import normalize_date, period_end, yyyymmdd_to_date
from quantpanel.functions.numeric import (average_balances, binarize, finite_or_null, metric_name,
                                          parse_number, price_ratio, round_half_even)
from quantpanel.functions.text import (clean_account, clean_title, digit_runs, request_url, strip_ws)

__all__ = [
    "average_balances", "binarize", "clean_account", "clean_title", "digit_runs", "finite_or_null",
    "metric_name", "normalize_date", "parse_number", "period_end", "price_ratio", "request_url",
    "round_half_even", "strip_ws", "yyyymmdd_to_date",
]
