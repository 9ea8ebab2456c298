"""Text expressions for headlines, statement accounts and page fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: the 25 Unicode White_Space characters plus the four
# information separators U+001C-U+001F (the set Python's str.isspace uses).
WHITESPACE = (r"\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
              r"\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}")

# Hangul compatibility jamo consonants and vowels, and precomposed syllables.
HANGUL = r"\x{3131}-\x{314E}\x{314F}-\x{3163}\x{AC00}-\x{D7A3}"

# Headline cleaning: newlines are deleted outright, then everything but
# Hangul, ASCII letters, digits and white space; white-space runs become one space.
TITLE_DROP = r"\n|[^" + HANGUL + r"a-zA-Z0-9" + WHITESPACE + r"]"
WHITESPACE_RUN = r"[" + WHITESPACE + r"]+"
EDGE_WHITESPACE = r"^[" + WHITESPACE + r"]+|[" + WHITESPACE + r"]+$"

# Caption of the expand button that statement pages append to some account names.
ACCOUNT_CAPTION = "계산에 참여한 계정 펼치기"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (any of the characters above)."""
    return F.regexp_replace(_col(c), F.lit(EDGE_WHITESPACE), F.lit(""))


def clean_title(c) -> Column:
    """Normalise a headline to Hangul, ASCII letters, digits and single spaces.

    Idempotent; null stays null and a title with nothing left becomes ''.
    '2,500.5' becomes '25005' because dots and commas are deleted, not spaced.
    """
    dropped = F.regexp_replace(_col(c), F.lit(TITLE_DROP), F.lit(""))
    spaced = F.regexp_replace(dropped, F.lit(WHITESPACE_RUN), F.lit(" "))
    return F.trim(spaced)


def clean_account(c, caption: str = ACCOUNT_CAPTION) -> Column:
    """Account name without the expand-button caption and surrounding white space."""
    return strip_ws(F.replace(_col(c), F.lit(caption), F.lit("")))


def digit_runs(c) -> Column:
    """Every run of ASCII digits as an integer, in order ('03' is 3)."""
    runs = F.regexp_extract_all(_col(c), F.lit("[0-9]+"), 0)
    return F.transform(runs, lambda x: x.try_cast("int"))


def request_url(template: str, *cols) -> Column:
    """Fill a printf-style URL template from row values."""
    return F.format_string(template, *[_col(c) for c in cols])
