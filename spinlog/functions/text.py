"""Whitespace handling for names as listeners' clients submit them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space property: U+0009-U+000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_white_space(col: Column | str) -> Column:
    """Strip leading and trailing Unicode White_Space; inner text is untouched."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITE_SPACE))


def is_blank(col: Column | str) -> Column:
    """True when the text is empty after trimming; NULL stays NULL."""
    return trim_white_space(col) == F.lit("")


def is_missing_or_blank(col: Column | str) -> Column:
    """True when the text is NULL or empty after trimming (never NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (trim_white_space(c) == F.lit(""))


def is_space_padded_blank(col: Column | str) -> Column:
    """True when the text is NULL or only U+0020 spaces.

    The listen stream's filter strips plain spaces only, so a tab or a no-break
    space counts as content there, unlike in batch staging.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.btrim(c, F.lit(" ")) == F.lit(""))
