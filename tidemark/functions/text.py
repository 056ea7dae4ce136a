"""Text cleaning and label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Trim surrounding spaces (U+0020 only, tabs are kept) and turn empty text into NULL.

    Case is kept.  This is the rule every raw text column of the source files follows.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed != "", trimmed)


# White-space characters removed around numbers: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(c: ColumnOrName) -> Column:
    """Remove all surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def label(*parts: ColumnOrName, sep: str = ": ") -> Column:
    """Join the non-NULL parts with ``sep``; all NULL gives the empty string."""
    return F.concat_ws(sep, *[_col(p) for p in parts])


def keyword_flag(c: ColumnOrName, keyword: str) -> Column:
    """True when ``c`` contains ``keyword`` ignoring case; NULL gives false."""
    return F.coalesce(F.lower(_col(c)).contains(keyword.lower()), F.lit(False))


def code_flag(c: ColumnOrName, codes: tuple[str, ...]) -> Column:
    """True when the trimmed, upper-cased code is one of ``codes``; NULL gives false."""
    return F.coalesce(F.upper(F.trim(_col(c))).isin(*codes), F.lit(False))
