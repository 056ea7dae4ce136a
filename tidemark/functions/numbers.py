"""Strict number parsing for text columns.

Source files carry numbers as text with padding and junk (``1,204.5``, ``(NA)``, ``-``,
``NaN``, ``inf``).  A value is accepted only when, after removing surrounding white
space, it is an optional sign, digits, an optional fraction and an optional exponent.
Everything else, and any result that is NaN or infinite, becomes NULL.  Parsing never
raises, so one malformed line cannot fail a job running in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import ColumnOrName, _col, strip_space

# Accepted shapes: a decimal number with optional exponent, and a plain integer.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def parse_double(c: ColumnOrName) -> Column:
    """Read a double from text; malformed, NaN and infinite values give NULL."""
    s = strip_space(_col(c))
    parsed = s.try_cast("double")
    return F.when(
        s.rlike(DECIMAL_PATTERN) & ~F.isnan(parsed) & (F.abs(parsed) < F.lit(float("inf"))),
        parsed,
    )


def parse_int(c: ColumnOrName) -> Column:
    """Read a 32-bit integer from text (sign and digits only); anything else gives NULL."""
    s = strip_space(_col(c))
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def truncate_to_long(c: ColumnOrName) -> Column:
    """Truncate a double toward zero to a 64-bit integer; NaN, infinite or out of range give NULL."""
    return _col(c).try_cast("bigint")
