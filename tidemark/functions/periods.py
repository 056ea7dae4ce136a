"""Period codes: classification, quarter number and the date a period starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import ColumnOrName, _col

QUARTERLY = "QUARTERLY"
ANNUAL = "ANNUAL"
OTHER = "OTHER"

# Period codes: Q01-Q04 are quarters, 'A' followed by digits is an annual figure.
QUARTER_PATTERN = r"^Q0[1-4]\z"
ANNUAL_PATTERN = r"^A[0-9]+\z"


def period_type(
    code: ColumnOrName,
    quarter_pattern: str = QUARTER_PATTERN,
    annual_pattern: str = ANNUAL_PATTERN,
) -> Column:
    """Class a (cleaned, upper-cased) period code as QUARTERLY, ANNUAL or OTHER."""
    c = _col(code)
    return (
        F.when(c.rlike(quarter_pattern), F.lit(QUARTERLY))
        .when(c.rlike(annual_pattern), F.lit(ANNUAL))
        .otherwise(F.lit(OTHER))
    )


def quarter_of(code: ColumnOrName, kind: ColumnOrName) -> Column:
    """Quarter number 1-4 for QUARTERLY rows, NULL otherwise."""
    return F.when(_col(kind) == QUARTERLY, F.substring(_col(code), 3, 1).cast("int"))


#: A date's day number has 32 bits, which reach a little farther than these years.
MAX_YEAR = 5_000_000


def period_start(year: ColumnOrName, quarter: ColumnOrName, kind: ColumnOrName) -> Column:
    """First day of the period: quarter start, 1 January for annual rows, NULL for OTHER."""
    y, q, k = _col(year), _col(quarter), _col(kind)
    valid_year = y.between(-MAX_YEAR, MAX_YEAR)
    return (
        F.when(valid_year & (k == QUARTERLY), F.make_date(y, q * 3 - 2, F.lit(1)))
        .when(valid_year & (k == ANNUAL), F.make_date(y, F.lit(1), F.lit(1)))
    )
