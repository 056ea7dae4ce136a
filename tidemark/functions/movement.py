"""Movement and outlier expressions used by the metrics and scoring layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import ColumnOrName, _col

INCREASE = "INCREASE"
DECREASE = "DECREASE"
NO_CHANGE = "NO_CHANGE"

UNKNOWN = "UNKNOWN"
STABLE = "STABLE"
MODERATE = "MODERATE"
LARGE = "LARGE"


def pct_change(x: ColumnOrName, base: ColumnOrName) -> Column:
    """``(x - base) / |base| * 100``; NULL when ``base`` is 0 or NULL."""
    b = _col(base)
    return F.when(b != 0, (_col(x) - b) / F.abs(b) * 100)


def signed_pct_change(change: ColumnOrName, base: ColumnOrName) -> Column:
    """``change / base * 100`` without an absolute value; NULL when ``base`` is 0 or NULL."""
    b = _col(base)
    return F.when(b != 0, _col(change) / b * 100)


def direction(delta: ColumnOrName) -> Column:
    """INCREASE above 0, DECREASE below 0, otherwise (NULL included) NO_CHANGE."""
    d = _col(delta)
    return (
        F.when(d > 0, F.lit(INCREASE)).when(d < 0, F.lit(DECREASE)).otherwise(F.lit(NO_CHANGE))
    )


def magnitude(pct: ColumnOrName, cuts: tuple[float, float] = (1.0, 5.0)) -> Column:
    """UNKNOWN for NULL; |pct| below the first cut is STABLE, below the second MODERATE, else LARGE."""
    p = _col(pct)
    a = F.abs(p)
    return (
        F.when(p.isNull(), F.lit(UNKNOWN))
        .when(a < cuts[0], F.lit(STABLE))
        .when(a < cuts[1], F.lit(MODERATE))
        .otherwise(F.lit(LARGE))
    )


def z_score(x: ColumnOrName, mean: ColumnOrName, sd: ColumnOrName) -> Column:
    """``(x - mean) / sd`` when ``sd > 0``, otherwise NULL."""
    s = _col(sd)
    return F.when(s > 0, (_col(x) - _col(mean)) / s)


def iqr_score(x: ColumnOrName, q25: ColumnOrName, q75: ColumnOrName) -> Column:
    """Distance outside ``[q25, q75]`` in units of the IQR; 0 inside; NULL unless IQR > 0."""
    lo, hi, v = _col(q25), _col(q75), _col(x)
    iqr = hi - lo
    return F.when(iqr > 0, F.greatest(v - hi, lo - v, F.lit(0.0)) / iqr)


def variation(sd: ColumnOrName, mean: ColumnOrName) -> Column:
    """Coefficient of variation ``sd / |mean|``; NULL when the mean is 0 or either is NULL."""
    m = _col(mean)
    return F.when(m != 0, _col(sd) / F.abs(m))


def rank_pick(sorted_values: ColumnOrName, p: float) -> Column:
    """Value at 1-based rank ``ceil(p * n)`` of an ascending array (no interpolation).

    An empty or NULL array gives NULL.
    """
    arr = _col(sorted_values)
    idx = F.ceil(F.size(arr) * F.lit(p)).cast("int") - 1
    return F.get(arr, idx)
