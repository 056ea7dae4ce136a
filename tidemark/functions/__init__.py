"""Column expressions shared by every operator.

All helpers return ``pyspark.sql.Column`` objects built from Spark built-ins, so they
run inside whole-stage code generation and never call back into Python.
"""

from tidemark.functions.text import clean_text, strip_space, label, keyword_flag, code_flag
from tidemark.functions.numbers import parse_double, parse_int, truncate_to_long
from tidemark.functions.periods import (
    QUARTERLY,
    ANNUAL,
    OTHER,
    period_type,
    quarter_of,
    period_start,
)
from tidemark.functions.movement import (
    pct_change,
    signed_pct_change,
    direction,
    magnitude,
    z_score,
    iqr_score,
    variation,
    rank_pick,
)

__all__ = [
    "clean_text",
    "strip_space",
    "label",
    "keyword_flag",
    "code_flag",
    "parse_double",
    "parse_int",
    "truncate_to_long",
    "QUARTERLY",
    "ANNUAL",
    "OTHER",
    "period_type",
    "quarter_of",
    "period_start",
    "pct_change",
    "signed_pct_change",
    "direction",
    "magnitude",
    "z_score",
    "iqr_score",
    "variation",
    "rank_pick",
]
