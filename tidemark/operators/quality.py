"""Declarative data-quality checks.

A check result is one row ``(layer, table_name, check_name, violations, passed)``;
a check passes when it finds no violation (informational checks always pass).

Row-level rules of one table (NULL counts, ranges, accepted values, implications)
are evaluated together in a single aggregate over the table and then unpivoted into
one row per rule, so a table is scanned once however many rules it has.  Key rules
(uniqueness, exactly-one, key reconciliation) are aggregates with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ["layer", "table_name", "check_name", "violations", "passed"]


@dataclass(frozen=True)
class RowRule:
    """A rule over single rows: ``violation`` is true for a violating row."""

    check_name: str
    violation: Column


def not_null(column: str) -> RowRule:
    return RowRule(f"not_null:{column}", F.col(column).isNull())


def not_blank(column: str) -> RowRule:
    """NULL, or empty after trimming spaces."""
    return RowRule(f"not_blank:{column}", F.col(column).isNull() | (F.trim(F.col(column)) == ""))


def in_range(check_name: str, column: str, lo: float | None = None, hi: float | None = None, strict_lo: bool = False) -> RowRule:
    """Values outside ``[lo, hi]`` violate (``lo`` excluded when ``strict_lo``); NULLs pass."""
    c = F.col(column)
    outside = F.lit(False)
    if lo is not None:
        outside = outside | ((c <= lo) if strict_lo else (c < lo))
    if hi is not None:
        outside = outside | (c > hi)
    return RowRule(check_name, c.isNotNull() & outside)


def accepted_values(check_name: str, column: str, values: Sequence[str]) -> RowRule:
    """Values outside ``values`` (exact, case-sensitive) violate; NULLs pass."""
    c = F.col(column)
    return RowRule(check_name, c.isNotNull() & ~c.isin(*values))


def implies(check_name: str, condition: Column, requirement: Column) -> RowRule:
    """Rows meeting ``condition`` but not ``requirement`` violate (NULL reads as not met)."""
    return RowRule(check_name, F.coalesce(condition, F.lit(False)) & ~F.coalesce(requirement, F.lit(False)))


def _result(df: DataFrame, layer: str, table: str, check_name: str, violations: Column, informational: bool = False) -> DataFrame:
    v = violations.cast("bigint")
    return df.select(
        F.lit(layer).alias("layer"),
        F.lit(table).alias("table_name"),
        F.lit(check_name).alias("check_name"),
        v.alias("violations"),
        (F.lit(True) if informational else (v == 0)).alias("passed"),
    )


def table_checks(
    df: DataFrame, layer: str, table: str, rules: Sequence[RowRule] = (), keys: Sequence[str] = (), filled: bool = False
) -> DataFrame:
    """All checks of one table in one pass: its row rules, ``unique`` keys and ``non_empty`` if it must be ``filled``.

    With keys, each group of rows is counted first and the groups are then summed up.
    """
    counts = [F.count_if(rule.violation) for rule in rules]
    if keys:
        groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[c.alias(f"_r{i}") for i, c in enumerate(counts)])
        rows, repeated = F.coalesce(F.sum("_n"), F.lit(0)), F.count_if(F.col("_n") > 1)
        counts = [F.coalesce(F.sum(f"_r{i}"), F.lit(0)) for i in range(len(rules))]
        df = groups
    else:
        rows, repeated = F.count(F.lit(1)), F.lit(0)
    found = [(rule.check_name, count) for rule, count in zip(rules, counts)]
    found += [("unique", repeated)] if keys else []
    found += [("non_empty", F.when(rows == 0, 1).otherwise(0))] if filled else []
    counted = df.agg(*[count.cast("bigint").alias(f"_v{i}") for i, (_, count) in enumerate(found)])
    results = F.array(*[F.struct(F.lit(name).alias("name"), F.col(f"_v{i}").alias("violations")) for i, (name, _) in enumerate(found)])
    return counted.select(F.explode(results).alias("r")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.col("r.name").alias("check_name"), "r.violations", (F.col("r.violations") == 0).alias("passed")
    )


def exactly_one(df: DataFrame, layer: str, table: str, check_name: str, key: str, flag: str) -> DataFrame:
    """Number of ``key`` groups without exactly one row where ``flag`` is true."""
    groups = df.groupBy(key).agg(F.count_if(F.col(flag)).alias("_k")).agg(F.count_if(F.col("_k") != 1).alias("_bad"))
    return _result(groups, layer, table, check_name, F.col("_bad"))


def missing_keys(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of ``source`` absent from ``target``; a key with a NULL part never matches and so is absent."""
    src = source.select(*keys).distinct()
    return src.join(target.select(*keys).distinct(), on=list(keys), how="left_anti")


def keys_exist(source: DataFrame, target: DataFrame, layer: str, table: str, check_name: str, keys: Sequence[str], informational: bool = False) -> DataFrame:
    """Count of distinct ``source`` keys missing from ``target``."""
    counted = missing_keys(source, target, keys).agg(F.count(F.lit(1)).alias("_missing"))
    return _result(counted, layer, table, check_name, F.col("_missing"), informational)


def stack(results: Sequence[DataFrame]) -> DataFrame:
    """Concatenate check results into one report."""
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def gate_summary(checks: DataFrame) -> DataFrame:
    """One row: totals, pass rate and the sorted ``table_name.check_name`` of failures.

    The list holds one entry per failed check, so it is bounded by the size of the
    check suite, not by the data.
    """
    failed = ~F.col("passed")
    return checks.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("passed")).alias("passed_checks"),
        F.count_if(failed).alias("failed_checks"),
        F.collect_list(F.when(failed, F.concat_ws(".", "table_name", "check_name"))).alias("_failed"),
    ).select(
        "total_checks",
        "passed_checks",
        "failed_checks",
        F.when(F.col("total_checks") > 0, F.col("passed_checks") / F.col("total_checks")).alias("pass_rate"),
        F.sort_array("_failed").alias("failed_names"),
    )


class QualityGateError(RuntimeError):
    """Raised when a quality gate finds failed checks."""


def enforce_gate(summary: DataFrame) -> None:
    """Raise ``QualityGateError`` listing the failed checks when any check failed."""
    row = summary.select("failed_checks", "failed_names").first()
    if row is not None and row["failed_checks"]:
        raise QualityGateError(f"{row['failed_checks']} quality check(s) failed: {', '.join(row['failed_names'])}")
