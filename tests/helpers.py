"""Test helpers: DuckDB over the raw tables, and multiset comparison with a float tolerance."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import duckdb

RAW_TABLES = [
    "pr_data_current",
    "pr_series",
    "pr_sector",
    "pr_class",
    "pr_measure",
    "population_docs",
    "dir_listings",
    "download_audit",
    "pr_data_releases",
    "landed_files",
    "pr_period",
    "pr_footnote",
    "pr_duration",
    "pr_seasonal",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places) + 0.0
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x, places) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_rows, duck_rows, places: int = 6, rel: float = 1e-9) -> None:
    """Equal as multisets; floats equal after rounding, or within ``rel`` when rounding
    lands on different sides of a boundary."""
    left = Counter(tuple(_norm(x, places) for x in r) for r in spark_rows)
    right = Counter(tuple(_norm(x, places) for x in r) for r in duck_rows)
    if left == right:
        return
    only_left = sorted((left - right).elements(), key=repr)
    only_right = sorted((right - left).elements(), key=repr)
    assert len(only_left) == len(only_right), (only_left[:3], only_right[:3])
    unmatched = []
    pool = list(only_right)
    for row in only_left:
        hit = next(
            (i for i, other in enumerate(pool) if len(other) == len(row) and all(_close(a, b, rel) for a, b in zip(row, other))),
            None,
        )
        if hit is None:
            unmatched.append(row)
        else:
            pool.pop(hit)
    assert not unmatched, (unmatched[:3], pool[:3])
