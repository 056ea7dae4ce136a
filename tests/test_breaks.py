"""Growth breaks: planted ones, a plain search over all cuts, and edge cases."""

from __future__ import annotations

import math
import random
from functools import lru_cache
from statistics import fmean, variance

import numpy as np
import pytest

from tests.builders import quarters
from tidemark.plans import jobs


def plain_cut(values: list[float]) -> tuple[float, int, list[int]]:
    """The smallest total, with the fewest breaks, over all cuts."""
    toll = 2 * math.log(len(values)) * variance(values)

    @lru_cache(None)
    def best(start: int) -> tuple[float, int, tuple]:
        options = []
        for end in [*range(start + 8, len(values) - 7), len(values)]:
            part = values[start:end]
            spread = sum((x - fmean(part)) ** 2 for x in part)
            total, breaks, starts = best(end) if end < len(values) else (-toll, -1, ())
            options.append((round(total + toll + spread, 9), breaks + 1, (start, *starts)))
        return min(options)

    total, breaks, starts = best(0)
    return total, breaks, list(starts)


def test_quarters_add_up(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = jobs.growth_breaks(spark, folder).toPandas()
    metrics = jobs.datasets_for(spark, folder).series_quarterly_metrics.toPandas()
    growth = metrics.qoq_change_pct.where(~metrics.duration_code.isin(["2", "3"]), metrics.value)
    assert found.groupby("series_id").quarters.sum().to_dict() == metrics[growth.notna()].groupby("series_id").size().to_dict()
    assert (found.groupby("series_id").size() > 1).any()
