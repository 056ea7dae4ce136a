"""The review of live anomaly alerts against a replay of every release."""

from __future__ import annotations

import math
import random
from datetime import datetime
from statistics import fmean, stdev

from tidemark.operators.releases import live_anomaly_review

SCHEMA = "line_id long, released_at timestamp, series_id string, year string, period string, value string, footnote_codes string"


def plain_score(history: list[float], value: float) -> tuple[float, str]:
    """Score and severity of a value after ``history``, restated from the published rules."""
    last, score = history[-8:], 0.0
    if len(last) > 1 and stdev(last) > 0 and abs(value - fmean(last)) / stdev(last) >= 3:
        score += 2
    if last:
        low, high = (sorted(last)[math.ceil(len(last) * p) - 1] for p in (0.25, 0.75))
        if high > low and max(value - high, low - value, 0) / (high - low) >= 1.5:
            score += 2
    for back, least in ((1, 5), (4, 10)):
        if len(history) >= back and history[-back] != 0 and abs((value - history[-back]) / history[-back] * 100) >= least:
            score += 1
    level = "CRITICAL" if score >= 5 else "HIGH" if score >= 3 else "MEDIUM" if score >= 2 else "NORMAL"
    return score, level if len(history[-12:]) >= 4 else "INSUFFICIENT_HISTORY"


def replay(lines: list[tuple]) -> set[tuple]:
    """Goes through the releases one by one and scores what is new in each."""
    known, then = {}, {}

    def score(key):
        series = [known[k] for k in sorted(known) if k[0] == key[0] and k < key]
        return (known[key], *plain_score(series, known[key]))

    for time in sorted({line[1] for line in lines}):
        before = set(known)
        known |= {(s, int(y), p): float(v) for _, at, s, y, p, v, _ in sorted(lines) if at == time}
        then |= {key: (time, score(key)) for key in known if key not in before}
    flagged, result = {"MEDIUM", "HIGH", "CRITICAL"}, set()
    for key, (time, first) in then.items():
        last = score(key)
        outcome = {(True, True): "CONFIRMED", (True, False): "WITHDRAWN", (False, True): "EMERGED"}.get((first[2] in flagged, last[2] in flagged))
        if outcome:
            result.add((*key, time, first[0], last[0], first[1], last[1], first[2], last[2], outcome))
    return result


def test_equals_a_replay_of_every_release(spark):
    dice, lines = random.Random(3), []
    for release in range(40):
        # Each release has the newest quarters, some old ones again, and a few that were missing or mistyped.
        places = [release + 1, release, *(dice.randrange(release + 2) for _ in range(4))]
        for series in "ABC":
            for place in places:
                if dice.random() < 0.8:
                    year = 2223 if dice.random() < 0.03 else 2000 + place // 4
                    value = 100 + (series == "A") * place + dice.choice([0, 0, 1, 3, 40])
                    lines.append((len(lines), datetime(2010, 1 + release // 28, 1 + release % 28), series, str(year), f"Q0{place % 4 + 1}", str(value), None))
    dice.shuffle(lines)
    lines = [(i, *line[1:]) for i, line in enumerate(lines)]
    expected = replay(lines)
    assert {row[-1] for row in expected} == {"CONFIRMED", "WITHDRAWN", "EMERGED"}
    junk = [(-1, lines[0][1], "A", "2001", "A01", "7", None), (-2, lines[0][1], "A", "20x1", "Q01", "7", None), (-3, lines[0][1], None, "2001", "Q01", "7", None)]
    found = live_anomaly_review(spark.createDataFrame(lines + junk, SCHEMA))
    assert {tuple(r) for r in found.collect()} == expected
    assert live_anomaly_review(spark.createDataFrame([], SCHEMA)).count() == 0


def test_an_unrevised_quarter_can_lose_its_alert(spark):
    values = [100.0, 101, 100, 101, 100, 101, 100, 101, 100, 200]
    first = [(i, datetime(2020, 1, 1 + i), "A", str(2000 + i // 4), f"Q0{i % 4 + 1}", str(v), None) for i, v in enumerate(values)]
    later = [(100 + i, datetime(2021, 1, 1), "A", str(2000 + i // 4), f"Q0{i % 4 + 1}", "200", None) for i in range(9)]
    found = {(r.year, r.period): r.outcome for r in live_anomaly_review(spark.createDataFrame(first + later, SCHEMA)).collect()}
    assert found == {(2002, "Q02"): "WITHDRAWN"}
