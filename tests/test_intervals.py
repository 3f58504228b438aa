"""Gaps between intervals against looking at every number."""

from __future__ import annotations

import random

import pytest

from qaflow.operators.intervals import uncovered


def gaps(intervals):
    covered = {n for _, a, b in intervals for n in range(a, b + 1)}
    found, at = [], None
    for n in range(min(covered, default=0), max(covered, default=0) + 1):
        if n not in covered and at is None:
            at = n
        elif n in covered and at is not None:
            found.append((at, n - 1, min(key for key, a, b in intervals if a == n and b >= a)))
            at = None
    return found


@pytest.mark.parametrize("seed", range(3))
def test_random_intervals(spark, seed):
    draw, rows = random.Random(seed), []
    for i in range(80):
        start = draw.randrange(600)
        rows.append((f"run{draw.randrange(50)}-{i}", start, start + draw.choice([-1, 0, 1, 3, 3, 40 if seed else 0])))
    table = spark.createDataFrame(rows, "key string, first bigint, last bigint").repartition(5)
    assert sorted(tuple(r) for r in uncovered(table).select("gap_start", "gap_end", "next_key").collect()) == gaps(rows)


def test_nothing_covered(spark):
    table = spark.createDataFrame([("a", None, None), ("b", 5, 4)], "key string, first bigint, last bigint")
    assert uncovered(table).count() == 0
