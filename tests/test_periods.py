"""Overlapping periods equal a pairwise comparison, one key holding most periods."""

from __future__ import annotations

import datetime
import random

from millrace.operators.periods import overlapping_periods


def test_overlaps_match_pairwise_check(spark):
    rng = random.Random(7)
    day0 = datetime.date(2020, 1, 1)
    rows = []
    for i in range(600):
        key = 1 if i < 400 else rng.randint(2, 40)  # key 1 holds two thirds of the periods
        start = day0 + datetime.timedelta(days=rng.randint(0, 3000))
        end = start + datetime.timedelta(days=rng.choice([0, 0, 1, 5, 30, 200]))
        rows.append((i, key, start, end))
    rows.append((900, 50, day0, day0))
    rows.append((901, 50, day0, day0 + datetime.timedelta(days=3)))  # same start day as 900
    rows.append((902, 51, None, day0))  # no start: overlaps nothing
    df = spark.createDataFrame(rows, "id int, key int, s date, e date")
    got = {r["id"]: r["overlaps"] for r in overlapping_periods(df, "key", "s", "e").collect()}
    expected = {}
    for i, k, s, e in rows:
        expected[i] = s is not None and any(
            j != i and k2 == k and s2 is not None and s2 <= e and s <= e2 for j, k2, s2, e2 in rows
        )
    assert got == expected
    assert got[900] and got[901] and not got[902]
