"""Nearly equal texts against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from millrace.operators.similar import near_equal_pairs


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _changed(text: str, changes: int, chance: random.Random) -> str:
    letters = list(text)
    for _ in range(changes):
        at = chance.randrange(len(letters) + 1)
        letters[at : at + 1] = chance.choice([[], [chance.choice("ACGT")], [*letters[at : at + 1], chance.choice("ACGT")]])
    return "".join(letters)


@pytest.mark.parametrize("per_change", [10, 4])
def test_pairs_equal_a_comparison_of_all(spark, per_change):
    chance = random.Random(per_change)
    roots = ["".join(chance.choices("ACGT", k=size)) for size in (3, 9, 10, 12, 20, 21, 34, 47) for _ in range(3)]
    texts = sorted({_changed(root, chance.randrange(6), chance) for root in roots for _ in range(14)} | {"", "A", "A" * 30, "A" * 31, "Ä" * 30})
    wanted = []
    for n, a in enumerate(texts):
        for b in texts[n + 1 :]:
            distance = _distance(a, b)
            if distance <= max(len(a), len(b)) // per_change:
                wanted.append((a, b, distance))
    found = near_equal_pairs(spark.createDataFrame([(text,) for text in texts], "text string"), "text", per_change)
    assert len(wanted) > 100 and sorted(map(tuple, found.collect())) == sorted(wanted)


def test_short_and_missing_texts_have_no_pairs(spark):
    texts = spark.createDataFrame([("ACGT",), ("ACGA",), (None,)], "text string")
    assert near_equal_pairs(texts, "text").count() == near_equal_pairs(texts.where("false"), "text").count() == 0
