"""Benchmark items planted in small texts, exact and changed."""

from __future__ import annotations

import random

from millrace.llm.decontamination import benchmark_matches, drop_contaminated, short_items

_CHANCE = random.Random(11)
WORDS = ["".join(_CHANCE.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(400)]
ITEM = " ".join(WORDS[:40])


def _benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_planted_items_are_found_and_clean_texts_left(spark):
    changed = ITEM.split()
    changed[0] = "other"
    rows = [
        (1, " ".join(WORDS[100:160]) + ". " + ITEM.upper() + "! " + " ".join(WORDS[160:200])),
        (2, " ".join(changed)),
        (3, " ".join(WORDS[200:300])),
        (4, " ".join(WORDS[:20] + WORDS[300:340])),
        (5, None),
        (6, ""),
        (7, "filler " * 30_000 + ITEM),
        (1, ITEM),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS size", "'x' AS windows")
    benchmark = _benchmark(spark, [(10, ITEM), (11, None), (12, " "), (10, ITEM)])
    found = benchmark_matches(documents, benchmark).collect()
    assert sorted((row.doc_id, row.item_id, row.start_word) for row in found) == [(1, 10, 1), (1, 10, 61), (2, 10, 1), (7, 10, 30_001)]
    assert all(row.similarity >= 0.8 for row in found)
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(row.doc_id for row in kept.collect()) == [3, 4, 5, 6]


def test_short_items_must_occur_whole(spark):
    documents = spark.createDataFrame([(1, "say: Blue Whale!"), (2, "blue or whale")], "doc_id long, text string")
    found = benchmark_matches(documents, _benchmark(spark, [(1, "blue whale")])).collect()
    assert [(row.doc_id, row.item_id) for row in found] == [(1, 1)]


def test_short_items_drop_no_text(spark):
    documents = spark.createDataFrame([(1, "Yes, it rained."), (2, ITEM)], "doc_id long, text string")
    benchmark = _benchmark(spark, [(1, "yes"), (2, ITEM), (3, None)])
    assert [row.doc_id for row in drop_contaminated(documents, benchmark).collect()] == [1]
    assert sorted(row.item_id for row in short_items(benchmark).collect()) == [1, 3]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    assert benchmark_matches(documents.where("false"), _benchmark(spark, [(1, ITEM)])).count() == 0
    assert benchmark_matches(documents, _benchmark(spark, [])).count() == 0
    assert drop_contaminated(documents, _benchmark(spark, [])).count() == 1
