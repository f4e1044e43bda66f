"""Ranked documents against SQL and a direct computation."""

from __future__ import annotations

import math
import random
import re

import pytest

from millrace.llm import lexical_search
from millrace.llm.lexical_search import best_documents, term_counts
from tests.compare import assert_same_rows
from tests.conftest import duck_views

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TEXTS = "doc_id long, text string"


def _direct(documents: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    held = [(doc_id, TERM.findall((text or "").translate(lower))) for doc_id, text in documents]
    texts, length = sum(bool(terms) for _, terms in held), sum(len(terms) for _, terms in held)
    ranked = []
    for item_id, text in items:
        scores = []
        for doc_id, terms in held:
            score = 0
            for term in TERM.findall((text or "").translate(lower)):
                if tf := terms.count(term):
                    df = sum(term in others for _, others in held)
                    m = 100 - 25 + 25 * len(terms) * texts // length
                    score += math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        ranked += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranked)


def test_given_tables_equal_the_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_rows(lexical_search.benchmark_documents(spark, folder), duck_views(folder), lexical_search.BENCHMARK_DOCUMENTS_SQL)


@pytest.mark.parametrize("entries", [500_000, 7])
def test_random_texts_equal_a_direct_search(spark, monkeypatch, entries):
    """Also where the items need several passes."""
    monkeypatch.setattr(lexical_search, "INDEX_ENTRIES", entries)
    chance = random.Random(entries)
    words = ["Ab", "ab", "é", "É", "x1", "the", "THE", "the", "zwölf", "_", "..."]
    texts = [" ".join(chance.choices(words, k=chance.randrange(12))) for _ in range(60)]
    documents = [(n, text) for n, text in enumerate(texts + texts[:20] + [None, "", " \t-"])]
    items = [(n, "-".join(chance.choices(words, k=4))) for n in range(6)] + [(7, None), (8, "!!"), (9, "nowhere")]
    found = best_documents(spark.createDataFrame(documents, TEXTS).repartition(5), spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert sorted(tuple(row)[:4] for row in found.collect()) == _direct(documents, items, 5)


def test_long_texts_are_counted_whole():
    text = ("Ab,é " * 700_000 + "end").encode()
    assert term_counts(text) == {b"ab": 700_000, "é".encode(): 700_000, b"end": 1}
    assert term_counts(None) == term_counts(b" \x00.") == {}


def test_odd_rows(spark):
    """Repeated rows take a rank each, rows without an id come last, extra columns are not read."""
    rows = [(None, "one two", "x", 1), (4, "one two", "x", 1), (4, "one two", None, 2), (2, "one two", "x", 3), (9, "three", "x", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string, score int")
    items = spark.createDataFrame([(1, "one"), (1, "one"), (1, "three"), (None, "two")], "item_id long, text string")
    found = best_documents(documents, items).collect()
    assert [row.doc_id for row in sorted(found, key=lambda row: row.rank) if row.item_id is None] == [2, 4, 4, None]
    assert sorted((row.rank, row.doc_id or 0) for row in found if row.item_id == 1) == [(1, 2), (1, 9), (2, 4), (3, 4), (4, 0)]
    assert len({row.item_key for row in found}) == 3
    assert best_documents(documents.where("false"), items).count() == 0
    assert best_documents(documents, items.where("false")).count() == 0
