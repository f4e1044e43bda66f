"""Raking against its targets, and samples that meet them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.llm.mixing import mix, rake, word_tokens


def test_raked_tokens_meet_all_targets(spark):
    rows = [(s, l, t, 1 + 37 * n % 101) for n, (s, l, t) in enumerate((s, l, t) for s in "abc" for l in ("x", None) for t in "pq")]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    wanted = {"source": {"a": 0.5, "b": 0.3, "c": 0.2}, "lang": {"x": 0.6, None: 0.4}, "topic": {"p": 0.5, "q": 0.5}}
    targets = {name: spark.createDataFrame(list(shares.items()), f"{name} string, target double") for name, shares in wanted.items()}
    fitted = rake(cells, targets).collect()
    total = sum(row.fitted for row in fitted)
    for name, shares in wanted.items():
        for value, share in shares.items():
            assert sum(row.fitted for row in fitted if row[name] == value) / total == pytest.approx(share, abs=1e-3)


def test_the_sample_keeps_to_the_fitted_shares(spark):
    documents = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("some words "), F.col("id").cast("string")).alias("text"),
        F.when(F.col("id") % 10 < 7, "web").when(F.col("id") % 10 < 9, "books").otherwise("code").alias("source"),
        F.when(F.col("id") % 7 < 5, "en").otherwise("de").alias("lang"),
    )
    mixed = mix(documents)
    sums = {row.source: row for row in mixed.groupBy("source").agg(
        F.sum("tokens").alias("all"), F.sum(F.col("tokens") * F.col("probability")).alias("expected"),
        F.sum(F.when(F.col("sampled"), F.col("tokens"))).alias("drawn")).collect()}
    for row in sums.values():
        assert row.drawn == pytest.approx(row.expected, rel=0.08)
    assert sums["code"].drawn / sums["code"].all > sums["web"].drawn / sums["web"].all


def test_a_tiny_cell_does_not_shrink_the_sample(spark):
    """Two documents of a rare source and language are repeated; the rest keep their share of the stated total."""
    rare = F.col("id") < 2
    documents = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("some words "), F.col("id").cast("string")).alias("text"),
        F.when(rare, "rare").when(F.col("id") % 10 < 9, "web").otherwise("books").alias("source"),
        F.when(rare, "es").when(F.col("id") % 7 < 6, "en").otherwise("de").alias("lang"),
    )
    for wanted in (None, 20_000, 150_000):
        mixed = mix(documents, most_boost=8.0, total_tokens=wanted)
        drawn = mixed.agg(F.sum(F.col("tokens") * F.col("copies"))).first()[0]
        assert drawn == pytest.approx(wanted or 60_000, rel=0.03)
        assert mixed.where("sampled != (copies > 0) OR probability > 1").count() == 0
    assert mixed.where("source = 'rare' AND copies < 2").count() == 0


def test_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", "en", "web"), (3, "a  b\n c ", "en", None), (3, "a  b\n c ", "en", None), (None, "w " * 60_000, None, "web")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mix(documents).collect()
    assert sorted(row.tokens for row in mixed) == [0, 0, 3, 3, 60_000]
    assert not any(row.sampled for row in mixed if not row.tokens)
    assert len({row.sampled for row in mixed if row.doc_id == 3}) == 1
    assert mix(documents.where("false")).count() == 0
    assert spark.range(1).select(word_tokens(F.lit(" a\tb "))).first()[0] == 2
