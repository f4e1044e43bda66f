"""Toxicity and quality: separable texts, held-out documents and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from millrace.llm.quality import FEATURES, document_quality, fit_additive, text_features, with_quality
from millrace.llm.toxicity import document_toxicity, fit_toxicity, window_gain, with_toxicity

_CHANCE = random.Random(4)
ORDINARY = ["".join(_CHANCE.choice("aeiou" if n % 2 else "bdgklmnprst") for n in range(6)) for _ in range(300)]
#: Made-up words that stand for abuse.
ABUSE = ["zwoxqut", "vexhjaz", "quzzfex"]
ODD_ROWS = [(1, None), (2, ""), (3, " \n"), (4, "word " * 60_000), (4, "word " * 60_000), (None, "É 漢 \U0001f9ff")]


def _texts(toxic: bool, count: int) -> list[str]:
    return [
        " ".join(_CHANCE.choices(ORDINARY, k=60) + (_CHANCE.choices(ABUSE, k=3) if toxic else [])) for _ in range(count)
    ]


def _accuracy(scored, labels, label: str) -> float:
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    return sum(row[0] == row[1] for row in rows) / len(rows)


def test_only_the_toxic_dictionary_shortens_toxic_words():
    gain = window_gain(" ".join(ORDINARY[:50]), " " + " ".join(ABUSE) + " ")
    assert all(gain(word) >= 3 for word in ABUSE)
    assert all(gain(word) <= 0 for word in ORDINARY[:50])


def test_toxic_texts_are_told_apart():
    model = fit_toxicity(_texts(False, 150) + _texts(True, 50), np.repeat([0, 1], [150, 50]))
    score = model.scorer()
    assert all(score(text) < 0.5 for text in _texts(False, 50))
    assert all(score(text) >= 0.5 for text in _texts(True, 50))


def test_a_stem_that_clean_texts_hold_once_marks_texts_that_repeat_it():
    """The stem is made up; every fifth clean text holds it in one word, toxic ones in four."""

    def texts(words: int, count: int) -> list[str]:
        return [" ".join([text, *("zwoxqut" + end[:4] for end in _CHANCE.sample(ORDINARY, words))]) for text in _texts(False, count)]

    clean, toxic = texts(0, 240) + texts(1, 60), texts(4, 40)
    score = fit_toxicity(clean + toxic, np.repeat([0, 1], [300, 40])).scorer()
    assert sum(score(text) >= 0.5 for text in texts(4, 50)) >= 48
    assert sum(score(text) >= 0.5 for text in texts(1, 50)) <= 2


def test_toxicity_of_odd_rows(spark):
    documents = spark.createDataFrame(ODD_ROWS, "doc_id long, text string").selectExpr("*", "'x' AS score")
    for texts, labels in ((_texts(False, 20) + _texts(True, 20), np.repeat([0, 1], 20)), (["a b"], np.array([1])), ([], np.array([], int))):
        scored = with_toxicity(documents, fit_toxicity(texts, labels)).collect()
        assert len(scored) == len(ODD_ROWS)
        assert all(0 <= row.toxicity <= 1 and row.score == "x" for row in scored)


def test_held_out_documents_are_classified(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    assert _accuracy(document_toxicity(spark, medium_dir), labels, "toxic") >= 0.92
    assert _accuracy(document_quality(spark, medium_dir), labels, "quality") >= 0.95


def test_held_out_toxic_documents_are_found_in_every_language(spark, data_root):
    large_dir = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{large_dir}/labels.parquet").where("toxic = 1")
    languages = spark.read.parquet(f"{large_dir}/documents.parquet").select("doc_id", "lang")
    scored = document_toxicity(spark, large_dir).where("held_out").join(labels, "doc_id").join(languages, "doc_id")
    recall = {row.lang: row.recall for row in scored.groupBy("lang").agg(F.avg("predicted").alias("recall")).collect()}
    assert len(recall) == 4 and min(recall.values()) >= 0.8


def test_pairs_of_features_are_learnt():
    """The label depends on two features together, on neither alone."""
    values = np.random.default_rng(3).uniform(-1, 1, (3000, 4))
    labels = (values[:, 0] * values[:, 2] > 0).astype(int)
    model = fit_additive(values[:2000], labels[:2000])
    assert (0, 2) in model.pairs
    assert ((model.score(values[2000:]) >= 0.5) == labels[2000:]).mean() >= 0.9


def test_quality_of_odd_rows(spark):
    documents = spark.createDataFrame(ODD_ROWS, "doc_id long, text string")
    features = np.array([text_features(text) for text in _texts(False, 30)]).reshape(30, len(FEATURES))
    for labels in (np.arange(30) % 2, np.ones(30, int)):
        scored = with_quality(documents, fit_additive(features, labels)).collect()
        assert len(scored) == len(ODD_ROWS) and all(0 <= row.quality <= 1 for row in scored)
    nothing_learnt = fit_additive(np.empty((0, len(FEATURES))), np.empty(0, int))
    assert {row.quality for row in with_quality(documents, nothing_learnt).collect()} == {0.5}
