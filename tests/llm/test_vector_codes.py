"""Codes and codebooks against a direct computation with whole distances."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from millrace.llm.vector_codes import compress, embedding_codes

VECTORS = "vec_id long, embedding array<float>, label int"


def _direct(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[list[str], list[int], list[list[np.ndarray]]]:
    """Codes, errors and the codebook of each part; ``vectors`` in the order of their ids."""
    cut = np.split(vectors.astype(object), parts, axis=1)
    books = [list(part[:entries]) for part in cut]

    def nearest(number: int) -> list[tuple[int, int]]:
        return [min((int(((row - entry) ** 2).sum()), place) for place, entry in enumerate(books[number])) for row in cut[number]]

    for _ in range(rounds):
        for number in range(parts):
            held = [place for _, place in nearest(number)]
            for place in set(held):
                rows = [row for row, at in zip(cut[number], held) if at == place]
                books[number][place] = sum(rows) // len(rows)
    found = [nearest(number) for number in range(parts)]
    codes = ["".join(f"{part[row][1]:02x}" for part in found) for row in range(len(vectors))]
    return codes, [sum(part[row][0] for part in found) for row in range(len(vectors))], books


def test_codes_equal_a_direct_computation(spark):
    chance = np.random.default_rng(11)
    vectors = chance.normal(0, 0.3, (700, 12)).astype(np.float32)
    vectors[40:300] = vectors[3]
    vectors[5] = vectors[2]
    codes, errors, books = _direct(np.floor(vectors.astype(float) * 64).astype(int), 4, 6, 5)
    rows = [(n, row.tolist(), n % 3) for n, row in enumerate(vectors)]
    coded, codebook = compress(spark.createDataFrame(rows, VECTORS).repartition(3), scale=64, parts=4, entries=6, rounds=5)
    assert sorted((row.vec_id, row.code, row.error) for row in coded.collect()) == list(zip(range(700), codes, errors))
    assert np.array_equal(codebook, np.hstack([np.array(book, dtype=int) for book in books]))


def test_given_embeddings(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        table = sorted(spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding IS NOT NULL").collect(), key=lambda row: row.vec_id)
        whole = np.floor(np.array([row.embedding for row in table], dtype=float) * 4096).astype(int)
        codes, errors, books = _direct(whole, 8, 16, 6)
        digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
        by_label: dict = {}
        for row, error in zip(table, errors):
            by_label[row.label] = by_label.get(row.label, 0) + error
        found = sorted(tuple(row) for row in embedding_codes(spark, folder).collect())
        assert found == [(row.vec_id, code, error, by_label[row.label], digest) for row, code, error in zip(table, codes, errors)]


def test_odd_rows(spark):
    rows = [
        (1, [0.5, 1.0], "a", 1), (2, None, "b", 2), (3, [1.0, None], None, 3), (4, [math.nan, 1.0], None, 3), (5, [math.inf, 0.0], None, 3),
        (None, [0.5, 1.0], "c", None), (1, [0.5, 1.0], "a", 1), (6, [1.0], "d", 4), (7, [], "e", 5), (8, [1e30, -1e30], "f", 6),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, `a.b` int")
    coded, codebook = compress(vectors, parts=2, entries=3)
    found = {(row.vec_id, row["a.b"]): (row.code, row.error) for row in coded.collect()}
    assert coded.columns == ["vec_id", "a.b", "code", "error"] and coded.count() == 6
    assert found.pop((6, 4)) == found.pop((7, 5)) == (None, None)
    assert found[1, 1] == found[None, None] == ("0000", 0) and found[8, 6] == ("0202", 0)
    assert len(codebook) == 3

    nothing, codebook = compress(vectors.where("vec_id = 2"))
    assert nothing.count() == 0 and codebook.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress(vectors, parts=3)
