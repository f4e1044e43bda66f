"""Nearest neighbours against a full comparison."""

from __future__ import annotations

import math

import numpy as np

from millrace.llm.exact_search import best_of_pack, choose_pivots, top_k, whole_components
from millrace.llm.exact_search import _pivot_table


def test_top_k_equals_a_full_comparison(spark):
    chance = np.random.default_rng(5)
    matrix = chance.integers(-40, 40, (300, 8))
    matrix[50:90] = matrix[0]
    rows = [(n + 1000, n, row.tolist()) for n, row in enumerate(matrix)]
    vectors = spark.createDataFrame(rows, "row_key long, vec_id long, components array<long>")
    found: dict[int, list] = {}
    for row in top_k(vectors, vectors.where("vec_id % 20 = 0"), k=7, pivots=6).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert len(found) == 15
    for query, best in found.items():
        scores = matrix @ matrix[query]
        order = sorted((n for n in range(300) if n != query), key=lambda n: (-scores[n], n))[:7]
        assert best == [(n, scores[n]) for n in order]


def test_pivot_bounds_stop_the_search_early():
    chance = np.random.default_rng(1)
    centres = chance.normal(0, 200, (20, 6)).round()
    vectors = (np.repeat(centres, 100, axis=0) + chance.normal(0, 2, (2000, 6)).round())

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                Counted.read += len(at)
            return np.asarray(super().__getitem__(at))

    pivots = choose_pivots(vectors, 12)
    table = _pivot_table(vectors, pivots)
    strongest = int((vectors**2).sum(axis=1).argmax())
    ids, scores = best_of_pack(vectors[strongest], table[strongest], vectors.view(Counted), table, np.arange(2000), 5, np.arange(2000) == strongest)
    everything = vectors @ vectors[strongest]
    everything[strongest] = -np.inf
    assert scores.tolist() == sorted(everything, reverse=True)[:5]
    assert Counted.read < 1000


def test_vectors_without_whole_values_take_no_part(spark):
    rows = [
        (0, [0.5, -0.0001]), (1, [1.0, 1.0]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]),
        (None, [1.0, 1.0]), (1, [1.0, 1.0]), (6, []),
    ]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = whole_components(embeddings)
    assert sorted((row.vec_id, row.components) for row in whole.collect()) == [(0, [512, -1]), (1, [1024, 1024]), (1, [1024, 1024]), (6, [])]
    found = top_k(whole, whole.where("vec_id = 0")).collect()
    assert [tuple(row) for row in found] == [(0, rank, 1, 512 * 1024 - 1024) for rank in (1, 2)]
    assert top_k(whole.where("false"), whole.where("false")).count() == 0


def test_every_vector_of_a_repeated_id_counts(spark):
    rows = [(0, [1.0, 1.0]), (7, [2.0, 2.0]), (7, [5.0, 5.0]), (9, [3.0, 3.0])]
    whole = whole_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), scale=1)
    assert [tuple(row)[1:] for row in top_k(whole, whole.where("vec_id = 0"), k=2).orderBy("rank").collect()] == [(1, 7, 10), (2, 9, 6)]
    twice = top_k(whole, whole.where("vec_id = 7"), k=1).orderBy("score").collect()
    assert [tuple(row) for row in twice] == [(7, 1, 7, 20), (7, 1, 9, 30)]
