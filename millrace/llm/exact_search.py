"""Exact nearest neighbours by inner product, with a pivot table to skip candidates.

The distances of every vector to a number of pivots are computed once. For a
query, each pivot gives a lower bound of its distance to a candidate (triangle
inequality), the largest one bounds the inner product from above. Candidates
are evaluated in order of that bound until it falls below the k-th best score.

Vectors travel in packs of a few thousand. Packs of vectors are dealt to slots
and every pack of queries is copied to all slots, so each query meets each
vector once, in tasks of bounded size. The number of slots follows the number of
vectors, or the cores for a small table. Every query brings along the k-th best
score that it reaches in a sample, so no pack is searched from nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from millrace.session import materialize

_PACK = 4096
_SLOT = 65_536
_QUERY_PACK = 512
_STEP = 128


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """``count`` vectors of ``sample`` far from each other, each the farthest from those before."""
    if not len(sample):
        return sample
    chosen = [0]
    nearest = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(count, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _pivot_table(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)[None, :] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_of_pack(
    query: np.ndarray,
    query_distances: np.ndarray,
    vectors: np.ndarray,
    distances: np.ndarray,
    ids: np.ndarray,
    k: int,
    own: np.ndarray,
    least_score: float = -np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the k best vectors of a pack; those marked as the query's ``own`` and scores under ``least_score`` are left out."""
    lower = np.abs(distances - query_distances).max(axis=1) if distances.shape[1] else np.zeros(len(ids))
    squares = (vectors**2).sum(axis=1) + (query**2).sum()
    # The margin covers the rounding of distances, so no bound is ever too low.
    upper = (squares - lower**2) / 2 + 1e-9 * squares + 0.5
    upper[own] = -np.inf
    order = np.argsort(-upper)
    found_ids, found = np.empty(0, dtype=np.int64), np.empty(0)
    bar = least_score
    for start in range(0, len(order), _STEP):
        step = order[start : start + _STEP]
        step = step[(upper[step] >= bar) & (upper[step] > -np.inf)]
        if not len(step):
            break
        found_ids = np.concatenate([found_ids, ids[step]])
        found = np.concatenate([found, vectors[step] @ query])
        keep = np.lexsort((found_ids, -found))[:k]
        found_ids, found = found_ids[keep], found[keep]
        if len(found) == k:
            bar = max(bar, found[-1])
    kept = found >= least_score
    return found_ids[kept], found[kept]


def _kth_scores(vectors: np.ndarray, keys: np.ndarray, sample: tuple[np.ndarray, np.ndarray] | None, k: int) -> np.ndarray:
    """The k-th best score of every vector in a sample of (keys, vectors), its own row left out; else minus infinity."""
    if sample is None or len(sample[0]) < k:
        return np.full(len(vectors), -np.inf)
    scores = vectors @ sample[1].T
    scores[keys[:, None] == sample[0][None, :]] = -np.inf
    return np.partition(scores, -k, axis=1)[:, -k]


def _packs(vectors: DataFrame, pivots: dict[int, np.ndarray], size: int, samples: dict[int, tuple] | None = None, k: int = 1) -> DataFrame:
    """Rows of up to ``size`` vectors of one dimension with their pivot distances, as bytes; with first scores if ``samples`` are given."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby(batch["components"].map(len)):
                for start in range(0, len(rows), size):
                    part = rows.iloc[start : start + size]
                    matrix = np.stack(part["components"].to_list()).astype(np.float64).reshape(len(part), dim)
                    keys, ids = (part[name].to_numpy(np.int64) for name in ("row_key", "vec_id"))
                    table = _pivot_table(matrix, pivots.get(dim, np.empty((0, dim))))
                    bars = _kth_scores(matrix, keys, samples.get(dim), k) if samples is not None else np.empty(0)
                    yield pd.DataFrame(
                        {"dim": [dim], "pack": [int(keys.min())], "keys": [keys.tobytes()], "ids": [ids.tobytes()],
                         "vectors": [matrix.tobytes()], "distances": [table.tobytes()], "bars": [bars.tobytes()]}
                    )

    schema = "dim int, pack long, keys binary, ids binary, vectors binary, distances binary, bars binary"
    return vectors.select("row_key", "vec_id", "components").mapInPandas(pack, schema)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 32, pivot_sample: int = 2000) -> DataFrame:
    """(query_id, rank, vec_id, score): for every query its k highest inner products, exactly.

    Both tables hold (row_key, vec_id, components), the components being whole numbers
    whose inner products stay under 2**53. ``row_key`` tells rows apart: a query never finds
    the row with its own key, but every other one, also under its own vec_id. Queries that
    share a vec_id are ranked apart. Ties go to the smaller vec_id; only vectors of the
    query's length are candidates. Pivots and first scores come from ``pivot_sample``
    vectors chosen by a hash.
    """
    spark = vectors.sparkSession
    by_length: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("row_key"), "row_key").limit(pivot_sample).collect():
        by_length.setdefault(len(row.components), []).append((row.row_key, row.components))
    samples = {
        dim: (np.array([key for key, _ in rows], dtype=np.int64), np.array([held for _, held in rows], dtype=np.float64).reshape(len(rows), dim))
        for dim, rows in by_length.items()
    }
    chosen = {dim: choose_pivots(sample, pivots) for dim, (_, sample) in samples.items()}

    count = vectors.count()
    slots = max(-(-count // _SLOT), min(-(-count // _PACK), 2 * spark.sparkContext.defaultParallelism), 1)
    left = _packs(vectors, chosen, min(_PACK, -(-count // slots) or 1)).drop("bars").withColumn("slot", F.pmod(F.xxhash64("dim", "pack"), F.lit(slots)).cast("int"))
    right = _packs(queries, chosen, _QUERY_PACK, samples, k).select(
        "dim",
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"),
        F.col("keys").alias("query_keys"),
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("query_vectors"),
        F.col("distances").alias("query_distances"),
        "bars",
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                keys, ids, query_keys, query_ids = (np.frombuffer(part, np.int64) for part in (row.keys, row.ids, row.query_keys, row.query_ids))
                matrix = np.frombuffer(row.vectors).reshape(len(ids), row.dim)
                asked = np.frombuffer(row.query_vectors).reshape(len(query_ids), row.dim)
                table = np.frombuffer(row.distances).reshape(len(ids), -1)
                asked_table = np.frombuffer(row.query_distances).reshape(len(query_ids), -1)
                found = []
                for key, query_id, query, distances, bar in zip(query_keys, query_ids, asked, asked_table, np.frombuffer(row.bars)):
                    best_ids, scores = best_of_pack(query, distances, matrix, table, ids, k, keys == key, bar)
                    found.append(pd.DataFrame({"query_key": key, "query_id": query_id, "vec_id": best_ids, "score": scores.astype(np.int64)}))
                yield pd.concat(found)

    found = left.join(right, ["dim", "slot"]).mapInPandas(search, "query_key long, query_id long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_components(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """(row_key, vec_id, components): every component times ``scale``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out,
    as are rows without an id. Rows that repeat an id all stay, each with a
    ``row_key`` of its own. The result is stored, so that keys do not change.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
    return materialize(
        embeddings.where(usable).select(F.monotonically_increasing_id().alias("row_key"), "vec_id", scaled.alias("components"))
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches, over all embeddings, of every hundredth vector."""
    vectors = whole_components(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
