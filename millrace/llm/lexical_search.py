"""The best documents for every item of a small table, by words they share.

The search is turned round: the items' terms form an inverted index that every
task holds, and documents stream past it. A document's term counts are looked up
in the index, which gives its score for every item that shares a term, and each
task keeps the best documents of each item in a heap. The heaps are then merged.

A term is a run of ASCII letters, digits and characters beyond ASCII; only A-Z
are lower-cased. Scores are whole numbers, so they do not depend on the order in
which anything is added.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from millrace.session import materialize

#: Items whose terms number more than this in total are searched in several passes.
INDEX_ENTRIES = 500_000
_CHUNK = 1 << 20
_MERGES = 64
_NO_ID = 1 << 63
_TERM_BYTES = bytes(code if code > 127 or chr(code).isalnum() else 32 for code in range(256)).lower()

BENCHMARK_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), counts AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY ALL),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), wanted AS (SELECT item_id, term, count(*) AS times FROM asked GROUP BY ALL),
scores AS (
    SELECT item_id, doc_id,
           sum(times * w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // total))))::BIGINT AS score
    FROM wanted JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a whole UTF-8 text; null has none. Long texts are cut in pieces between terms."""
    spaced, counts, start = (text or b"").translate(_TERM_BYTES), Counter(), 0
    while start < len(spaced):
        end = spaced.find(b" ", start + _CHUNK)
        end = len(spaced) if end < 0 else end
        counts.update(spaced[start:end].split())
        start = end
    return counts


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    return (text.as_py() for text in batch.column("text").cast(pa.large_binary()))


def _item_terms(items: DataFrame) -> DataFrame:
    """(item_key, item_id, term, times) of every item; items that repeat id and text are one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(_texts(batch)):
                if counts := term_counts(text):
                    same = [batch.slice(row, 1).column(name).take(pa.array([0] * len(counts))) for name in ("item_key", "item_id")]
                    yield pa.RecordBatch.from_arrays(
                        [*same, pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                        ["item_key", "item_id", "term", "times"],
                    )

    keyed = items.select(F.xxhash64("item_id", "text").alias("item_key"), "item_id", "text").distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    return keyed.mapInArrow(count, f"item_key long, item_id {id_type}, term binary, times long")


def _corpus_counts(documents: DataFrame, terms: set[bytes]) -> DataFrame:
    """(term, documents, length): documents that hold each of ``terms``; the null term counts documents and all terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, length = Counter(), 0, 0
        for batch in batches:
            for text in _texts(batch):
                counts = term_counts(text)
                held.update(term for term in counts if term in terms)
                texts += bool(counts)
                length += counts.total()
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *held], pa.binary()), pa.array([texts, *held.values()]), pa.array([length] + [0] * len(held))],
            ["term", "documents", "length"],
        )

    found = documents.select("text").mapInArrow(count, "term binary, documents long, length long")
    return found.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("length").alias("length"))


def _best_of_tasks(documents: DataFrame, index: dict[bytes, tuple], items: int, texts: int, length: int, k: int) -> DataFrame:
    """(item, doc_id, score): the ``k`` best documents of every item in each task.

    ``index`` maps a term to the numbers of the items that hold it and its weight in each.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = [[] for _ in range(items)]
        bars = np.ones(items, dtype=np.int64)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), _texts(batch)):
                counts = term_counts(text)
                size = 75 + 25 * counts.total() * texts // length if counts else 0
                scores = np.zeros(items, dtype=np.int64)
                for term, times in counts.items():
                    if term in index:
                        holders, weights = index[term]
                        scores[holders] += weights * (1_000_000_000 * times // (1000 * times + 12 * size))
                for item in np.flatnonzero(scores >= bars).tolist():
                    heap, entry = heaps[item], (int(scores[item]), -(_NO_ID if doc_id is None else doc_id))
                    if len(heap) < k:
                        heappush(heap, entry)
                    elif entry > heap[0]:
                        heapreplace(heap, entry)
                    if len(heap) == k:
                        bars[item] = heap[0][0]
        best = [(item, None if -place == _NO_ID else -place, score) for item, heap in enumerate(heaps) for score, place in heap]
        columns = zip(*best) if best else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, (pa.int32(), pa.int64(), pa.int64()))], ["item", "doc_id", "score"]
        )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, "item int, doc_id long, score long")


def _search(documents: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """Search for the items of ``entries``, which fit into the memory of every task."""
    postings = entries.collect()
    items = sorted({row.item_key: row.item_id for row in postings}.items())
    places = {key: place for place, (key, _) in enumerate(items)}
    corpus = {row.term and bytes(row.term): row for row in _corpus_counts(documents, {bytes(row.term) for row in postings}).collect()}
    texts, length = (corpus[None].documents, corpus[None].length) if corpus else (0, 0)

    holders: dict[bytes, list[tuple[int, int]]] = {}
    for row in postings:
        term = bytes(row.term)
        if term in corpus:
            weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * corpus[term].documents + 1)))
            holders.setdefault(term, []).append((places[row.item_key], weight * row.times))
    index = {term: tuple(np.array(held, dtype=np.int64).T) for term, held in holders.items()}

    names = documents.sparkSession.createDataFrame(
        [(place, key, item_id) for place, (key, item_id) in enumerate(items)],
        f"item int, item_key long, item_id {entries.schema['item_id'].dataType.simpleString()}",
    )
    best = _best_of_tasks(documents, index, len(items), texts, length, k)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.xxhash64("doc_id", "score"), F.lit(_MERGES))
    for group in ([F.col("item"), part], [F.col("item")]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score", "item_key")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score, item_key): the ``k`` highest-scoring documents of every item.

    ``documents`` holds (doc_id, text) and ``items`` (item_id, text); other columns
    are not read. A term's weight falls with the number of documents that hold it,
    and a document's score for an item adds up the weights of the terms they share,
    times a factor that rises with the term's count in the document and falls with
    the document's length.

    Only scores above 0 count. Equal scores go to the smaller doc_id, documents
    without an id last; repeated documents each take a rank. Items without a term
    find nothing. Items that share an id but not the text are ranked apart, under
    their own ``item_key``; an item repeated as a whole is one item.
    """
    entries = materialize(_item_terms(items))
    passes = -(-entries.count() // INDEX_ENTRIES) or 1
    found = None
    for number in range(passes):
        part = _search(documents, entries.where(F.pmod(F.xxhash64("item_key"), F.lit(passes)) == number), k)
        found = part if found is None else found.union(part)
    return found


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    return best_documents(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    ).drop("item_key")
