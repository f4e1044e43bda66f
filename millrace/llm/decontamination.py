"""Find benchmark items inside documents by SimHash of item-sized windows.

Windows as long as an item get a SimHash of their word shingles. The 64 bits
are cut into blocks; two fingerprints within the radius differ in few bits in
some block, and an index of the items holds each block with all such changes.
An equi-join with it therefore finds every item within the radius. Candidates
are then compared exactly, by weighted shingles. Only built-in functions are
used.

Sliding a window to the right past a shingle that no item has never lowers its
likeness to an item, so only windows that begin at a benchmark shingle, or end
with the document, need a fingerprint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.llm.texts import free_name, small_or_shuffled
from millrace.session import materialize

_BLOCKS = 8
_BLOCK_BITS = 8
_CHANGES = 2
#: Two fingerprints that differ in more than two bits in each of eight blocks differ in 24 or more.
RADIUS = _BLOCKS * (_CHANGES + 1) - 1


def _word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _shingles(hashes: str, words: int) -> Column:
    """Hashes of all runs of ``words`` words; an empty array if there are fewer."""
    starts = F.when(F.size(hashes) >= words, F.sequence(F.lit(1), F.size(hashes) - words + 1)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda at: F.xxhash64(*(F.get(F.col(hashes), at - 1 + step) for step in range(words))))


def _simhash(shingles: str) -> Column:
    """64-bit SimHash: a bit is 1 if it is set in over half of the shingles' hashes."""

    def with_bit(found: Column, bit: Column) -> Column:
        ones = F.filter(shingles, lambda value: F.getbit(value, bit) == 1)
        return found.bitwiseOR(F.when(2 * F.size(ones) > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def _numbered(ordered: str) -> Column:
    """Sorted shingles with their occurrence number, so that sets of them compare as weights."""
    return F.transform(ordered, lambda value, at: F.xxhash64(value, at + 1 - F.array_position(F.col(ordered), value)))


def _block(value: Column, block: int) -> Column:
    return F.shiftrightunsigned(value, block * _BLOCK_BITS).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))


def _item_index(items: DataFrame) -> DataFrame:
    """One row per item, block and change of at most two bits in that block."""
    changes = [mask for mask in range(1 << _BLOCK_BITS) if mask.bit_count() <= _CHANGES]
    blocks = F.array(
        *(F.struct(F.lit(block).alias("block"), _block(F.col("item_print"), block).alias("bits")) for block in range(_BLOCKS))
    )
    return (
        items.select("item_key", "size", "item_print", F.explode(blocks).alias("b"))
        .withColumn("change", F.explode(F.array(*map(F.lit, changes))))
        .select("item_key", "size", "item_print", "b.block", F.col("b.bits").bitwiseXOR(F.col("change")).alias("bits"))
    )


def _matches(documents: DataFrame, items: DataFrame, words: int, similarity: float) -> DataFrame:
    """Matches with items cut into shingles of ``words`` words."""
    items = materialize(
        items.select("item_id", F.array_sort(_shingles("hashes", words)).alias("ordered")).select(
            "item_id",
            F.xxhash64("item_id", "ordered").alias("item_key"),
            F.size("ordered").alias("size"),
            "ordered",
            _simhash("ordered").alias("item_print"),
        )
    )
    marks = small_or_shuffled(items.select("size", F.explode("ordered").alias("shingle")).distinct())
    index = small_or_shuffled(_item_index(items))
    weights = small_or_shuffled(items.select("item_key", "item_id", _numbered("ordered").alias("item_weights")), 2 + F.size("item_weights"))

    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    cut = documents.select(row_key, "doc_id", _word_hashes(F.col("text")).alias("hashes")).select(
        "row_key", "doc_id", _shingles("hashes", words).alias("shingles")
    )
    # Windows are found without carrying the texts along; only texts with a window are read again.
    # The outer forms of explode keep the optimizer from copying the array's expression into a
    # filter on its size, where it would be computed again for every element.
    last_start = F.greatest(F.lit(1), F.col("length") - F.col("size") + 1)
    windows = small_or_shuffled(
        cut.select("row_key", F.size("shingles").alias("length"), F.posexplode_outer("shingles").alias("at", "shingle"))
        .join(marks, "shingle")
        .groupBy("row_key")
        .agg(F.collect_set(F.struct(F.least(F.col("at") + 1, last_start).alias("start"), "size")).alias("windows")),
        1 + 2 * F.size("windows"),
    )
    prints = (
        documents.withColumn("row_key", row_key)
        .join(windows, "row_key")
        .select("row_key", "doc_id", "windows", _word_hashes(F.col("text")).alias("hashes"))
        .select("row_key", "doc_id", "windows", _shingles("hashes", words).alias("shingles"))
        .select(
            "row_key",
            "doc_id",
            F.explode_outer(
                F.transform(
                    "windows",
                    lambda window: F.struct(
                        window["start"].alias("start"),
                        window["size"].alias("size"),
                        F.array_sort(F.slice("shingles", window["start"], window["size"])).alias("ordered"),
                    ),
                )
            ).alias("window"),
        )
        .select("row_key", "doc_id", "window.*")
        .withColumn("print", _simhash("ordered"))
    )
    blocks = F.array(
        *(F.struct(F.lit(block).alias("block"), _block(F.col("print"), block).alias("bits")) for block in range(_BLOCKS))
    )
    difference = F.col("print").bitwiseXOR(F.col("item_print"))
    first_near_block = F.coalesce(
        *(F.when(F.bit_count(_block(difference, block)) <= _CHANGES, block) for block in range(_BLOCKS))
    )
    blocked = prints.withColumn("b", F.explode(blocks)).withColumns({"block": F.col("b.block"), "bits": F.col("b.bits")})
    candidates = (
        blocked.join(index, ["size", "block", "bits"])
        # A pair that meets in several blocks is taken from the first of them only.
        .where((F.bit_count(difference) <= RADIUS) & (first_near_block == F.col("block")))
        .select("row_key", "doc_id", "start", "item_key", "ordered", F.bit_count(difference).alias("distance"))
        .join(weights, "item_key")
        .withColumn("weights", _numbered("ordered"))
    )
    shared = F.size(F.array_intersect("weights", "item_weights"))
    likeness = shared / (F.size("weights") + F.size("item_weights") - shared)
    return (
        candidates.select("row_key", "doc_id", "item_id", F.col("start").alias("start_word"), likeness.alias("similarity"), "distance")
        .where(F.col("similarity") >= similarity)
    )


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Windows of ``documents`` that repeat an item of ``benchmark``.

    Returns (row_key, doc_id, item_id, start_word, similarity, distance): the
    best window of every document row and item. ``row_key`` is a hash of doc_id
    and text, ``start_word`` counts from 1, ``similarity`` is the weighted
    Jaccard likeness of the shingles and ``distance`` the differing SimHash bits.

    Case and punctuation do not matter. An item with fewer words than a shingle
    must occur whole. Items and texts without any word match nothing. A text
    shorter than the item is compared as a whole.
    """
    documents = documents.select("doc_id", "text")
    named = benchmark.select("item_id", _word_hashes(F.col("text")).alias("hashes")).where(F.size("hashes") > 0)
    named = materialize(named.withColumn("words", F.least(F.size("hashes"), F.lit(shingle_words))).distinct())
    lengths = sorted(row.words for row in named.select("words").distinct().collect())
    found = [_matches(documents, named.where(F.col("words") == words), words, similarity) for words in lengths]
    if not found:
        found = [_matches(documents, named, shingle_words, similarity)]
    best = F.max_by(F.struct("start_word", "similarity", "distance"), F.struct("similarity", -F.col("start_word")))
    return (
        reduce(DataFrame.union, found)
        .groupBy("row_key", "doc_id", "item_id")
        .agg(best.alias("best"))
        .select("row_key", "doc_id", "item_id", "best.*")
    )


def short_items(benchmark: DataFrame, least_words: int = 5) -> DataFrame:
    """Rows of ``benchmark`` with fewer than ``least_words`` words, which clean texts may well hold by chance."""
    return benchmark.where(F.coalesce(F.size(_word_hashes(F.col("text"))), F.lit(0)) < least_words)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``documents`` without the rows that repeat a benchmark item; all columns kept.

    Items shorter than a shingle are set aside, or an answer such as "yes" would drop
    every text with that word; :func:`short_items` lists them.
    """
    benchmark = benchmark.where(F.size(_word_hashes(F.col("text"))) >= shingle_words)
    key = free_name(documents, "_row_key")
    leaks = benchmark_matches(documents, benchmark, shingle_words, similarity).select(F.col("row_key").alias(key))
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "text"))
    return keyed.join(small_or_shuffled(leaks.distinct()), key, "left_anti").select(*(f"`{name}`" for name in documents.columns))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat benchmark items, one row per document and item."""
    return benchmark_matches(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    ).drop("row_key")
