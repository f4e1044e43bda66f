"""Near-duplicate documents by SimHash, linked with a pigeonring filter.

Every text gets a 64-bit SimHash of its word shingles; texts whose fingerprints
differ in few bits are linked, and linked texts form a group.

Comparing all fingerprints is out of the question, so candidates are found by
segments. The 64 bits are cut into ``max_bits + 1`` segments arranged in a
ring. If two fingerprints differ in at most ``max_bits`` bits, some segment
starts a chain along the ring whose first ``n`` segments differ in at most
``n - 1`` bits together, for every ``n``. So its first segment is equal and the
second differs in one bit at most, which leaves one half of it equal: both make
an equi-join key of about 20 bits. The longer chains are budgets that a
candidate must keep before the full distance is taken. For tables of many millions
of different fingerprints the ring has more segments, several of which must be
equal, so keys grow with the table and stay rare.

Where very many fingerprints share a key, comparing them pairwise would grow
with the square of their number. Those are linked through midpoints instead:
two fingerprints are within ``max_bits`` exactly if some 64-bit value lies
within half of that from each, so every fingerprint is sent to all values
around it and linked to the smallest one that it meets there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.llm.texts import free_name, per_text
from millrace.session import materialize

_SEED = 42
_CHUNK = 1 << 16
#: From this many fingerprints in one key on, midpoints cost less than pairs.
CROWDED = 1000


def _shingles(words: list[bytes], size: int) -> Iterator[bytes]:
    if len(words) < size:
        return iter([b" ".join(words)] if words else [])
    return map(b" ".join, zip(*(islice(words, start, None) for start in range(size))))


def simhash(text: str, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a whole text.

    Letters A-Z are lower-cased and words are what stands between ASCII white
    space. A text with fewer words than a shingle is one shingle; a text
    without words has fingerprint 0. Long texts are hashed in chunks.
    """
    shingles = _shingles(text.encode("utf-8", "replace").lower().split(), shingle_words)
    ones, total = np.zeros(64, dtype=np.int64), 0
    while len(hashes := np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, _CHUNK), repeat(_SEED)), dtype=">u8")):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True) if total else 0


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash column of a text column; null counts as empty."""

    def make() -> Callable[[str], tuple]:
        return lambda whole: (simhash(whole, shingle_words),)

    return per_text(make, "fingerprint long")(text).getField("fingerprint")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _segments(count: int) -> list[tuple[int, int]]:
    """(first bit, width) of ``count`` nearly equal segments of 64 bits."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _bits(low: int, width: int) -> int:
    return ((1 << width) - 1) << low


def _keys(max_bits: int, more: int = 0) -> list[tuple[int, list[tuple[int, int]]]]:
    """Every join key: the mask of bits that must be equal, and its chains' budgets.

    A budget is (mask of the chain's bits, most differing bits among them). With ``more``
    segments than ``max_bits + 1``, one more segment is sure to be equal for each, so every
    choice of so many segments makes a key: more of them, and longer ones.
    """
    segments = _segments(max_bits + 1 + more)
    if more:
        whole = [((1 << 64) - 1, max_bits)]
        return [(sum(_bits(*segment) for segment in equal), whole) for equal in combinations(segments, more + 1)]
    keys = []
    for first, (low, width) in enumerate(segments):
        ring = segments[first:] + segments[:first]
        budgets = [(sum(_bits(*segment) for segment in ring[:length]), length - 1) for length in range(2, len(ring) + 1)]
        halves = [0]
        if len(ring) > 1:
            next_low, next_width = ring[1]
            half = next_width // 2
            halves = [_bits(next_low, half), _bits(next_low + half, next_width - half)]
        keys += [(_bits(low, width) | half, budgets) for half in halves]
    return keys


def _more_segments(fingerprints: int, max_bits: int) -> int:
    """How many more segments than needed, so that few of so many fingerprints share a key by chance."""
    for more in (0, 2, 3, 4):
        shortest = min(mask.bit_count() for mask, _ in _keys(max_bits, more))
        if fingerprints >> shortest < CROWDED // 10:
            break
    return more


def _in_ring(difference: Column, max_bits: int, segments: int) -> Column:
    """Whether some chain of segments keeps within its proportional share of ``max_bits`` at every length."""
    cut = _segments(segments)
    starts = []
    for first in range(segments):
        ring = cut[first:] + cut[:first]
        chains = [(sum(_bits(*segment) for segment in ring[:length]), length * max_bits // segments) for length in range(1, segments)]
        starts.append(reduce(Column.__and__, (F.bit_count(difference.bitwiseAND(F.lit(_signed(mask)))) <= most for mask, most in chains)))
    return reduce(Column.__or__, starts)


def _links_by_key(keyed: DataFrame, max_bits: int, more: int) -> DataFrame:
    """Pairs within the distance that share a key, each from the first key that proves it."""
    difference = F.col("l.fp").bitwiseXOR(F.col("r.fp"))

    def differing(mask: int) -> Column:
        return F.bit_count(difference.bitwiseAND(F.lit(_signed(mask))))

    proofs = []
    for n, (equal, budgets) in enumerate(_keys(max_bits, more)):
        kept = [differing(equal) == 0, *(differing(chain) <= most for chain, most in budgets)]
        proofs.append(F.when(reduce(Column.__and__, kept), n))
    same_key = (F.col("l.n") == F.col("r.n")) & (F.col("l.value") == F.col("r.value")) & (F.col("l.fp") > F.col("r.fp"))
    if more:
        same_key = same_key & _in_ring(difference, max_bits, max_bits + 1 + more)
    return (
        keyed.alias("l")
        .join(keyed.alias("r"), same_key & (F.coalesce(*proofs) == F.col("l.n")))
        .select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b"))
    )


def _links_by_midpoint(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links among the distinct fingerprints of ``crowd`` through the values between them."""
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = F.array(
        *(
            F.struct(F.lit(_signed(sum(1 << bit for bit in bits))).alias("bits"), F.lit(count <= near).alias("near"))
            for count in range(far + 1)
            for bits in combinations(range(64), count)
        )
    )
    around = crowd.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip.bits")).alias("middle"), F.col("flip.near").alias("near")
    )
    # So few distinct values lie this close to one value that a set of them stays small.
    met = around.groupBy("middle").agg(
        F.min(F.when(F.col("near"), F.col("fp"))).alias("b"), F.collect_set("fp").alias("members")
    )
    return (
        met.where(F.col("b").isNotNull() & (F.size("members") > 1))
        .select(F.explode("members").alias("a"), "b")
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def fingerprint_links(fingerprints: DataFrame, max_bits: int, crowded: int = CROWDED, more: int | None = None) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` holds distinct values in column ``fp``. Two values within
    the distance are linked directly or through others within the distance. ``more``
    segments make longer keys; by default their number follows the number of fingerprints.
    """
    more = _more_segments(fingerprints.count(), max_bits) if more is None else more
    masks = [equal for equal, _ in _keys(max_bits, more)]
    keys = F.array(
        *(
            F.struct(F.lit(n).alias("n"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("value"))
            for n, mask in enumerate(masks)
        )
    )
    keyed = fingerprints.select("fp", F.explode(keys).alias("key")).select("fp", "key.n", "key.value")
    crowds = materialize(
        keyed.groupBy("n", "value").agg(F.count("*").alias("members")).where(F.col("members") > crowded)
    )
    if crowds.isEmpty():
        return _links_by_key(keyed, max_bits, more)
    crowd = keyed.join(crowds, ["n", "value"], "left_semi").select("fp").distinct()
    calm = keyed.join(crowds, ["n", "value"], "left_anti")
    return _links_by_key(calm, max_bits, more).union(_links_by_midpoint(crowd, max_bits))


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being its component's smallest node.

    Links are rewritten in rounds: every node hands its larger neighbours to
    its smallest one, then its smaller neighbours likewise, until only stars
    around the smallest nodes are left. Each round is written to the shared
    checkpoint folder, so lost executors never recompute earlier rounds.
    """

    def hand_over(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        return edges.join(least, "a")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    down = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(down.distinct())
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hand_over(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        small = hand_over(large)
        stars = small.select("a", F.col("root").alias("b")).union(
            small.where(F.col("b") != F.col("root")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        )
        edges = materialize(stars.distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _group_roots(rows: DataFrame, max_bits: int) -> DataFrame:
    """(fp, root) of the fingerprints in ``rows`` that have others within the distance."""
    distinct = materialize(rows.select("fp").distinct())
    return connected(fingerprint_links(distinct, max_bits)).select(F.col("node").alias("fp"), "root")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``documents``.

    ``fingerprint`` is 16 hex digits and ``component_id`` the smallest doc_id
    reachable over links of at most ``max_bits`` differing bits, the own one
    included; it is null only if the whole group has null ids. Null and empty
    texts are linked like any other. Repeated rows and ids are all returned.
    """
    rows = materialize(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    roots = materialize(_group_roots(rows, max_bits))
    firsts = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")).join(roots, "fp", "left")
    linked = firsts.where("root is not null").groupBy("root").agg(F.min("first_id").alias("linked_id"))
    ids = firsts.join(linked, "root", "left").select("fp", F.coalesce("linked_id", "first_id").alias("component_id"))
    return rows.join(ids, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``documents`` with one row left of every near-duplicate group, all columns kept.

    The row with the smallest doc_id stays (one with a null id only if no other
    is there); of rows repeated with the same id and text, any one stays.
    """
    row_key = F.xxhash64("doc_id", "text")
    rows = materialize(
        documents.select("doc_id", row_key.alias("row_key"), fingerprint(F.col("text"), shingle_words).alias("fp"))
    )
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    firsts = rows.groupBy("fp").agg(F.min(order).alias("first")).join(_group_roots(rows, max_bits), "fp", "left")
    kept = firsts.groupBy(F.col("root").isNull(), F.coalesce("root", "fp")).agg(F.min("first").alias("first"))
    key = free_name(documents, "_row_key")
    keys = materialize(kept.select(F.col("first.row_key").alias(key)))
    return documents.withColumn(key, row_key).join(keys, key).dropDuplicates([key]).select(*(f"`{name}`" for name in documents.columns))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
