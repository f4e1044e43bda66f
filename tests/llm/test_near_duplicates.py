"""SimHash groups against a direct comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import xxhash

from millrace.llm.near_duplicates import (
    _keys,
    _more_segments,
    connected,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
    simhash,
)


def _plain_simhash(text: str, size: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text))
    shingles = [" ".join(words[n : n + size]) for n in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(values: list[int], max_bits: int) -> dict[int, int]:
    """Smallest reachable value of every value, by comparing all with all."""
    found = {}
    for value in sorted(values):
        if value in found:
            continue
        found[value], open_ends = value, [value]
        while open_ends:
            at = open_ends.pop()
            for other in values:
                if other not in found and ((at ^ other) & (1 << 64) - 1).bit_count() <= max_bits:
                    found[other] = value
                    open_ends.append(other)
    return found


def test_simhash_agrees_with_its_definition():
    for text in ("", " \n", "One", "A b\tC", "É É a B c d", "x y z w " * 50, "the quick brown fox jumps over it"):
        assert simhash(text, 4) % (1 << 64) == _plain_simhash(text, 4)


def test_links_connect_all_fingerprints_within_the_distance(spark):
    chance = random.Random(3)
    centres = [chance.getrandbits(64) for _ in range(40)]
    values = {0, (1 << 64) - 1, 1 << 63}
    for centre in centres:
        for _ in range(12):
            near = centre
            for bit in chance.sample(range(64), chance.randrange(8)):
                near ^= 1 << bit
            values.add(near)
    signed = sorted(value - (1 << 64) if value >> 63 else value for value in values)
    table = spark.createDataFrame([(value,) for value in signed], "fp long")
    expected = _groups(signed, 4)
    # The second run treats every shared key as crowded and links through midpoints.
    # The others cut the ring into more segments, as for larger tables.
    for crowded, more in ((1000, None), (3, None), (1000, 2), (1000, 4), (3, 3)):
        roots = {row.node: row.root for row in connected(fingerprint_links(table, 4, crowded, more)).collect()}
        assert {value: roots.get(value, value) for value in signed} == expected


def test_keys_grow_with_the_number_of_fingerprints():
    sizes = [_more_segments(count, 4) for count in (10, 10**7, 10**9, 10**11)]
    assert sizes == sorted(sizes) and sizes[0] == 0 and sizes[-1] > 0
    for count, more in zip((10**7, 10**9, 10**11), sizes[1:]):
        assert all(count / 2 ** mask.bit_count() < 1000 for mask, _ in _keys(4, more))


def test_chains_of_links_form_one_component(spark):
    links = [(n, n + 1) for n in range(0, 30)] + [(100, 101), (101, 102), (5, 5)]
    roots = {row.node: row.root for row in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(31), 0), **dict.fromkeys((100, 101, 102), 100)}


def test_groups_of_odd_rows(spark):
    text = "one two three four five six seven eight"
    rows = [(3, text), (1, text.upper()), (3, text), (7, None), (9, ""), (None, text), (5, "word " * 60_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((row.doc_id or 0, row.component_id) for row in near_duplicate_groups(documents).collect())
    assert found == [(0, 1), (1, 1), (3, 1), (3, 1), (5, 5), (7, 7), (9, 7)]
    assert near_duplicate_groups(documents.where("false")).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(2, "a b c d e", "x"), (1, "A b c d e", "y"), (4, "f g h i j k", None), (4, "f g h i j k", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(tuple(row) for row in kept.collect()) == [(1, "A b c d e", "y"), (4, "f g h i j k", None)]
