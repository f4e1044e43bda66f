"""Field splitting and tokenizing agree with plain-Python models of their
rules on random lines made of the characters that matter."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions import line_split
from millrace.operators.tokens import alnum_pieces, comma_free_pieces, space_pieces

LINES = st.lists(st.text(alphabet="ab,| \t\réÉ1", max_size=14), min_size=1, max_size=40)


def java_split(text: str, sep: str) -> list[str]:
    """Split at every ``sep``, drop trailing empty pieces; an empty text is one empty piece."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def strip_cr(text: str) -> str:
    return text[:-1] if text.endswith("\r") else text


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_line_split_matches_java_split(spark, lines):
    assert _eval(spark, lines, lambda c: line_split(c, ",")) == [java_split(v, ",") for v in lines]
    assert _eval(spark, lines, lambda c: line_split(c, "|")) == [java_split(v, "|") for v in lines]


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_tokenizers_match_their_rules(spark, lines):
    comma_free = [[t for t in strip_cr(v).replace(",", "").split(" ") if t] for v in lines]
    keep_empty = [java_split(strip_cr(v).replace(",", ""), " ") for v in lines]
    alnum = [[w for w in (re.sub("[^A-Za-z0-9]", "", p) for p in v.split(" ")) if w] for v in lines]
    spaces = [[t for t in strip_cr(v).split(" ") if t] for v in lines]
    assert _eval(spark, lines, comma_free_pieces) == comma_free
    assert _eval(spark, lines, lambda c: comma_free_pieces(c, keep_empty=True)) == keep_empty
    assert _eval(spark, lines, alnum_pieces) == alnum
    assert _eval(spark, lines, space_pieces) == spaces


NUMBERS = st.lists(
    st.one_of(
        st.text(alphabet="+-0129 e.", max_size=12),
        st.integers(min_value=-(2**33), max_value=2**33).map(str),
    ),
    min_size=1,
    max_size=40,
)


def int32_or_none(text: str) -> int | None:
    """An optional sign and ASCII digits only, within the 32-bit range."""
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=15, deadline=None)
@given(NUMBERS)
def test_int32_parsing_matches_the_rule(spark, texts):
    from millrace.functions import to_int32

    assert _eval(spark, texts, to_int32) == [int32_or_none(t) for t in texts]


WORDS = st.lists(st.text(alphabet="aAzZé😀 b", min_size=0, max_size=4), min_size=1, max_size=60, unique=True)


@settings(max_examples=10, deadline=None)
@given(WORDS)
def test_running_total_matches_a_sorted_cumulative_sum(spark, words):
    from millrace.operators.tokens import running_total

    counts = spark.createDataFrame([(w, i % 5 + 1) for i, w in enumerate(words)], "word string, n bigint")
    got = {r[0]: r[1] for r in running_total(counts, "word", "n").collect()}
    total, expected = 0, {}
    for i, w in sorted(enumerate(words), key=lambda p: p[1].encode("utf-8")):
        total += i % 5 + 1
        expected[w] = total
    assert got == expected


PARENT_MAPS = st.dictionaries(
    keys=st.integers(min_value=1, max_value=40),
    values=st.one_of(st.none(), st.integers(min_value=1, max_value=45)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=8, deadline=None)
@given(PARENT_MAPS)
def test_ancestor_chains_match_a_direct_walk(spark, parents):
    from millrace.operators.hierarchy import ancestor_chains
    from tests.test_hierarchy import walk

    nodes = spark.createDataFrame(list(parents.items()), "id bigint, parent bigint")
    got = {r[0]: (list(r[1]), r[2]) for r in ancestor_chains(nodes, "id", "parent").collect()}
    assert got == walk(parents)
