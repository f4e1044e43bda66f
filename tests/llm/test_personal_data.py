"""Personal data: patterns against plain searches, the field on forms that they miss."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from millrace.llm.personal_data import (
    field_spans,
    mask_personal_data,
    passes_luhn,
    pattern_spans,
    personal_spans,
    train_shape_field,
    viterbi,
    with_personal_spans,
)

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def field():
    return train_shape_field()


def _plain_spans(text: str) -> list[tuple[int, int, str]]:
    def holds(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        return {
            "email": True,
            "ip": kind == "ip" and all(int(part) <= 255 for part in found.split(".")),
            "card": 12 <= len(digits) <= 19 and passes_luhn(digits),
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    spans = [(m.start(), m.end(), kind) for kind, form in PLAIN.items() for m in re.finditer(form, text) if holds(kind, m[0])]
    return sorted(spans, key=lambda span: (span[0], list(PLAIN).index(span[2])))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["1", "23", "255", "4111111111111111", ".", "..", "-", " ", "+", "(", ")", "@", "a", "b.c", "é", "%"]), max_size=24))
def test_patterns_equal_plain_searches(parts):
    text = "".join(parts)
    assert [span[:3] for span in pattern_spans(text)] == _plain_spans(text)


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_viterbi_finds_the_best_of_all_sequences():
    chance = np.random.default_rng(2)
    moves = chance.normal(size=(3, 3))
    chains = [chance.normal(size=(size, 3)) for size in (1, 4, 6)]
    for chain, found in zip(chains, viterbi(chains, moves)):
        def total(labels):
            return sum(chain[n, label] for n, label in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:]))
        assert tuple(found) == max(itertools.product(range(3), repeat=len(chain)), key=total)


def test_the_field_adds_forms_without_a_pattern(field):
    """Numbers and addresses are made up."""
    text = "Please call me at (555) 010-7788 after six, or write to max.muster (at) example.org for details. In 2021 it cost 1,250.00 euros."
    found = [(kind, text[start:end], base) for start, end, kind, base in personal_spans([text], field)[0]]
    assert found == [("phone", "(555) 010-7788", False), ("email", "max.muster (at) example.org", False)]


def test_odd_rows_and_masking(spark, field):
    """Addresses are made up."""
    rows = [(1, None), (2, ""), (3, "mail a@b.example now"), (3, "mail a@b.example now"), (4, "x " * 60_000 + "10.0.0.1"), (5, "7" * 50_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'y' AS kind")
    spans = {row.doc_id: [tuple(span) for span in row.personal_data] for row in with_personal_spans(documents, field).collect()}
    assert spans == {1: [], 2: [], 3: [(5, 16, "email", True)], 4: [(120_000, 120_008, "ip", True)], 5: []}
    masked = mask_personal_data(documents, field)
    assert masked.columns == documents.columns
    texts = {row.doc_id: row.text for row in masked.collect()}
    assert texts[1] is None and texts[3] == "mail [EMAIL] now" and texts[4].endswith("x [IP]") and texts[5] == "7" * 50_000


def test_long_addresses_are_found_whole(field):
    """Made-up addresses whose parts reach far beyond the at sign."""
    for address in (
        "maximilian.mustermann-schmidt (at) example.org", "jane.doe ( at ) example.org",
        "annabella-victoria.featherstonehaugh [at] department-of-history.example.com",
    ):
        text = f"Please write to {address} for details."
        (span,) = field_spans([text], field)[0]
        assert text[span[0] : span[1]] == address and span[2] == "email"


def test_at_in_brackets_alone_is_no_address(field):
    assert field_spans(["we stood (at) home all day", "meet (at noon) today, 2 o'clock"], field) == [[], []]


def test_a_long_run_without_spaces_is_read_once(field):
    assert field_spans(["1a" * 20_000], field) == [[]]
