"""Personal data in texts: exact patterns, and a conditional random field beside them.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
in their usual forms. A linear-chain conditional random field over word shapes
finds forms that the patterns miss, such as phone numbers without a country
code. It is trained on a small labelled table and decoded by the Viterbi
algorithm for many stretches of text at once. It only looks around digits, at
signs and spelled-out at signs, as every such item holds one.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

KINDS = ("email", "ip", "card", "phone")

#: A match can only begin where the run of characters it begins with does, which keeps long runs cheap.
_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": (r"[0-9]", r"[0-9]+(?:\.[0-9]+){3}"),
    "card": (r"[0-9]", r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": (None, r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_COMPILED = {kind: (re.compile(rf"(?<!{first}){body}" if first else body), re.compile(body)) for kind, (first, body) in _PATTERNS.items()}

Span = tuple[int, int, str, bool]


def passes_luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "email":
        return True
    if kind == "ip":
        parts = [part.lstrip("0") for part in re.findall(r"[0-9]+", text)]
        return len(parts) == 4 and all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind, True) of every pattern match that passes its check, in code points.

    Matches of a kind are leftmost and do not overlap; one that fails its check
    is dropped, not shortened.
    """
    found: list[Span] = []
    for order, kind in enumerate(KINDS):
        if (kind == "email" and "@" not in text) or (kind == "phone" and "+" not in text):
            continue
        searched, anywhere = _COMPILED[kind]
        at = 0
        while True:
            # Right after a match, the next one may begin inside a run.
            match = (anywhere.match(text, at) if at else None) or searched.search(text, at)
            if match is None:
                break
            if _valid(kind, match[0]):
                found.append((match.start(), match.end(), kind, True))
            at = match.end()
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


#: Labelled lines, made up for training: [kind text] marks an item. Digits are varied by rule.
LABELLED_LINES = (
    "call me at [phone (555) 010-2345] after six",
    "Tel. [phone 555-010-2345], office hours only",
    "phone: [phone 555.010.2345] or by post",
    "ring [phone 020 7946 0123] and ask for the desk",
    "fax [phone (020) 7946-0456].",
    "my number is [phone 555 010 9876] thanks",
    "mobile [phone 0170 5550123] at any time",
    "write to [email jane.doe (at) example.org] for details",
    "mail [email sales [at] example.com] today",
    "contact [email kim(at)mail.example.net], please",
    "ask [email anna-lena.berg-hansen (at) example.org] first",
    "reach [email ann.brien ( at ) example.com] by noon",
    "please write to [email max.berg (at) example.org] for more",
    "[email ann-marie.holt [at] uni-north.example.com] answers mail",
    "card [card 4111.1111.1111.1111] was charged",
    "paid with [card 5500.0000.0000.0004] on Monday",
    "host [ip 192 . 168 . 0 . 12] is down",
    "ping [ip 10 . 20 . 30 . 40] again",
    "the year 2019 was good, 1998 was not",
    "it cost 1,250.00 euros in 2021",
    "on 2024-03-15 at 10:45 we met",
    "version 2.10.3 fixes 14 bugs",
    "order 100-2345 has 3 items",
    "pages 555-560 and 12-14 are missing",
    "token = 186661156f3f9905942d70850a01cbf2",
    "id 4193304449628929 in batch 17",
    "about 300 000 people and 25 000 cars",
    "section 4.2.1.7 of part 3",
    "score 21:19 21:17 after 40 minutes",
    "meet at 5 (at noon) near gate 12",
    "isbn 978-3-16-148410-0 is out of print",
    "it rained for 12 days, then 30 more",
    "key sk9f8a7b6c5d4e3f2 and 0x1f4a",
    "temperature 21.5 to 23.0 degrees",
)

_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\s]")
_AT_SIGN = re.compile(r"@|[(\[]\s*at\s*[)\]]", re.I)
_TRIGGER = re.compile(rf"[0-9]|{_AT_SIGN.pattern}", re.I)
_SPELLED_ADDRESS = re.compile(rf"\w\s*(?:{_AT_SIGN.pattern})\s*[\w-]+\.\w", re.I)
_SPACE = re.compile(r"\s")
_REACH = 24


def _labelled_table(copies: int = 6) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """(text, spans) rows from the labelled lines, each repeated with other digits."""
    chance = random.Random(7)
    rows = []
    for line in LABELLED_LINES:
        for _ in range(copies):
            text, spans = "", []
            for part in re.split(r"(\[(?:email|ip|card|phone) (?:\[at\]|[^\]])+\])", line):
                marked = re.fullmatch(r"\[(email|ip|card|phone) (.*)\]", part)
                piece = marked[2] if marked else part
                piece = re.sub("[0-9]", lambda digit: str(chance.randrange(10)), piece)
                if marked:
                    spans.append((len(text), len(text) + len(piece), marked[1]))
                text += piece
            rows.append((text, spans))
    return rows


def _shape(token: str) -> str:
    if token[0] in "0123456789":
        return f"d{min(len(token), 9)}"
    if token[0].isalpha():
        return "at" if token.lower() == "at" else "X" if token[0].isupper() else "x"
    return token


def _token_features(tokens: list[re.Match]) -> list[list[str]]:
    shapes = ["^", "^", *(_shape(token[0]) for token in tokens), "$", "$"]
    gaps = [False, *(after.start() > before.end() for before, after in zip(tokens, tokens[1:])), False]
    features = []
    for n in range(len(tokens)):
        before2, before, own, after, after2 = shapes[n : n + 5]
        left, right = int(gaps[n]), int(gaps[n + 1])
        features.append(
            [f"0{own}", f"-{left}{before}", f"+{right}{after}", f"-0{left}{before}|{own}", f"0+{own}|{right}{after}",
             f"--{before2}|{before}|{own}", f"++{own}|{after}|{after2}", f"-+{left}{before}|{own}|{right}{after}"]
        )
    return features


LABELS = ("O", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))


@dataclass(frozen=True)
class ShapeField:
    """Weights of a trained conditional random field."""

    known: dict[str, int]
    emissions: np.ndarray
    moves: np.ndarray

    def potentials(self, features: list[list[str]]) -> np.ndarray:
        return np.array([self.emissions[[self.known.get(name, -1) for name in names]].sum(axis=0) for names in features])


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of different length stacked by position, and their lengths."""
    sizes = np.array([len(row) for row in rows])
    stacked = np.zeros((sizes.max(), len(rows), rows[0].shape[1]))
    for n, row in enumerate(rows):
        stacked[: len(row), n] = row
    return stacked, sizes


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def train_shape_field(steps: int = 120, rate: float = 0.3, decay: float = 1e-3) -> ShapeField:
    """Train on the labelled table by gradient steps on the exact likelihood."""
    texts, targets = [], []
    for text, spans in _labelled_table():
        tokens = list(_TOKEN.finditer(text))
        labels = np.zeros(len(tokens), dtype=int)
        for start, end, kind in spans:
            inside = [n for n, token in enumerate(tokens) if start <= token.start() < end]
            labels[inside] = LABELS.index(f"I-{kind}")
            labels[inside[0]] = LABELS.index(f"B-{kind}")
        texts.append(_token_features(tokens))
        targets.append(labels)
    known = {name: n for n, name in enumerate(sorted({name for text in texts for names in text for name in names}))}
    ids = [np.array([[known[name] for name in names] for names in text]) for text in texts]
    width = len(LABELS)
    # The last row stays zero; features never seen in training point to it.
    emissions, moves = np.zeros((len(known) + 1, width)), np.zeros((width, width))
    steps_e, steps_m = np.full_like(emissions, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(steps):
        scores, sizes = _padded([emissions[rows].sum(axis=1) for rows in ids])
        longest, many, _ = scores.shape
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for n in range(1, longest):
            reached = _log_sum(forward[n - 1][:, :, None] + moves[None], 1) + scores[n]
            forward[n] = np.where((n < sizes)[:, None], reached, forward[n - 1])
        for n in range(longest - 2, -1, -1):
            left = _log_sum(moves[None] + (scores[n + 1] + backward[n + 1])[:, None, :], 2)
            backward[n] = np.where((n + 1 < sizes)[:, None], left, 0.0)
        whole = _log_sum(forward[-1], 1)
        slope_e, slope_m = -decay * emissions * many, -decay * moves * many
        for row, (features, labels) in enumerate(zip(ids, targets)):
            size = sizes[row]
            expected = np.exp(forward[:size, row] + backward[:size, row] - whole[row])
            slope = np.eye(width)[labels] - expected
            np.add.at(slope_e, features, slope[:, None, :])
            np.add.at(slope_m, (labels[:-1], labels[1:]), 1.0)
        for n in range(1, longest):
            pair = forward[n - 1][:, :, None] + moves[None] + (scores[n] + backward[n])[:, None, :] - whole[:, None, None]
            slope_m -= np.exp(pair[n < sizes]).sum(axis=0)
        slope_e[-1] = 0
        steps_e += slope_e**2
        steps_m += slope_m**2
        emissions += rate * slope_e / np.sqrt(steps_e)
        moves += rate * slope_m / np.sqrt(steps_m)
    return ShapeField(known, emissions, moves)


def viterbi(potentials: list[np.ndarray], moves: np.ndarray) -> list[np.ndarray]:
    """The best label sequence of every chain, all chains at once."""
    scores, sizes = _padded(potentials)
    longest, many, width = scores.shape
    best, came = scores[0], np.zeros((longest, many, width), dtype=np.int8)
    for n in range(1, longest):
        options = best[:, :, None] + moves[None]
        came[n] = np.where((n < sizes)[:, None], options.argmax(axis=1), np.arange(width))
        best = np.where((n < sizes)[:, None], options.max(axis=1) + scores[n], best)
    labels = np.zeros((longest, many), dtype=int)
    labels[-1] = best.argmax(axis=1)
    for n in range(longest - 1, 0, -1):
        labels[n - 1] = came[n][np.arange(many), labels[n]]
    return [labels[:size, n] for n, size in enumerate(sizes)]


def _stretches(text: str) -> Iterator[list[re.Match]]:
    """Tokens around digits and at signs; triggers near each other share a stretch.

    A stretch reaches 24 characters beyond its triggers and on to the next white
    space, so no word is cut.
    """
    start, end = 0, -1
    for trigger in _TRIGGER.finditer(text):
        if end >= 0 and trigger.start() - _REACH > end:
            yield list(_TOKEN.finditer(text, start, end))
            start, end = end, -1
        if end < 0:
            earliest, start = start, max(start, trigger.start() - _REACH)
            while start > earliest and not text[start - 1].isspace():
                start -= 1
        if trigger.end() + _REACH > end:
            space = _SPACE.search(text, trigger.end() + _REACH)
            end = space.start() if space else len(text)
    if end >= 0:
        yield list(_TOKEN.finditer(text, start, end))


def field_spans(texts: list[str], field: ShapeField, tokens_at_once: int = 200_000) -> list[list[Span]]:
    """(start, end, kind, False) of the items that the field finds in every text."""
    chains = [(n, tokens) for n, text in enumerate(texts) for tokens in _stretches(text) if tokens]
    chains.sort(key=lambda chain: len(chain[1]))
    found: list[list[Span]] = [[] for _ in texts]
    at = 0
    while at < len(chains):
        end = at + 1
        while end < len(chains) and (end - at + 1) * len(chains[end][1]) <= tokens_at_once:
            end += 1
        part = chains[at:end]
        labels = viterbi([field.potentials(_token_features(tokens)) for _, tokens in part], field.moves)
        for (n, tokens), labelled in zip(part, labels):
            begun = None
            for token, label in zip([*tokens, None], [*(LABELS[value] for value in labelled), "O"]):
                if begun and label != f"I-{begun[2]}":
                    if _believable(begun[2], texts[n][begun[0] : begun[1]]):
                        found[n].append((*begun, False))
                    begun = None
                if token and label[0] == "B":
                    begun = (token.start(), token.end(), label[2:])
                elif token and begun:
                    begun = (begun[0], token.end(), begun[2])
        at = end
    return found


def _believable(kind: str, text: str) -> bool:
    """The patterns' checks, with local phone numbers from 7 digits on and any form of at sign before a domain."""
    if kind == "phone":
        return 7 <= len(re.sub("[^0-9]", "", text)) <= 15
    return _valid(kind, text) if kind != "email" else bool(_SPELLED_ADDRESS.search(text))


def personal_spans(texts: list[str], field: ShapeField) -> list[list[Span]]:
    """Pattern matches of every text and, where none overlaps, what the field adds."""
    everything = []
    for text, added in zip(texts, field_spans(texts, field)):
        base = pattern_spans(text)
        extra = [span for span in added if not any(span[0] < end and start < span[1] for start, end, _, _ in base)]
        everything.append(sorted([*base, *extra], key=lambda span: (span[0], KINDS.index(span[2]))))
    return everything


def _span_column(text: Column, field: ShapeField) -> Column:
    @F.pandas_udf("array<struct<start:int,end:int,kind:string,base:boolean>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            spans = personal_spans([whole or "" for whole in batch], field)
            yield pd.Series([[dict(zip(("start", "end", "kind", "base"), span)) for span in row] for row in spans])

    return find(text)


def with_personal_spans(documents: DataFrame, field: ShapeField | None = None, text: str = "text", column: str = "personal_data") -> DataFrame:
    """Add ``column``, a list of (start, end, kind, base), for every row's whole text.

    Offsets count code points, the end is exclusive, and ``base`` marks pattern
    matches. Spans are ordered by start, then kind. Null and empty texts have none.
    """
    return documents.withColumn(column, _span_column(F.col(text), field or train_shape_field()))


def mask_spans(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping ones become one."""
    parts, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(documents: DataFrame, field: ShapeField | None = None, text: str = "text") -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind; a null text stays null."""
    learnt = field or train_shape_field()

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [whole or "" for whole in batch]
            masked = [mask_spans(whole, spans) for whole, spans in zip(texts, personal_spans(texts, learnt))]
            yield pd.Series([None if whole is None else new for whole, new in zip(batch, masked)], dtype=object)

    return documents.withColumn(text, mask(F.col(text)))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    The counts and ``base_sha256`` cover the pattern matches, ``spans`` lists
    all places as kind:start:end.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_personal_spans(documents).select("doc_id", "personal_data")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    base = F.filter("personal_data", lambda span: span["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("base", base).select(
        "doc_id", *(count(kind) for kind in KINDS), F.sha2(places(F.col("base")), 256).alias("base_sha256"), places(F.col("personal_data")).alias("spans")
    )
