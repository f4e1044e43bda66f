"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text adds the value of its bin in a lookup table, and so do a
few pairs of features. The tables are learnt by cyclic boosting: shallow trees
on one feature at a time, in turn and with a small step, then the same on the
pairs that explain most of what is left.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.texts import id_remainder, labelled_sample

FEATURES = (
    "log_words", "word_length", "distinct_words", "top_word", "repeated_lines", "line_words", "upper", "digits",
    "bars", "signs", "stops", "ends_in_sign", "capital_words", "repeated_runs", "short_words",
)


def _byte_class(characters: bytes) -> np.ndarray:
    found = np.zeros(256)
    found[list(characters)] = 1
    return found


_CLASSES = np.stack(
    [
        _byte_class(bytes(range(65, 91))),
        _byte_class(bytes(range(48, 58))),
        _byte_class(b"|"),
        _byte_class(b"#$%&*!@^~=<>{}[]\\_+/"),
        _byte_class(b".?,;:"),
    ],
    axis=1,
)


def text_features(text: str) -> list[float]:
    """The values of :data:`FEATURES` for a whole text; all 0 for one without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    raw = text.encode("utf-8", "replace")
    size, n = len(raw), len(words)
    upper, digits, bars, signs, stops = (np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES) / size
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line]
    pairs = len(set(zip(words, words[1:], words[2:])))
    return [
        math.log(n),
        min(30.0, size / n),
        len(counts) / math.sqrt(n),
        max(counts.values()) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        math.log(n / max(1, len(lines))),
        upper,
        digits,
        bars,
        signs,
        stops,
        sum(count for word, count in counts.items() if not word[-1].isalnum()) / n,
        sum(count for word, count in counts.items() if word[0].isupper()) / n,
        1 - pairs / (n - 2) if n > 2 else 0.0,
        sum(count for word, count in counts.items() if len(word) < 4) / n,
    ]


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature, and a table per pair of features."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, side="right") for edges, column in zip(self.edges, features.T)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probabilities of label 1 for rows of features: one addition per table."""
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for table, found in zip(self.tables, bins):
            total += table[found]
        for (one, other), table in self.pairs.items():
            total += table[bins[one], bins[other]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _best_cut(gradient: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, int]:
    """(gain, first bin of the right side) of the best cut of a row of bins."""
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    right_g, right_w = gradient.sum() - left_g, weight.sum() - left_w
    allowed = (left_w >= least) & (right_w >= least)
    if not allowed.any():
        return 0.0, 0
    gain = np.where(allowed, left_g**2 / (left_w + 1) + right_g**2 / (right_w + 1), -np.inf) - gradient.sum() ** 2 / (weight.sum() + 1)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, least: float) -> np.ndarray:
    """Values per bin of a tree with up to three leaves."""
    pieces = [(0, len(gradient))]
    for _ in range(2):
        cuts = [(*_best_cut(gradient[low:high], weight[low:high], least), low, high) for low, high in pieces]
        gain, at, low, high = max(cuts)
        if gain <= 1e-9:
            break
        pieces.remove((low, high))
        pieces += [(low, low + at), (low + at, high)]
    values = np.zeros(len(gradient))
    for low, high in pieces:
        values[low:high] = gradient[low:high].sum() / (weight[low:high].sum() + 1)
    return values


def _quadrants(gradient: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, np.ndarray]:
    """(gain, values per cell) of the best cut of one feature and, on either side, of the other."""
    best = (0.0, np.zeros_like(gradient))
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        _, at = _best_cut(g.sum(axis=1), w.sum(axis=1), least)
        for row in {at, len(g) // 2} - {0}:
            values, gain = np.zeros_like(g), 0.0
            for rows in (slice(0, row), slice(row, None)):
                side_gain, column = _best_cut(g[rows].sum(axis=0), w[rows].sum(axis=0), least)
                gain += side_gain
                for columns in (slice(0, column), slice(column, None)):
                    values[rows, columns] = g[rows, columns].sum() / (w[rows, columns].sum() + 1)
            if gain > best[0]:
                best = (gain, values.T if turned else values)
    return best


def fit_additive(
    features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 6, rate: float = 0.15
) -> AdditiveModel:
    """Boost the tables on labelled rows; with one class only, the model is its share."""
    share = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 0.5
    width = features.shape[1]
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(labels) else np.empty(0) for column in features.T]
    model = AdditiveModel(math.log(share / (1 - share)), edges, [np.zeros(len(e) + 1) for e in edges])
    if not len(labels) or labels.min() == labels.max():
        return model
    found, total = model.bins(features), np.full(len(labels), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for at in range(width):
            gradient, weight = slopes()
            size = len(model.tables[at])
            step = rate * _shallow_tree(np.bincount(found[at], gradient, size), np.bincount(found[at], weight, size), 1.0)
            model.tables[at] += step
            total += step[found[at]]

    def grid(one: int, other: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = (len(model.tables[one]), len(model.tables[other]))
        cell = found[one] * shape[1] + found[other]
        gradient, weight = slopes()
        return cell, *(np.bincount(cell, values, shape[0] * shape[1]).reshape(shape) for values in (gradient, weight))

    ranked = sorted(
        ((_quadrants(*grid(one, other)[1:], 1.0)[0], one, other) for one in range(width) for other in range(one + 1, width)), reverse=True
    )
    chosen = [(one, other) for gain, one, other in ranked[:pairs] if gain > 0]
    for one, other in chosen:
        model.pairs[one, other] = np.zeros((len(model.tables[one]), len(model.tables[other])))
    for _ in range(rounds // 3):
        for pair in chosen:
            cell, gradient, weight = grid(*pair)
            step = rate * _quadrants(gradient, weight, 1.0)[1]
            model.pairs[pair] += step
            total += step.ravel()[cell]
    return model


def with_quality(documents: DataFrame, model: AdditiveModel, text: str = "text", column: str = "quality") -> DataFrame:
    """Add ``column``, a double from 0 to 1, for every row's whole text.

    Null and empty texts are scored by their bins like any other text.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([text_features(whole or "") for whole in texts]).reshape(len(texts), len(FEATURES))
            yield pd.Series(model.score(rows))

    return documents.withColumn(column, score(F.col(text)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, and whether it was held out from learning."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    texts, target = labelled_sample(documents, labels, "quality", id_remainder(F.col("doc_id"), 3) != 1)
    features = np.array([text_features(text) for text in texts]).reshape(len(texts), len(FEATURES))
    scored = with_quality(documents, fit_additive(features, target), column="score")
    return scored.select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
