"""Helpers shared by the text operators: per-text functions and label samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from millrace.session import materialize

SAMPLE_ROWS = 5000
SAMPLE_CHARS = 100_000
#: A table of up to this many numbers (32 MB) is sent to every executor.
SMALL_NUMBERS = 4_000_000


def small_or_shuffled(table: DataFrame, numbers: Column | None = None) -> DataFrame:
    """``table``, marked for broadcast if its measured size is small; otherwise joins shuffle.

    ``numbers`` tells how many numbers a row holds, if it has arrays.
    """
    stored = materialize(table)
    size = stored.agg(F.sum(F.lit(len(table.columns)) if numbers is None else numbers)).first()[0] or 0
    return F.broadcast(stored) if size <= SMALL_NUMBERS else stored


def free_name(table: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``table`` has it, for a working column."""
    taken = {column.lower() for column in table.columns}
    while name in taken:
        name += "_"
    return name


def per_text(make: Callable[[], Callable[[str], tuple]], schema: str) -> Callable[..., Column]:
    """A column function that maps every whole text to one struct of ``schema``.

    ``make`` runs once per task and returns the function of a single text, so
    compiled models and memoized values live as long as the task. A null text
    counts as an empty one.
    """
    names = [part.split()[0] for part in schema.split(",")]

    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of_text = make()
        for texts in batches:
            yield pd.DataFrame([of_text(text or "") for text in texts], columns=names)

    return run


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    learnable: Column,
    rows: int = SAMPLE_ROWS,
    max_chars: int = SAMPLE_CHARS,
) -> tuple[list[str], np.ndarray]:
    """At most ``rows`` labelled documents, as texts and 0/1 labels.

    The documents are chosen by a hash of their id, so the choice does not
    depend on how the tables are stored. Only rows where ``learnable`` (a
    condition on ``doc_id``) holds are used, and texts over ``max_chars``
    are not learnt from, which bounds what reaches the driver. Where an id is
    labelled more than once, label 1 wins.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & learnable)
        .groupBy("doc_id")
        .agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    sample = (
        documents.select("doc_id", "text")
        .where(F.length("text").between(1, max_chars))
        .join(F.broadcast(chosen), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
        .limit(rows)
        .select("text", "_label")
        .collect()
    )
    return [row.text for row in sample], np.array([int(row._label) for row in sample], dtype=int)


def logistic_fit(features: np.ndarray, target: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights (intercept first) of a ridge logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - target) + penalty @ weights
        hessian = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian, gradient)
        weights -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def logistic_score(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Probabilities from :func:`logistic_fit` weights; features in rows."""
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))
