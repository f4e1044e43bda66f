"""Outputs of streaming batches: partitions that a replay overwrites, and a merged change log.

A change log holds what every batch changed, as one *run* (a folder) per batch. Reading
all of them would open more files with every batch, so runs are merged as they
add up, as in a log-structured merge tree: eight runs of one batch give a run of eight
batches, eight of those a run of 64, and so on. A read takes the fewest runs that
cover all batches, at most seven of each size, however long the stream has run.

Merging a run leaves the smaller ones in place, and a run counts only once it is
written to the end, so a stop at any moment leaves the log readable.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from millrace.session import written_folders

BATCH_COL = "batch_id"
#: Runs of one size that are merged into one of the next.
RUNS_TO_MERGE = 8

Merge = Callable[[DataFrame], DataFrame]


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition folder ``batch_id=<batch_id>`` of ``path``.

    Only that folder is replaced, so a replayed batch overwrites its earlier
    attempt; readers of ``path`` see ``batch_id`` as a partition column.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}")


def read_all(spark: SparkSession, path: str) -> DataFrame:
    """Every row appended by any batch, without the batch column."""
    return spark.read.parquet(path).drop(BATCH_COL)


def latest_of(keys: list[str]) -> Merge:
    """A merge that keeps, for every key, its row of the latest batch."""

    def merge(rows: DataFrame) -> DataFrame:
        row = F.struct(*[F.col(c) for c in rows.columns])
        return rows.groupBy(*keys).agg(F.max_by(row, F.col(BATCH_COL)).alias("_row")).select("_row.*")

    return merge


def sums_of(keys: list[str]) -> Merge:
    """A merge that adds up the other columns of every key."""

    def merge(rows: DataFrame) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in rows.columns if c not in (*keys, BATCH_COL)]
        return rows.groupBy(*keys).agg(*sums, F.max(BATCH_COL).alias(BATCH_COL))

    return merge


def _run(path: str, first: int, last: int) -> str:
    return f"{path.rstrip('/')}/run-{first}-{last}"


def fewest_runs(spark: SparkSession, path: str, before: int | None = None) -> list[str]:
    """The fewest runs that cover every batch once, those from ``before`` on left out."""
    longest: dict[int, int] = {}
    for folder in written_folders(spark, f"{path.rstrip('/')}/run-*"):
        first, last = map(int, re.search(r"run-(\d+)-(\d+)$", folder).groups())
        if before is None or last < before:
            longest[first] = max(last, longest.get(first, last))
    covering, batch = [], 0
    while batch in longest:
        covering.append(_run(path, batch, longest[batch]))
        batch = longest[batch] + 1
    if before is not None and batch < before or any(first > batch for first in longest):
        raise RuntimeError(f"{path} holds no changes of batch {batch}")
    return covering


def write_run(changes: DataFrame, path: str, batch_id: int, merge: Merge) -> None:
    """Add a batch's changes to the log at ``path`` and merge runs that have added up.

    ``merge`` reduces rows of several batches, told apart by ``batch_id``, to one row
    per key. Replaying a batch writes the same runs again.
    """
    changes.withColumn(BATCH_COL, F.lit(batch_id)).write.mode("overwrite").parquet(_run(path, batch_id, batch_id))
    size = RUNS_TO_MERGE
    while (batch_id + 1) % size == 0:
        starts = range(batch_id + 1 - size, batch_id + 1, size // RUNS_TO_MERGE)
        parts = [_run(path, first, first + size // RUNS_TO_MERGE - 1) for first in starts]
        merge(changes.sparkSession.read.parquet(*parts)).write.mode("overwrite").parquet(_run(path, starts[0], batch_id))
        size *= RUNS_TO_MERGE


def run_writer(path: str, merge: Merge) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function adding each batch's updated keys to a change log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_run(batch, path, batch_id, merge)

    return write


def read_runs(spark: SparkSession, path: str, merge: Merge) -> DataFrame:
    """One row per key of the change log at ``path``."""
    return merge(spark.read.parquet(*fewest_runs(spark, path))).drop(BATCH_COL)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has landed, then stop; progress is kept in
    ``checkpoint`` so the next run starts after the last committed batch."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"streaming query failed: {failure}")
