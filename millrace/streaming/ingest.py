"""Exactly-once landing of raw lines, keyed by (file name, line number).

The keys that each batch landed are stored under ``<keys>/lines/batch_id=N``. A new
batch must leave out lines that an earlier one has landed, yet nearly all of its
files are new. So a Bloom filter of every batch's file names is kept beside the
keys: a batch looks its own files up there and opens only the keys of those
batches that may hold one of them. For new files that is none, and for a file
delivered again it is the batch that landed it, however long ago that was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.bloom import blocks_for, bloom_filter, possible_members
from millrace.operators.keyed import count_by, dealt_by
from millrace.streaming.keyed_log import BATCH_COL, fewest_runs, write_batch_partition, write_run

LINE_KEY = ["file_name", "line_no"]


def landed_before(batch: DataFrame, batch_id: int, keys_path: str) -> DataFrame | None:
    """Stored keys of earlier batches that may hold a file of ``batch``; None if no batch does.

    Fails if the filters of an earlier batch are gone: landing lines without them
    could land some twice.
    """
    spark = batch.sparkSession
    runs = fewest_runs(spark, f"{keys_path}/files", before=batch_id)
    if not runs:
        return None
    filters = spark.read.parquet(*runs)
    sizes = [row.blocks for row in filters.select("blocks").distinct().collect()]
    if not sizes:
        return None
    files = batch.select("file_name").distinct()
    held = possible_members(files, filters, ["file_name"], sizes)
    holders = held.groupBy(BATCH_COL).agg(F.min("file_name").alias("low"), F.max("file_name").alias("high")).collect()
    if not holders:
        return None
    folders = [f"{keys_path}/lines/{BATCH_COL}={row[BATCH_COL]}" for row in holders]
    between = F.col("file_name").between(min(row.low for row in holders), max(row.high for row in holders))
    return spark.read.parquet(*folders).where(between).select(*LINE_KEY)


def record_keys(keys: DataFrame, batch_id: int, keys_path: str) -> None:
    """Store the keys a batch landed, in file order, and the filter of its files; a replay replaces both."""
    ordered = keys.select(*LINE_KEY).hint("rebalance", "file_name").sortWithinPartitions(*LINE_KEY)
    write_batch_partition(ordered, f"{keys_path}/lines", batch_id)
    files = keys.select("file_name").distinct().persist()
    # A merged run holds the filters of its batches side by side.
    write_run(bloom_filter(files, ["file_name"], blocks_for(files.count())), f"{keys_path}/files", batch_id, lambda rows: rows.coalesce(1))
    files.unpersist()


def earliest_copies(batch: DataFrame, order_col: str, rows: int) -> DataFrame:
    """One copy of every line, the earliest by ``order_col``, dealt out by key to the tasks that ``rows`` rows ask for.

    The result's keys are those that it was dealt by, so that a join by them moves none of its lines.
    """
    cols = batch.columns
    packed = F.struct(*[c for c in cols if c not in LINE_KEY])
    # Copies that tie on order_col are ordered by a hash of the whole row,
    # so a replayed batch picks the same copy.
    order = F.struct(F.col(order_col), F.xxhash64(*[F.col(c) for c in cols]))
    first = dealt_by(batch, *LINE_KEY, count=rows).groupBy(*LINE_KEY).agg(F.min_by(packed, order).alias("_r"))
    return first.select(*[F.col(c if c in LINE_KEY else f"_r.{c}").alias(c) for c in cols])


def new_lines(
    batch: DataFrame,
    batch_id: int,
    keys_path: str,
    order_col: str | None = None,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The lines of this batch whose key has not landed in an earlier batch.

    Copies of a key inside the batch are reduced to one - the earliest by
    ``order_col`` when given. The keys landed here are recorded under
    ``batch_id`` and only those of earlier batches are looked up, so replaying
    a batch after a failure gives the same answer. The returned frame is
    cached for the batch's several writes; call ``unpersist`` after them.
    ``parse`` turns the lines into what is cached, so that the writes don't each
    parse them; it keeps every row and its key.
    """
    if order_col:
        # One pass tells which files have landed and how many lines they hold.
        files = count_by(batch, ["file_name"]).persist()
        lines = files.agg(F.sum("n")).first()[0] or 0
        prior = landed_before(files, batch_id, keys_path)
        # The stored keys are dealt out like the lines, so they count where they are more.
        first = earliest_copies(batch, order_col, lines if prior is None else max(lines, prior.count()))
    else:
        files = first = batch.dropDuplicates(LINE_KEY).persist()
        prior = landed_before(files, batch_id, keys_path)
    fresh = first if prior is None else first.join(prior, LINE_KEY, "left_anti")
    fresh = (parse(fresh) if parse else fresh).persist()
    record_keys(fresh, batch_id, keys_path)
    if fresh is not files:
        files.unpersist()
    return fresh
