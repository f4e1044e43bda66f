"""Keyed counts, sums, grouped lists, top keys and summary rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows whose keys one task of :func:`dealt_by` gets, on average.
ROWS_PER_TASK = 200_000


def dealt_by(rows: DataFrame, *keys: str, count: int | None = None) -> DataFrame:
    """``rows`` dealt out by ``keys`` to as many tasks as their number asks for.

    For grouping by keys that hardly repeat: counting groups before the shuffle saves
    nothing there and holds all keys of an input split in memory, and a fixed number of
    partitions gets larger ones with more rows. A ``groupBy`` of ``keys`` that follows
    needs no further shuffle. ``count`` is the number of rows where it is known;
    else they are counted first, which reads them once more.
    """
    if count is None:
        count = rows.count()
    return rows.repartition(max(1, -(-count // ROWS_PER_TASK)), *keys)


def count_by(df: DataFrame, keys: list[str], out: str = "n") -> DataFrame:
    """Rows per key (null keys form one group): ``keys..., n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def count_distinct(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """One row: the exact number of distinct non-null ``col`` values (0 when none).

    Planned as a partial distinct on each task, a shuffle of the distinct
    values, and one final count.
    """
    return df.agg(F.count_distinct(col).cast("bigint").alias(out))


def sum_by(df: DataFrame, keys: list[str], value: str, out: str = "total") -> DataFrame:
    """Exact 64-bit sum of ``value`` per key: ``keys..., total``."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def top_keys(counts: DataFrame, key: str, n: str, k: int = 1) -> DataFrame:
    """The ``k`` keys with the largest ``n``; a tie goes to the smaller key.

    Planned as a distributed top-k (``TakeOrderedAndProject``): each task
    keeps its own best ``k`` rows and only those are merged.
    """
    return counts.orderBy(F.col(n).desc(), F.col(key).asc()).limit(k)


def ranked_top_keys(counts: DataFrame, key: str, n: str, k: int, rank: str = "rank") -> DataFrame:
    """:func:`top_keys` with a 1-based ``rank`` column.

    The rank is numbered after the limit, so the window sees at most ``k`` rows.
    """
    top = top_keys(counts, key, n, k)
    order = Window.orderBy(F.col(n).desc(), F.col(key).asc())
    return top.select(F.row_number().over(order).cast("int").alias(rank), key, n)


def with_summary_row(
    counts: DataFrame, key: str, n: str, summary: DataFrame, kind_col: str = "row_kind",
    group_kind: str = "group", summary_kind: str = "summary",
) -> DataFrame:
    """Group rows followed by summary rows (a total or the top key)."""
    groups = counts.select(F.lit(group_kind).alias(kind_col), key, n)
    extra = summary.select(F.lit(summary_kind).alias(kind_col), key, n)
    return groups.unionByName(extra)


def collect_sorted(
    df: DataFrame, key: str, value: str, out: str, distinct: bool = False
) -> DataFrame:
    """Per key, the list of ``value`` sorted ascending (by bytes for text).

    Repeats are kept unless ``distinct``. Values are first counted per
    (key, value), so the shuffle moves one row per distinct pair rather than
    one per input row; the list is rebuilt from those counts.
    """
    pairs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_copies"))
    entries = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_copies").alias("c"))))
    if distinct:
        values = F.transform(entries, lambda e: e["v"])
    else:
        values = F.flatten(F.transform(entries, lambda e: F.array_repeat(e["v"], e["c"].cast("int"))))
    return pairs.groupBy(key).agg(values.alias(out))


def with_several(df: DataFrame, key: str, value: str) -> DataFrame:
    """The rows whose ``key`` occurs with two or more different values."""
    bounds = df.groupBy(key).agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
    return df.join(bounds.where(F.col("_low") != F.col("_high")).select(key), key, "left_semi")


def sorted_roster(df: DataFrame, col: str, out: str, size_out: str = "n") -> DataFrame:
    """One row holding every distinct ``col`` value sorted, and their number.

    Duplicates are removed by a distributed aggregation first; only the
    distinct values are gathered into the single list. Empty input gives an
    empty list and 0.
    """
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    values = F.sort_array(F.collect_list(col))
    return distinct.agg(values.alias(out)).select(
        F.coalesce(F.col(out), F.array().cast("array<string>")).alias(out),
        F.size(F.coalesce(F.col(out), F.array())).cast("bigint").alias(size_out),
    )


def total_over(df: DataFrame, value: Column) -> Column:
    """A scalar subquery: the sum of ``value`` over ``df``, usable in any row."""
    return df.select(F.sum(value)).scalar()


def latest_versions(rows: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, whole.

    ``max_by`` aggregates partially on each task before the shuffle, so a key
    with many versions costs one row per task. Versions that tie are ordered by a
    hash of the whole row, so the pick is the same in every run and every retried task.
    """
    cols = rows.columns
    packed = F.struct(*[F.col(c) for c in cols])
    order = F.struct(F.col(version), F.xxhash64(*cols))
    latest = rows.groupBy(key).agg(F.max_by(packed, order).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])
