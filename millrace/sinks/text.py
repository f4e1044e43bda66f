"""Text and partitioned-folder sinks.

Outputs go to a new folder; the text sinks refuse an existing one, like the
line-oriented jobs they reproduce, so a finished result is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def bracket_list(c: str | Column) -> Column:
    """Print an array as ``[a, b]``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("["), F.array_join(col, ", "), F.lit("]"))


def write_key_value_text(
    df: DataFrame,
    keys: list[str | Column],
    values: list[str | Column],
    path: str,
    order_by: list[str | Column] | None = None,
    key_sep: str = "\t",
) -> None:
    """Write ``key<TAB>value`` lines, in ascending key order across the output.

    ``orderBy`` range-partitions the rows, so part files follow one another in
    key order without gathering the data on one task. Nulls are written as
    empty text. Fails if ``path`` exists.
    """
    order = order_by if order_by is not None else keys
    key_text = F.concat_ws(key_sep, *[_as_text(k) for k in keys])
    value_text = F.concat_ws("\t", *[_as_text(v) for v in values])
    line = F.concat_ws("\t", key_text, value_text).alias("value")
    (
        df.orderBy(*order)
        .select(line)
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .text(path)
    )


def write_formatted_lines(df: DataFrame, template: str, cols: list[str | Column], path: str) -> None:
    """Write one ``format_string(template, cols...)`` line per row, unordered."""
    line = F.format_string(template, *cols).alias("value")
    df.select(line).write.mode("errorifexists").text(path)


def write_partitioned(df: DataFrame, by: list[str], path: str, fmt: str = "parquet") -> None:
    """Write ``df`` as one sub-folder per value of ``by``.

    Only the partitions present in ``df`` are replaced; others already in
    ``path`` stay. Rows are rebalanced on the partition columns, so each value
    is written by as few tasks as its size needs: adaptive execution splits a
    value larger than the advisory partition size (one day holding a third of
    the rows, say) over several writer tasks and merges small values, which
    keeps files large without a fixed salt. The split follows the recorded
    shuffle output, so a retried task rewrites exactly the same rows.
    """
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .format(fmt)
        .save(path)
    )
