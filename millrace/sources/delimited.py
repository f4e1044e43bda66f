"""Folders of delimited text files read as typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.lines import parse_delimited
from millrace.sources.files import read_lines_with_file


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str,
    fields: list[tuple[str, str]],
    exact: bool = False,
    on_bad: str = "drop",
) -> DataFrame:
    """Records of every file under ``path``: ``file_name`` and the typed
    ``fields``, taken by position from lines cut at ``sep``.

    The text is read as plain lines, never with the CSV reader, which honours
    quotes and drops trailing fields differently. Bad lines are dropped, kept
    with a reason or fail the job (``on_bad``, see
    :func:`~millrace.operators.lines.parse_delimited`).
    """
    lines = read_lines_with_file(spark, path)
    return parse_delimited(lines, sep, fields, keep=["file_name"], exact=exact, on_bad=on_bad)


def read_multi(
    spark: SparkSession, inputs: dict[str, tuple[str, str, list[tuple[str, str]]]], exact: bool = False
) -> dict[str, DataFrame]:
    """Several delimited inputs, each with its own path, separator and fields:
    ``{name: (path, sep, fields)}`` -> ``{name: records}``."""
    return {
        name: read_delimited(spark, path, sep, fields, exact=exact) for name, (path, sep, fields) in inputs.items()
    }
