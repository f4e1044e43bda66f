"""Cutting raw lines into fields once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import line_split


def with_fields(df: DataFrame, text: Column | str, sep: str, out: str = "fields") -> DataFrame:
    """``df`` plus ``out``: ``text`` cut at ``sep`` by :func:`line_split`.

    The split is produced by a one-row generator rather than a plain
    projection. A filter on the fields (a field count, a header test, a parse
    check) would otherwise be pushed beneath the projection with the split
    expression copied into it once per reference, and filters get no common
    subexpression elimination; behind the generator every row is split
    exactly once, and the rest of the stage still runs in generated code.
    """
    split = F.struct(line_split(text, sep).alias(out))
    return df.select("*", F.inline(F.array(split)))
