"""Joins, tagged unions and named views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_tagged(inputs: dict[str, DataFrame], tag_col: str = "tag") -> DataFrame:
    """Union inputs of different layouts, recording which input each row came
    from; columns missing from an input are null."""
    tagged = [df.select(F.lit(tag).alias(tag_col), *df.columns) for tag, df in inputs.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate inputs with the same columns; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def join_lookup(
    fact: DataFrame, dim: DataFrame, on: list[str] | str, on_missing: str = "drop"
) -> DataFrame:
    """Many-to-one equi-join of facts to a dimension.

    ``on_missing``: ``"drop"`` (inner join), ``"keep"`` (left join, nulls for
    the dimension) or ``"fail"`` (left join that raises on an unmatched fact).
    """
    if on_missing == "drop":
        return fact.join(dim, on, "inner")
    keys = [on] if isinstance(on, str) else list(on)
    marker = "_matched"
    joined = fact.join(dim.withColumn(marker, F.lit(True)), keys, "left")
    if on_missing == "fail":
        check = F.when(F.col(marker).isNull(), F.raise_error(F.lit("fact row without dimension row")))
        joined = joined.where(F.coalesce(check.isNull(), F.lit(True)))
    return joined.drop(marker)


def snowflake_details(
    fact: DataFrame, dims: list[tuple[DataFrame, Column]], columns: list[str | Column]
) -> DataFrame:
    """Inner-join a fact table with a chain of dimensions and select columns.

    ``dims`` lists ``(dimension, join condition)`` in join order; a condition
    may refer to any table joined before it, so a dimension of a dimension
    (department -> location -> country -> region) chains naturally. A null or
    unmatched key drops the row, as an inner join does. Spark picks each join's
    strategy from the measured sizes, broadcasting the small dimensions.
    """
    joined = reduce(lambda acc, dim: acc.join(dim[0], dim[1], "inner"), dims, fact)
    return joined.select(*columns)


def define_view(df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Name a query with a column list, replacing any earlier view of that name."""
    named = df.toDF(*columns)
    named.createOrReplaceTempView(name)
    return named
