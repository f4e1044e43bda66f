"""Key constraints checked as queries.

Parquet tables cannot enforce primary or foreign keys, so declared keys are
checked after loading. All key columns of a table are counted in one pass, into
one row per key and value; every check then works on these counts, which are
far fewer than the rows where keys repeat.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(cols: list[str]) -> Column:
    """The key values as text joined with ``|``, null parts written ``null``."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def count_keys(df: DataFrame, keys: dict[str, list[str]]) -> DataFrame:
    """``key, value, has_null, n``: how many rows hold each value of each key.

    ``keys`` names the keys and lists their columns. ``has_null`` marks values
    with a null part.
    """
    entries = [
        F.struct(
            F.lit(name).alias("key"),
            key_text(cols).alias("value"),
            reduce(Column.__or__, (F.col(c).isNull() for c in cols)).alias("has_null"),
        )
        for name, cols in keys.items()
    ]
    return df.select(F.inline(F.array(*entries))).groupBy("key", "value", "has_null").agg(F.count(F.lit(1)).alias("n"))


def _declared(counts: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    return F.broadcast(counts.sparkSession.createDataFrame(rows, schema))


def primary_key_violations(counts: DataFrame, constraints: dict[str, str]) -> DataFrame:
    """Values that are null in any part or held by more than one row:
    ``constraint_name, key_text, n, reason``. ``constraints`` maps constraints to keys of ``counts``."""
    declared = _declared(counts, list(constraints.items()), "constraint_name string, key string")
    return counts.where(F.col("has_null") | (F.col("n") > 1)).join(declared, "key").select(
        "constraint_name",
        F.col("value").alias("key_text"),
        "n",
        F.when(F.col("has_null"), F.lit("null")).otherwise(F.lit("duplicate")).alias("reason"),
    )


def foreign_key_violations(counts: DataFrame, constraints: dict[str, tuple[str, str]]) -> DataFrame:
    """Non-null child values with no parent row, and how many child rows hold
    each: ``constraint_name, missing_value, n``. ``constraints`` maps constraints to the
    child's and the parent's key in ``counts``."""
    rows = [(name, child, parent) for name, (child, parent) in constraints.items()]
    declared = _declared(counts, rows, "constraint_name string, key string, parent string")
    held = counts.where(~F.col("has_null"))
    used = held.join(declared, "key").select("constraint_name", "parent", "value", "n")
    return used.join(held.select(F.col("key").alias("parent"), "value"), ["parent", "value"], "left_anti").select(
        "constraint_name", F.col("value").alias("missing_value"), "n"
    )
