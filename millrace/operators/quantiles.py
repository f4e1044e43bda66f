"""Exact quantiles of whole numbers, however many one group holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import materialize

_BUCKET_BITS = 16


def exact_quantiles(rows: DataFrame, group: str, value: str, parts: int, wanted: dict[str, int]) -> DataFrame:
    """``group`` and one column for each name in ``wanted``: the value at that many of ``parts`` parts.

    With N values in ascending order, repeats kept, the quantile ``k`` of ``parts`` is the one
    at rank ``k * N / parts``, counted from 1 and rounded up. Null values are left out.

    Values are 32-bit integers. They are counted, then found in two steps: the range of
    65,536 values that holds the rank, and the value in that range. So no task sorts more
    than 65,536 rows of a group.
    """
    counts = materialize(
        rows.where(F.col(value).isNotNull())
        .groupBy(group, F.col(value).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_range", F.shiftright("_value", _BUCKET_BITS))
    )
    ranges = counts.groupBy(group, "_range").agg(F.sum("_n").alias("_n"))
    up_to = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(share).alias("share")) for name, share in wanted.items()))
    rank = F.expr(f"(_total * _asked.share + {parts - 1}) div {parts}")
    in_range = (
        ranges.withColumns({"_up_to": F.sum("_n").over(up_to), "_total": F.sum("_n").over(Window.partitionBy(group))})
        .withColumn("_asked", F.explode(ranks))
        .withColumn("_rank", rank - (F.col("_up_to") - F.col("_n")))
        .where(F.col("_rank").between(1, F.col("_n")))
        .select(F.col(group).alias("_group"), F.col("_range").alias("_of_range"), "_asked.name", "_rank")
    )
    ordered = Window.partitionBy(group, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        counts.withColumn("_up_to", F.sum("_n").over(ordered))
        .join(in_range, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of_range")))
        .where(F.col("_rank").between(F.col("_up_to") - F.col("_n") + 1, F.col("_up_to")))
    )
    return found.groupBy(group).agg(*(F.max(F.when(F.col("name") == name, F.col("_value"))).alias(name) for name in wanted))
