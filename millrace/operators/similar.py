"""Pairs of texts that differ in few characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _int_range(first: Column, last: Column) -> Column:
    """Whole numbers from ``first`` to ``last``; none if ``last`` is smaller."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def near_equal_pairs(texts: DataFrame, text: str, per_change: int = 10) -> DataFrame:
    """``text_a, text_b, distance`` of all pairs of different texts that are nearly equal.

    Two texts are nearly equal if one turns into the other by inserting, deleting or
    replacing at most one character for every full ``per_change`` characters of the
    longer one. The one first by bytes is ``text_a``. ``texts`` should hold every text once.

    Texts are never compared all with all. The longer text of a pair is cut into one
    segment more than changes are allowed, so at least one segment is left unchanged
    and stands in the shorter text, near its old place. Every text is therefore filed under
    its segments, and looked up by its own pieces of that length around each place;
    only texts that meet there are compared, and the comparison gives up once
    it exceeds the allowed changes. Lookups grow with the cube of the allowed changes, so this
    is for texts of up to some hundred characters.
    """
    sized = texts.select(F.col(text).alias("text"), F.length(text).alias("size"))
    sizes = sized.select(F.col("size").alias("long_size")).where(F.col("long_size") >= per_change).distinct()
    changes = F.floor(F.col("long_size") / per_change).cast("int")
    # Segment ``part`` of ``changes + 1``: the last ones are one character longer if the length does not divide.
    width = F.floor(F.col("long_size") / (F.col("changes") + 1)).cast("int")
    shorter_ones = F.col("changes") + 1 - F.col("long_size") % (F.col("changes") + 1)
    start = (F.col("part") * width + F.greatest(F.lit(0), F.col("part") - shorter_ones) + 1).cast("int")
    length = width + F.when(F.col("part") >= shorter_ones, 1).otherwise(0)

    def segments(rows: DataFrame) -> DataFrame:
        parts = rows.withColumn("changes", changes).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("changes"))))
        return parts.withColumns({"start": start, "length": length})

    filed = segments(sized.withColumnRenamed("size", "long_size").where(F.col("long_size") >= per_change)).select(
        F.col("text").alias("long_text"), "long_size", "part", "changes", F.substring("text", F.col("start"), F.col("length")).alias("piece")
    )
    # The longest text that a text of ``size`` characters can be nearly equal to.
    most = F.floor((F.col("size") * per_change + per_change - 1) / (per_change - 1)).cast("int")
    asked = sized.withColumn("long_size", F.explode(F.sequence(F.col("size"), F.greatest(most, F.col("size"))))).join(sizes, "long_size")
    shift = F.col("size") - F.col("long_size")
    after = F.col("changes") - F.col("part")
    # With ``part`` segments before the unchanged one and ``after`` behind it, each with a
    # change at least, the piece cannot have moved further than this.
    first = F.greatest(F.lit(1), F.col("start") - F.col("part"), F.col("start") + shift - after)
    last = F.least(F.col("size") - F.col("length") + 1, F.col("start") + F.col("part"), F.col("start") + shift + after)
    asked = (
        segments(asked.where(-shift <= changes))
        .withColumn("at", F.explode(_int_range(first.cast("int"), last.cast("int"))))
        .select("text", "size", "long_size", "part", F.substring("text", F.col("at"), F.col("length")).alias("piece"))
        .distinct()
    )
    # Texts of equal length would meet twice.
    once = (F.col("size") < F.col("long_size")) | (F.col("text") < F.col("long_text"))
    distance = F.call_function("levenshtein", F.col("text"), F.col("long_text"), F.col("changes"))
    return (
        filed.join(asked, ["long_size", "part", "piece"])
        .where(once)
        .select(
            F.least("text", "long_text").alias("text_a"), F.greatest("text", "long_text").alias("text_b"), distance.alias("distance")
        )
        .where(F.col("distance") >= 0)
        .distinct()
    )
