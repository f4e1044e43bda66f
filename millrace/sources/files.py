"""Folders of plain text files and generated ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``, blank lines included."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_lines_with_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines tagged with the base name of the file each came from.

    Spark reports file names percent-encoded; a literal ``+`` is protected
    before decoding so that ``a+b.txt`` and ``a b.txt`` stay distinct.
    """
    encoded = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return spark.read.text(path).select(
        decoded.alias("file_name"), F.col("value").alias("line")
    )


def int_range(spark: SparkSession, lo: int, hi: int, partitions: int | None = None) -> DataFrame:
    """Integers ``lo``..``hi``, both ends included, generated on the executors."""
    return spark.range(lo, hi + 1, numPartitions=partitions)
