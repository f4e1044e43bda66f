"""Named tables stored as Parquet under one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its declared schema when
    it is one of the known input tables.

    Passing ``columns`` projects at the scan, so only those Parquet columns are
    read; later filters are pushed into the scan by Catalyst.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
