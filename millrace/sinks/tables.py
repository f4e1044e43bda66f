"""Typed tables created from a declared schema and loaded with rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def load_typed_table(df: DataFrame, table: str, ddl: str) -> None:
    """Create ``table`` with the declared columns ``ddl`` if it does not exist,
    then append ``df``'s rows by position.

    Declared ``VARCHAR(n)`` and ``CHAR(n)`` widths are enforced on insert: a
    longer value fails the load, so callers set such rows aside first.
    """
    df.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet")
    df.write.insertInto(table)
