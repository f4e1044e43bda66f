"""Write small hand-built tables into a fresh folder, named like the real ones."""

from __future__ import annotations

import tempfile


def write_tables(spark, tables: dict[str, tuple[list[tuple], str]]) -> str:
    """``tables`` maps a table name to (rows, DDL schema); returns the folder."""
    folder = tempfile.mkdtemp(prefix="millrace-fixture-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def lines_of(files: dict[str, list[str]]) -> list[tuple]:
    """(file_name, line_no, line) rows for text files given as lists of lines."""
    return [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]


TEXT_SCHEMA = "file_name string, line_no bigint, line string"
RECORD_SCHEMA = "folder string, file_name string, line_no bigint, line string"
LISTEN_SCHEMA = "file_name string, line_no bigint, landed_at timestamp_ntz, line string"


def records_of(folder: str, lines: list[str]) -> list[tuple]:
    return [(folder, f"{folder}/part-0.txt", i + 1, line) for i, line in enumerate(lines)]
