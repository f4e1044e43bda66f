"""Readers: named Parquet tables, folders of text and delimited files, integer ranges."""

from millrace.sources.delimited import read_delimited, read_multi
from millrace.sources.files import int_range, read_lines, read_lines_with_file
from millrace.sources.tables import read_table

__all__ = [
    "int_range",
    "read_delimited",
    "read_lines",
    "read_lines_with_file",
    "read_multi",
    "read_table",
]
