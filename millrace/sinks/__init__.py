"""Writers: ordered key/value text, formatted lines, partitioned folders, typed and keyed tables."""

from millrace.sinks.keyed_table import merge_latest, read_keyed_table
from millrace.sinks.tables import load_typed_table
from millrace.sinks.text import (
    bracket_list,
    write_formatted_lines,
    write_key_value_text,
    write_partitioned,
)

__all__ = [
    "bracket_list",
    "load_typed_table",
    "merge_latest",
    "read_keyed_table",
    "write_formatted_lines",
    "write_key_value_text",
    "write_partitioned",
]
