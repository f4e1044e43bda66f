"""Column expressions shared by the jobs.

Raw records arrive as text lines. These helpers cut them into fields, parse
integers and dates, and clean names with the exact rules of the line-oriented
jobs the package reproduces (Java-style ``split`` that drops trailing empty
fields, ``trim`` of every character up to U+0020, strict ``parseInt``).
"""

from millrace.functions.text import (
    ascii_alnum,
    base_name,
    control_trim,
    day_month_year_date,
    field,
    field_count,
    first_field,
    is_digits,
    is_int32_text,
    line_split,
    strip_trailing_cr,
    to_int32,
)

__all__ = [
    "ascii_alnum",
    "base_name",
    "control_trim",
    "day_month_year_date",
    "field",
    "field_count",
    "first_field",
    "is_digits",
    "is_int32_text",
    "line_split",
    "strip_trailing_cr",
    "to_int32",
]
