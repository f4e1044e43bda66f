"""SQL fragments shared by the reference queries (DuckDB dialect)."""

from __future__ import annotations


def line_split_sql(expr: str, sep: str) -> str:
    """DuckDB expression cutting ``expr`` at ``sep`` the way Java's split does:
    trailing empty fields dropped, an empty line is one empty field."""
    return (
        f"(CASE WHEN {expr} = '' THEN [''::VARCHAR] "
        f"WHEN rtrim({expr}, '{sep}') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({expr}, '{sep}'), '{sep}') END)"
    )


def strip_cr_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '\\r$', '')"


def control_trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
