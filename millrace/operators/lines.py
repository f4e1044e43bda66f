"""Operators over raw text lines and the delimited records they hold.

Lines are cut with Java ``String.split`` rules (:func:`~millrace.functions.line_split`):
inner empty fields are kept, trailing empty fields dropped, and the separator
is a literal. Fields are taken by position; nothing is quoted or inferred.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import field, first_field, line_split
from millrace.operators.fields import with_fields

_SIGNED_DIGITS = "^[+-]?[0-9]+\\z"
_INTEGER_TYPES = {"tinyint", "smallint", "int", "integer", "bigint", "long", "short", "byte"}


def select_fields(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep, reorder and rename columns: ``{new_name: existing_column}``."""
    return df.select(*[F.col(source).alias(name) for name, source in mapping.items()])


def drop_header_rows(df: DataFrame, sep: str, marker: str, line: str = "line") -> DataFrame:
    """Drop every line whose first field is exactly ``marker``, wherever it occurs."""
    return df.where(first_field(line, sep) != marker)


def filter_field_count(df: DataFrame, sep: str, n: int, line: str = "line") -> DataFrame:
    """Keep lines with exactly ``n`` fields; trailing empty fields do not count."""
    return df.where(F.size(line_split(line, sep)) == n)


def filter_contains(df: DataFrame, needle: str, line: str = "line") -> DataFrame:
    """Keep lines holding ``needle`` as a literal, case-sensitive substring."""
    return df.where(F.col(line).contains(needle))


def list_items(line: str | Column = "line", sep: str = ",") -> Column:
    """The non-empty items of a ``sep``-separated list; blank items stay, nothing
    is trimmed and ``sep`` is a literal."""
    col = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(col, "\\Q" + sep + "\\E", -1), lambda x: x != "")


def explode_list(
    df: DataFrame, sep: str = ",", line: str = "line", keep: list[str] | None = None, item: str = "item",
    position: str | None = None,
) -> DataFrame:
    """One row per non-empty list item, with its 1-based ``position`` when named."""
    if position is None:
        return df.select(*(keep or []), F.explode(list_items(line, sep)).alias(item))
    exploded = df.select(*(keep or []), F.posexplode(list_items(line, sep)).alias("_pos", item))
    return exploded.select(*(keep or []), (F.col("_pos") + 1).cast("int").alias(position), item)


def count_list_items(df: DataFrame, sep: str = ",", line: str = "line", out: str = "n") -> DataFrame:
    """Total list items over all lines, repeats included; 0 on empty input.

    Sums per-line item counts, so no item row is materialized.
    """
    return df.agg(F.coalesce(F.sum(F.size(list_items(line, sep))), F.lit(0)).cast("bigint").alias(out))


def _typed(value: Column, type_name: str) -> tuple[Column, Column]:
    """(typed value, ok flag) for one field. Integers must be an optional sign
    and digits only, within range; other types use a lenient cast."""
    if type_name.lower() in _INTEGER_TYPES:
        ok = F.coalesce(value.rlike(_SIGNED_DIGITS) & value.try_cast(type_name).isNotNull(), F.lit(False))
        return F.when(ok, value.try_cast(type_name)), ok
    if type_name.lower() == "string":
        return value, F.lit(True)
    return value.try_cast(type_name), value.try_cast(type_name).isNotNull()


def parse_delimited(
    lines: DataFrame,
    sep: str,
    fields: list[tuple[str, str]],
    line: str = "line",
    keep: list[str] | None = None,
    exact: bool = False,
    on_bad: str = "drop",
) -> DataFrame:
    """Typed records from delimited lines, fields taken by position.

    ``fields`` lists ``(name, type)`` in line order. A line is bad when it has
    fewer fields (or, with ``exact``, a different number) - reason
    ``fields`` - or when a field does not convert to its type - reason the
    first such field's name; extra fields are otherwise ignored.
    ``on_bad``: ``"drop"`` returns good records only, ``"keep"`` returns every
    line with a ``reason`` column (null when good) for a quarantine, and
    ``"fail"`` stops the job at the first bad line.
    """
    split = with_fields(lines, line, sep, "_fields")
    n = len(fields)
    count_bad = F.size("_fields") != n if exact else F.size("_fields") < n
    typed, checks = [], [(count_bad, "fields")]
    for i, (name, type_name) in enumerate(fields):
        value, ok = _typed(field("_fields", i), type_name)
        typed.append(value.alias(name))
        checks.append((~ok, name))
    reason = reduce(lambda acc, check: acc.when(check[0], F.lit(check[1])), checks[1:], F.when(*checks[0]))
    records = split.select(*(keep or []), *typed, reason.alias("reason"))
    if on_bad == "keep":
        return records
    if on_bad == "fail":
        failure = F.raise_error(F.concat(F.lit("invalid delimited line ("), F.col("reason"), F.lit(")")))
        records = records.where(F.when(F.col("reason").isNotNull(), failure.isNull()).otherwise(F.lit(True)))
    elif on_bad != "drop":
        raise ValueError(f"on_bad must be drop, keep or fail, not {on_bad!r}")
    return records.where(F.col("reason").isNull()).drop("reason")
