"""Field splitting, parsing and cleaning expressions for raw text lines.

All helpers return :class:`~pyspark.sql.Column` expressions built from Spark
SQL built-ins, so they stay inside whole-stage code generation. A null input
gives a null output throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Characters removed by a Java-style trim(): every code point up to U+0020
# (space, tab, carriage return, line feed and the other control characters).
_CONTROL_OR_SPACE = "[\\x00-\\x20]"

# Stands for a separator of several characters; no text holds this noncharacter.
_SEPARATOR = "\uffff"

# Whole-string shapes used by the strict parsers; unlike $, \z does not match before a final line break.
_SIGNED_DIGITS = "^[+-]?[0-9]+\\z"
_DIGITS = "^[0-9]+\\z"
_DAY_MON_YEAR = "^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}\\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(c: ColumnOrName) -> Column:
    """Remove one carriage return at the end of a line, as a line reader does."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def line_split(c: ColumnOrName, sep: str) -> Column:
    """Cut a line at every ``sep`` with Java ``String.split`` semantics.

    Inner empty fields are kept, trailing empty fields are dropped, an empty
    line is one empty field and a line made only of separators has no fields.
    ``sep`` is a literal string, never a pattern.
    """
    c = _col(c)
    if len(sep) > 1:
        c, sep = F.replace(c, F.lit(sep), F.lit(_SEPARATOR)), _SEPARATOR
    trimmed = F.rtrim(c, F.lit(sep))
    quoted = "\\Q" + sep + "\\E"
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", empty)
        .otherwise(F.split(trimmed, quoted, -1))
    )


def field_count(c: ColumnOrName, sep: str) -> Column:
    """Number of fields of a line under :func:`line_split`."""
    return F.size(line_split(c, sep))


def field(fields: ColumnOrName, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when absent."""
    return F.get(_col(fields), index)


def first_field(c: ColumnOrName, sep: str) -> Column:
    """Text before the first ``sep`` (the whole line when there is none).

    Equal to field 0 of :func:`line_split` whenever the line has a field, and
    cheaper, because no array is built.
    """
    return F.substring_index(_col(c), sep, 1)


def is_int32_text(c: ColumnOrName) -> Column:
    """True when the text is a Java ``int``: optional sign, ASCII digits only,
    no spaces, within -2147483648..2147483647."""
    c = _col(c)
    return F.coalesce(c.rlike(_SIGNED_DIGITS) & c.try_cast("int").isNotNull(), F.lit(False))


def to_int32(c: ColumnOrName) -> Column:
    """The integer value of text accepted by :func:`is_int32_text`, else null."""
    c = _col(c)
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("int"))


def is_digits(c: ColumnOrName) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(_col(c).rlike(_DIGITS), F.lit(False))


def control_trim(c: ColumnOrName) -> Column:
    """Java ``String.trim()``: strip every leading and trailing character up to
    U+0020. Plain SQL ``trim`` only removes spaces."""
    pattern = f"^{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+\\z"
    return F.regexp_replace(_col(c), pattern, "")


def base_name(c: ColumnOrName) -> Column:
    """Text after the last ``/`` of a path, taken literally."""
    return F.substring_index(_col(c), "/", -1)


def ascii_alnum(c: ColumnOrName) -> Column:
    """Delete every character that is not an ASCII letter or digit."""
    return F.regexp_replace(_col(c), "[^A-Za-z0-9]", "")


def day_month_year_date(c: ColumnOrName) -> Column:
    """Parse ``DD-MON-YYYY`` text (``17-JUN-1987``, month in any case, one- or
    two-digit day) into a date; anything else, and impossible days such as
    ``31-FEB-2011``, gives null."""
    c = _col(c)
    return F.when(c.rlike(_DAY_MON_YEAR), F.try_to_date(c, "d-MMM-yyyy"))
