"""Tokenizers and word statistics over text lines.

Three tokenizers reproduce the three line-splitting rules of the text jobs:

* :func:`comma_free_tokens` - delete commas, then cut at each space; case and
  other punctuation stay (``fish!`` and ``fish`` differ).
* :func:`alnum_tokens` - cut at each space, then keep only ASCII letters and
  digits in each piece (``naïve`` becomes ``nave``).
* :func:`space_tokens` - cut at each space only; everything stays.

All of them work on the array of pieces inside one expression and explode
once, so tokenizing is a single narrow stage; counting then uses Spark's
partial (map-side) aggregation, which keeps hot words from skewing the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import ascii_alnum, line_split, strip_trailing_cr
from millrace.session import materialize


def _pieces(line: Column) -> Column:
    return F.split(line, " ", -1)


def _non_empty(arr: Column) -> Column:
    return F.filter(arr, lambda x: x != "")


def comma_free_pieces(line: str | Column = "line", keep_empty: bool = False, lowercase: bool = False) -> Column:
    """Token array of the comma-deleting tokenizer.

    With ``keep_empty`` the empty pieces between spaces are kept (trailing
    ones are dropped, an empty line is one empty token), as the unfiltered
    line-splitting code emits them. Counting is case-sensitive unless
    ``lowercase`` folds every token to lower case first.
    """
    col = F.col(line) if isinstance(line, str) else line
    text = F.translate(strip_trailing_cr(col), ",", "")
    if lowercase:
        text = F.lower(text)
    if keep_empty:
        return line_split(text, " ")
    return _non_empty(_pieces(text))


def alnum_pieces(line: str | Column = "line", lowercase: bool = False) -> Column:
    """Token array of the alphanumeric tokenizer (empty pieces dropped);
    ``lowercase`` folds the remaining ASCII letters."""
    col = F.col(line) if isinstance(line, str) else line
    clean = (lambda x: F.lower(ascii_alnum(x))) if lowercase else ascii_alnum
    return _non_empty(F.transform(_pieces(col), clean))


def space_pieces(line: str | Column = "line", lowercase: bool = False) -> Column:
    """Token array of the space-only tokenizer (empty pieces dropped);
    ``lowercase`` folds every token to lower case."""
    col = F.col(line) if isinstance(line, str) else line
    text = strip_trailing_cr(col)
    return _non_empty(_pieces(F.lower(text) if lowercase else text))


def _explode(df: DataFrame, pieces: Column, keep: list[str]) -> DataFrame:
    return df.select(*keep, F.explode(pieces).alias("word"))


def comma_free_tokens(
    df: DataFrame, line: str = "line", keep: list[str] | None = None, keep_empty: bool = False,
    lowercase: bool = False,
) -> DataFrame:
    """One row per token: ``keep`` columns and ``word``."""
    return _explode(df, comma_free_pieces(line, keep_empty, lowercase), keep or [])


def alnum_tokens(
    df: DataFrame, line: str = "line", keep: list[str] | None = None, lowercase: bool = False
) -> DataFrame:
    return _explode(df, alnum_pieces(line, lowercase), keep or [])


def space_tokens(
    df: DataFrame, line: str = "line", keep: list[str] | None = None, lowercase: bool = False
) -> DataFrame:
    return _explode(df, space_pieces(line, lowercase), keep or [])


def count_words(tokens: DataFrame, by: list[str] | None = None, word: str = "word") -> DataFrame:
    """Occurrences per word (and per ``by`` columns): ``by..., word, n``."""
    keys = [*(by or []), word]
    return tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def total_tokens(lines: DataFrame, pieces: Column) -> DataFrame:
    """One row ``n``: the number of tokens over all lines, 0 on empty input.

    Sums per-line array sizes, so no token row is ever materialized.
    """
    return lines.agg(F.coalesce(F.sum(F.size(pieces)), F.lit(0)).cast("bigint").alias("n"))


def running_total(counts: DataFrame, key: str, n: str, out: str = "running_n") -> DataFrame:
    """Cumulative ``n`` in ascending key order (keys unique), without a global window.

    A window over all rows would move every row to one task. Instead the keys
    are dealt to ranges that hold about as many keys each, however alike the
    keys are. The running sum is taken inside each range, in parallel, and the
    total of all earlier ranges is added. There are no more ranges than shuffle
    partitions, so the table of their totals is small enough to broadcast.
    """
    # Stored, so that every key keeps its range in all that follows.
    keyed = materialize(
        counts.select(key, n).repartitionByRange(key).withColumn("_bucket", F.spark_partition_id())
    )
    in_bucket = Window.partitionBy("_bucket").orderBy(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial = keyed.withColumn("_local", F.sum(n).over(in_bucket))
    bucket_totals = keyed.groupBy("_bucket").agg(F.sum(n).alias("_bucket_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.select(
        "_bucket", F.coalesce(F.sum("_bucket_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return partial.join(F.broadcast(offsets), "_bucket").select(
        F.col(key), (F.col("_local") + F.col("_offset")).cast("bigint").alias(out)
    )
