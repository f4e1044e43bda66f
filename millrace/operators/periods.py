"""Checks over date periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlapping_periods(periods: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Flag each period ``[start, end]`` (days included, ``start <= end``) that
    shares a day with another period of the same key. Adds boolean ``overlaps``;
    a period with a null start or key overlaps nothing.

    Only the days on which a key's periods start are compared, never the
    periods themselves:

    * two periods starting on the same day always share that day;
    * a period overlaps one that starts earlier iff the latest end among
      periods starting on earlier days is on or after its start;
    * it overlaps one that starts later iff the next start day of its key is
      on or before its end.

    So the periods are reduced to one row per (key, start day) with the
    latest end and the number of periods, the ordered comparison runs over
    those rows - a key's distinct start days, bounded by the calendar however
    many periods one key holds - and the result is joined back. There is no
    pairwise comparison and no sort of a key's periods in one task.
    """
    days = periods.groupBy(key, start).agg(
        F.max(end).alias("_day_end"), F.count(F.lit(1)).alias("_day_periods")
    )
    by_day = Window.partitionBy(key).orderBy(start)
    days = days.select(
        key,
        start,
        "_day_periods",
        F.max("_day_end").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier_end"),
        F.lead(start).over(by_day).alias("_next_start"),
    )
    overlaps = F.coalesce(
        (F.col("_day_periods") > 1)
        | F.coalesce(F.col(start) <= F.col("_earlier_end"), F.lit(False))
        | F.coalesce(F.col("_next_start") <= F.col(end), F.lit(False)),
        F.lit(False),
    )
    # A left join keeps periods with a null key or start; they overlap nothing.
    joined = periods.join(days, [key, start], "left")
    return joined.select(*periods.columns, overlaps.alias("overlaps"))
