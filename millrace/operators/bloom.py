"""Blocked Bloom filters as tables, built and tested with built-in functions.

A filter is a table of blocks of four 64-bit words. A key belongs to one block and
sets one bit in each of its words, so a test reads a single row. A key that was
added always passes; others pass rarely, and an exact join must follow to remove them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 4
_KEYS_PER_BLOCK = 16
#: A filter has this many blocks at most, 12 MB of numbers. Beyond four million keys
#: it fills up more, which lets more strangers pass.
MOST_BLOCKS = 1 << 18


def blocks_for(keys: int) -> int:
    """The number of blocks, a power of two, for about 16 bits per key."""
    return min(MOST_BLOCKS, 1 << max(0, (keys - 1) // _KEYS_PER_BLOCK).bit_length())


def _bits(columns: list[str]) -> list[Column]:
    chosen = F.xxhash64(*columns, F.lit(1))
    places = [F.shiftrightunsigned(chosen, 6 * word).bitwiseAND(F.lit(63)).cast("int") for word in range(_WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def bloom_filter(keys: DataFrame, columns: list[str], blocks: int) -> DataFrame:
    """``blocks, block, word0 .. word3``: the filter of the ``columns`` of ``keys``."""
    block = F.pmod(F.xxhash64(*columns), F.lit(blocks)).alias("block")
    words = [F.bit_or(bit).alias(f"word{word}") for word, bit in enumerate(_bits(columns))]
    return keys.groupBy(block).agg(*words).select(F.lit(blocks).alias("blocks"), "block", *(f"word{word}" for word in range(_WORDS)))


def possible_members(lookups: DataFrame, filters: DataFrame, columns: list[str], sizes: list[int]) -> DataFrame:
    """``lookups`` joined with each filter that may hold its ``columns``.

    ``filters`` are one or more filters, told apart by further columns, which the
    result keeps; ``sizes`` lists their different numbers of blocks. Mark
    ``filters`` for broadcast where their total size is bounded.
    """
    held = [F.col(f"word{word}").bitwiseAND(bit) != 0 for word, bit in enumerate(_bits(columns))]
    sized = lookups.withColumn("blocks", F.explode(F.array(*map(F.lit, sizes))))
    return (
        sized.withColumn("block", F.pmod(F.xxhash64(*columns), F.col("blocks")))
        .join(filters, ["blocks", "block"])
        .where(reduce(Column.__and__, held))
        .drop("blocks", "block", *(f"word{word}" for word in range(_WORDS)))
    )
