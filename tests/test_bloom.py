"""Bloom filters: members always pass, strangers rarely."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.operators.bloom import MOST_BLOCKS, blocks_for, bloom_filter, possible_members


def test_members_pass_and_most_strangers_do_not(spark):
    names = spark.range(6000).select(F.concat(F.lit("n"), "id").alias("name"), (F.col("id") % 3).alias("part"))
    groups = [names.where(f"part = {part}") for part in range(2)]
    sizes = [64, 128]
    filters = None
    for part, (group, size) in enumerate(zip(groups, sizes)):
        one = bloom_filter(group, ["name"], size).withColumn("of_part", F.lit(part))
        filters = one if filters is None else filters.union(one)
    found = possible_members(names, filters, ["name"], sizes)
    assert found.where("part = of_part").count() == 4000
    assert found.where("part != of_part").count() < 600
    assert found.columns == ["name", "part", "of_part"]


def test_the_number_of_blocks_is_bounded():
    assert [blocks_for(keys) for keys in (0, 1, 16, 17, 33, 10**12)] == [1, 1, 1, 2, 4, MOST_BLOCKS]
