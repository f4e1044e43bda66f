"""Sinks write what they promise and refuse to overwrite."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from millrace.operators.tokens import running_total
from millrace.sinks import write_key_value_text, write_partitioned
from pyspark.sql import Window


def _lines_in_file_order(path):
    out = []
    for part in sorted(glob.glob(f"{path}/part-*")):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_key_value_text_is_globally_ordered(spark):
    words = [f"w{i:04d}" for i in range(500)] + ["Zebra", "apple", "émile", "a\tb"]
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint").repartition(7)
    path = tempfile.mkdtemp(prefix="kv-") + "/out"
    write_key_value_text(df, ["word"], ["n"], path)
    lines = _lines_in_file_order(path)
    keys = [line.rsplit("\t", 1)[0] for line in lines]
    assert keys == sorted(words, key=lambda w: w.encode("utf-8"))
    assert "a\tb\t503" in lines
    with pytest.raises(Exception):
        write_key_value_text(df, ["word"], ["n"], path)


def test_partitioned_write_replaces_only_written_partitions(spark):
    path = tempfile.mkdtemp(prefix="parts-") + "/out"
    first = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "day string, v int")
    write_partitioned(first, ["day"], path)
    second = spark.createDataFrame([("b", 4)], "day string, v int")
    write_partitioned(second, ["day"], path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("day", "v").collect())
    assert got == [("a", 1), ("a", 2), ("b", 4)]
    assert sorted(d for d in os.listdir(path) if d.startswith("day=")) == ["day=a", "day=b"]


def test_running_total_equals_global_window(spark):
    words = ["", "a", "ab", "b", "Ä", "ä", "zz", "日本", "😀", "A"]
    counts = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n bigint")
    got = {r[0]: r[1] for r in running_total(counts, "word", "n").collect()}
    w = Window.orderBy("word").rowsBetween(Window.unboundedPreceding, 0)
    expected = {r[0]: r[1] for r in counts.select("word", F.sum("n").over(w)).collect()}
    assert got == expected


def test_partitioned_write_splits_a_hot_value(spark):
    path = tempfile.mkdtemp(prefix="parts-") + "/out"
    hot = spark.range(40_000).select(F.lit("hot").alias("day"), F.col("id").alias("v"))
    cold = spark.range(10).select(F.lit("cold").alias("day"), F.col("id").alias("v"))
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "16k")
    try:
        write_partitioned(hot.unionByName(cold).repartition(4), ["day"], path)
    finally:
        spark.conf.set(key, before)
    assert len(glob.glob(f"{path}/day=hot/*.parquet")) > 1
    assert spark.read.parquet(path).groupBy("day").count().orderBy("day").collect() == [("cold", 10), ("hot", 40_000)]
