"""What occurs together: tracks in the same lists, and words side by side."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.lines import list_items
from millrace.operators.tokens import comma_free_pieces
from millrace.plans.corpus import corpus
from millrace.plans.records import record_files
from millrace.session import materialize

#: Lists that one task turns into prefix trees, and how many trees there are for them.
LISTS_PER_TASK = 10_000
TREES_PER_TASK = 10


def frequent_sets(lists: DataFrame, items: str, least: int) -> DataFrame:
    """``items, lists``: every set of items, single ones included, that at least ``least`` lists hold as a whole.

    Lists and trees are dealt out by the number of lists, so a task's memory doesn't grow
    with them, however few files they come from.
    """
    count = lists.count()
    if count < least:
        return lists.select(items, F.lit(0).cast("long").alias("lists")).where(F.lit(False))
    tasks = -(-count // LISTS_PER_TASK)
    # The support is a share; half a list less keeps rounding from asking for one list more.
    model = FPGrowth(itemsCol=items, minSupport=(least - 0.5) / count, numPartitions=TREES_PER_TASK * tasks).fit(lists.repartition(tasks))
    return model.freqItemsets.select(F.array_sort("items").alias(items), F.col("freq").alias("lists"))


def tracks_listed_together(spark: SparkSession, data_dir: str, least_lists: int = 2, one_in: int = 10_000) -> DataFrame:
    """Sets of tracks that share lists, and how strongly the others of a set suggest each of its tracks.

    A set counts if at least ``least_lists`` lists, and at least one in ``one_in`` of all
    lists, hold all its tracks. ``confidence`` is the share of the lists with ``titles``
    that also hold ``then_title``; ``lift`` compares it with the share of all lists.
    """
    found = F.array_distinct(list_items())
    lists = materialize(record_files(spark, data_dir, "tracklists").select(found.alias("tracks")).where(F.size("tracks") > 0))
    total = lists.count()
    sets = materialize(frequent_sets(lists, "tracks", max(least_lists, -(-total // one_in))))
    joined = sets.select(F.array_join("tracks", ",").alias("titles"), F.col("lists").alias("with_titles"))
    single = sets.where(F.size("tracks") == 1).select(F.col("tracks")[0].alias("then_title"), F.col("lists").alias("with_then"))
    rules = sets.where(F.size("tracks") > 1).select("tracks", "lists", F.explode("tracks").alias("then_title"))
    rest = F.array_join(F.array_remove("tracks", F.col("then_title")), ",")
    confidence = F.col("lists") / F.col("with_titles")
    return (
        rules.withColumn("titles", rest)
        .join(joined, "titles")
        .join(single, "then_title")
        .select("titles", "then_title", "lists", confidence.alias("confidence"), (confidence / (F.col("with_then") / total)).alias("lift"))
    )


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def word_associations(spark: SparkSession, data_dir: str, least: int = 2, least_score: float = 10.83) -> DataFrame:
    """Neighbouring words that stand side by side far more often than their single counts explain.

    ``score`` is the log-likelihood ratio of the pair against chance; 10.83 is reached by
    chance in one case of a thousand. Pairs are counted before anything is joined, so a
    frequent word weighs no more than its different neighbours.
    """
    words = comma_free_pieces()
    neighbours = F.arrays_zip(F.slice("words", F.lit(1), F.size("words") - 1).alias("first"), F.slice("words", 2, F.size("words")).alias("second"))
    lines = corpus(spark, data_dir, ["line"]).select(words.alias("words")).where(F.size("words") > 1)
    pairs = materialize(
        lines.select(F.explode(neighbours).alias("pair")).groupBy("pair.first", "pair.second").agg(F.count(F.lit(1)).alias("n"))
    )
    begin = pairs.groupBy("first").agg(F.sum("n").alias("r"))
    end = pairs.groupBy("second").agg(F.sum("n").alias("c"))
    total = pairs.agg(F.sum("n")).first()[0] or 0

    n, r, c = F.col("n"), F.col("r"), F.col("c")
    all_pairs = F.lit(float(total))
    score = 2 * (
        _surprise(n, r * (c / all_pairs))
        + _surprise(r - n, r * ((total - c) / all_pairs))
        + _surprise(c - n, (total - r) * (c / all_pairs))
        + _surprise(total - r - c + n, (total - r) * ((total - c) / all_pairs))
    )
    exact = "decimal(19,0)"
    return (
        pairs.where(n >= least)
        .join(begin, "first")
        .join(end, "second")
        .where(n.cast(exact) * F.lit(total).cast(exact) > r.cast(exact) * c.cast(exact))
        .select("first", "second", "n", score.alias("score"))
        .where(F.col("score") >= least_score)
    )


WORD_ASSOCIATIONS_SQL = r"""
WITH cut AS (
  SELECT list_filter(string_split(replace(regexp_replace(line, '\r$', ''), ',', ''), ' '), lambda x: x <> '') AS w FROM corpus_lines
), pairs AS (
  SELECT w[i] AS first, w[i + 1] AS second, count(*)::BIGINT AS n
  FROM (SELECT w, unnest(range(1, len(w))) AS i FROM cut) GROUP BY ALL
), counted AS (
  SELECT first, second, n, sum(n) OVER (PARTITION BY first) AS r, sum(n) OVER (PARTITION BY second) AS c,
         sum(n) OVER () AS t
  FROM pairs
), scored AS (
  SELECT first, second, n, r, c, t, 2 * (
    n * ln(n / (r * (c / t)))
    + CASE WHEN r > n THEN (r - n) * ln((r - n) / (r * ((t - c) / t))) ELSE 0 END
    + CASE WHEN c > n THEN (c - n) * ln((c - n) / ((t - r) * (c / t))) ELSE 0 END
    + CASE WHEN t - r - c + n > 0 THEN (t - r - c + n) * ln((t - r - c + n) / ((t - r) * ((t - c) / t))) ELSE 0 END
  ) AS score
  FROM counted WHERE n >= 2
)
SELECT first, second, n, score FROM scored WHERE n * t > r * c AND score >= 10.83
"""
