"""Mix sources to target weights by raking.

Token counts are gathered per cell of source, language and topic. Iterative
proportional fitting then scales the cells until the token shares of every
source, language and topic meet their targets at once. The ratio of a cell's
fitted to its observed tokens, scaled to the wanted size of the sample, gives
how often its documents are expected in the sample.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.llm.texts import free_name, small_or_shuffled
from millrace.session import materialize

MARGINS = ("source", "lang", "topic")


def topic_of(text: Column) -> Column:
    """A coarse topic from a text's form, for tables that carry none.

    One of "table" (columns set apart by bars), "notice" (licence lines),
    "code-like" (over one sign in eight characters), "prose" and, without any
    letter, "empty".
    """
    size = F.length(text)
    bars = size - F.length(F.replace(text, F.lit("|"), F.lit("")))
    signs = F.regexp_count(text, F.lit(r"[!#$%&*<>=+{}\[\]\\^~@]"))
    return (
        F.when(text.isNull() | ~text.rlike(r"\p{L}"), "empty")
        .when(bars / size > 0.02, "table")
        .when(F.contains(F.lower(text), F.lit("licensed under")) | F.contains(F.lower(text), F.lit("all rights reserved")), "notice")
        .when(signs / size > 0.125, "code-like")
        .otherwise("prose")
    )


def word_tokens(text: Column) -> Column:
    """Number of words, as the weight of a text; null and blank texts weigh 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def tempered_targets(cells: DataFrame, margin: str, exponent: float, most_boost: float) -> DataFrame:
    """(margin, target): token shares to the power of ``exponent``, scaled to add up to 1.

    An exponent under 1 lifts small values and lowers large ones, but no value
    is lifted to more than ``most_boost`` times its share before the scaling.
    """
    shares = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    total = shares.agg(F.sum("tokens")).first()[0] or 1
    shares = shares.withColumn("share", F.col("tokens") / total)
    power = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    lifted = shares.withColumn(
        "target", F.least(F.pow("share", F.lit(exponent)) / power, most_boost * F.col("share"))
    )
    scale = lifted.agg(F.sum("target")).first()[0] or 1.0
    return lifted.select(margin, (F.col("target") / scale).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], sweeps: int = 40, tolerance: float = 1e-4) -> DataFrame:
    """``cells`` (margins, tokens) with ``fitted``, tokens scaled to all target shares.

    Every sweep scales the cells to one margin after the other and is written to
    the shared folder. It ends when no margin is off by more than ``tolerance``
    of all tokens. Where targets contradict each other over the filled cells,
    the last sweep's weights stand.
    """
    fitted = materialize(cells.where(F.col("tokens") > 0).withColumn("fitted", F.col("tokens").cast("double")))
    total = fitted.agg(F.sum("fitted")).first()[0]
    if not total:
        return cells.withColumn("fitted", F.lit(0.0))
    for _ in range(sweeps):
        off = F.lit(0.0)
        for margin, wanted in targets.items():
            sums = fitted.groupBy(margin).agg(F.sum("fitted").alias("_sum"))
            scale = sums.withColumnRenamed(margin, "_value").join(
                wanted.withColumnRenamed(margin, "_wanted"), F.col("_value").eqNullSafe(F.col("_wanted"))
            ).select("_value", (F.col("target") * total / F.col("_sum")).alias("_scale"), (F.col("target") - F.col("_sum") / total).alias("_off"))
            fitted = fitted.join(scale, F.col(margin).eqNullSafe(F.col("_value"))).withColumn("fitted", F.col("fitted") * F.col("_scale"))
            off = F.greatest(off, F.abs("_off"))
            fitted = fitted.withColumn("_worst", off).drop("_value", "_scale", "_off")
            off = F.col("_worst")
        fitted = materialize(fitted)
        worst = fitted.agg(F.max("_worst")).first()[0]
        fitted = fitted.drop("_worst")
        if worst <= tolerance:
            break
    return fitted


def mix(
    documents: DataFrame,
    topic: Column | None = None,
    exponents: dict[str, float] | None = None,
    most_boost: float = 1.5,
    seed: int = 17,
    total_tokens: float | None = None,
) -> DataFrame:
    """``documents`` with ``topic``, ``tokens``, ``probability``, ``copies`` and ``sampled``.

    Columns of these names are replaced, all others stay.
    The targets of source, lang and topic are their tempered token shares.
    The expected sample meets all of them and holds ``total_tokens``, by default
    as many as the documents. A document's expected count is its cell's fitted
    over observed tokens at that size. ``copies`` is how often the document
    stands in the sample: the count's whole part, and one more if a hash of id
    and text falls under its fraction, which is the same in every run and alike
    for repeated rows. ``probability`` is the chance of at least one copy, and
    ``sampled`` tells whether there is one. Null sources and languages count as
    values of their own; texts without words carry no tokens and get no copies.
    """
    exponents = exponents or {"source": 0.7, "lang": 0.7, "topic": 0.8}
    weighed = documents.withColumns(
        {"topic": topic if topic is not None else topic_of(F.col("text")), "tokens": word_tokens(F.col("text"))}
    )
    cells = materialize(weighed.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    targets = {margin: materialize(tempered_targets(cells, margin, exponents[margin], most_boost)) for margin in MARGINS}
    fitted = rake(cells, targets)
    size = fitted.agg(F.sum("fitted")).first()[0] or 1.0
    count = F.col("fitted") / F.col("tokens") * ((size if total_tokens is None else total_tokens) / size)
    cell = free_name(documents, "_cell")
    counts = small_or_shuffled(fitted.where("tokens > 0").select(F.struct(*MARGINS, count.alias("count")).alias(cell)), F.lit(16))
    same_cell = reduce(Column.__and__, (F.col(margin).eqNullSafe(F.col(f"{cell}.{margin}")) for margin in MARGINS))
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    expected = F.when(F.col("tokens") > 0, F.col(f"{cell}.count")).otherwise(0.0)
    return (
        weighed.join(counts, same_cell, "left")
        .withColumn("probability", F.least(expected, F.lit(1.0)))
        .withColumn("copies", (F.floor(expected) + (draw < expected - F.floor(expected)).cast("int")).cast("int"))
        .withColumn("sampled", F.col("copies") > 0)
        .drop(cell)
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability of every document, and how often it is in the sample."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return mix(documents).select("doc_id", "source", "lang", "topic", "tokens", "probability", "copies", "sampled")
