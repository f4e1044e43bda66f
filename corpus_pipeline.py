"""The corpus pipeline: from raw documents to a clean, mixed training sample.

Every stage takes the session, the documents that the stage before it kept and
the data folder, and returns documents with the same columns. The last one adds
each document's topic, words, sampling probability and number of copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.decontamination import drop_contaminated
from millrace.llm.mixing import mix
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.personal_data import mask_personal_data
from millrace.llm.texts import free_name
from millrace.llm.toxicity import learn_from_tables, with_toxicity
from millrace.session import new_folder_path


def reject_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity is 0.5 or more."""
    toxicity = free_name(documents, "_toxicity")
    scored = with_toxicity(documents, learn_from_tables(spark, data_dir), column=toxicity)
    return scored.where(F.col(toxicity) < 0.5).drop(toxicity)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group: four-word shingles, four bits."""
    return drop_near_duplicates(documents, shingle_words=4, max_bits=4)


def remove_benchmark_leaks(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return drop_contaminated(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_people(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    return mask_personal_data(documents).withColumn("n_chars", F.length("text").cast("long"))


def sample_to_targets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares.

    A document stands in one row; ``copies`` is how often it counts.
    """
    return mix(documents).where("sampled").drop("sampled")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("personal data", mask_people),
    ("mixing", sample_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written to the shared folder and read again."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_folder_path(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, documents, data_dir).write.parquet(folder)
        documents = spark.read.parquet(folder)
    return documents
