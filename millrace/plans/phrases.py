"""Phrase search by a stored index of all words with their places.

The index holds a row for every word of every line. It is partitioned by a hash of
the word and sorted by word, so a search reads the partitions of its own words
only, and in them the stretches where these words stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.keyed import dealt_by
from millrace.operators.tokens import alnum_pieces
from millrace.plans.corpus import corpus
from millrace.session import new_folder_path

PHRASES = ["ta en", "ta en lo", "sa mun"]
PARTITIONS = 64
_INDEX = "word string, file_name string, line_no bigint, position int, bucket int"


def _bucket():
    return F.pmod(F.xxhash64("word"), F.lit(PARTITIONS)).cast("int").alias("bucket")


def write_word_index(lines: DataFrame, path: str) -> None:
    """Store ``word, file_name, line_no, position`` of all words of ``lines`` in a new folder.

    Words are cut at spaces and keep only ASCII letters and digits; positions count from 1.
    """
    words = lines.select("file_name", "line_no", F.posexplode(alnum_pieces()).alias("position", "word"))
    (
        words.select("word", "file_name", "line_no", (F.col("position") + 1).cast("int").alias("position"), _bucket())
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", "word", "file_name", "line_no")
        .write.partitionBy("bucket")
        .parquet(path)
    )


def search_phrases(spark: SparkSession, path: str, phrases: list[str]) -> DataFrame:
    """``phrase, file_name, line_no, position`` of every place where a phrase stands within a line.

    Every posting of a phrase's word tells where the phrase would begin; it stands
    where all its words agree. Case matters and words are whole.
    """
    wanted = spark.createDataFrame(
        [(phrase, place, word, len(phrase.split())) for phrase in set(phrases) for place, word in enumerate(phrase.split())],
        "phrase string, place int, word string, words int",
    )
    asked = wanted.select("word", _bucket()).distinct().collect()
    postings = spark.read.schema(_INDEX).parquet(path).where(
        F.col("bucket").isin([row.bucket for row in asked]) & F.col("word").isin([row.word for row in asked])
    )
    return (
        dealt_by(postings.join(F.broadcast(wanted), "word"), "file_name", "line_no")
        .groupBy("phrase", "file_name", "line_no", (F.col("position") - F.col("place")).alias("position"), "words")
        .agg(F.count_distinct("place").alias("found"))
        .where(F.col("found") == F.col("words"))
        .select("phrase", "file_name", "line_no", "position")
    )


def phrase_search(spark: SparkSession, data_dir: str, phrases: list[str] = PHRASES, index: str | None = None) -> DataFrame:
    """Where the ``phrases`` stand in the text files.

    Without the folder of an ``index`` written before, a new one is written first.
    """
    if index is None:
        index = new_folder_path(spark, "word-index")
        write_word_index(corpus(spark, data_dir, ["file_name", "line_no", "line"]), index)
    return search_phrases(spark, index, phrases)


PHRASE_SEARCH_SQL = """
WITH cut AS (
  SELECT file_name, line_no, list_filter(list_transform(string_split(line, ' '),
         lambda x: regexp_replace(x, '[^A-Za-z0-9]', '', 'g')), lambda x: x <> '') AS w
  FROM corpus_lines
), places AS (SELECT file_name, line_no, w, unnest(range(1, len(w) + 1)) AS position FROM cut),
phrases AS (SELECT unnest(['ta en', 'ta en lo', 'sa mun']) AS phrase)
SELECT DISTINCT phrase, file_name, line_no, position::INT AS position
FROM places, phrases
WHERE list_slice(w, position, position + len(string_split(phrase, ' ')) - 1) = string_split(phrase, ' ')
"""
