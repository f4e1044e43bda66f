"""Jobs over free text: word counts, lengths, per-file statistics, search.

Input is ``corpus_lines`` (``file_name, line_no, line``): one row per raw
line of a folder of text files, exactly as a line reader returns it, so lines
may end in a carriage return, hold tabs, doubled spaces, emoji, or several
thousand words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions import base_name, strip_trailing_cr
from millrace.operators.keyed import collect_sorted, top_keys
from millrace.operators.lines import filter_contains
from millrace.operators.tokens import (
    alnum_tokens,
    comma_free_pieces,
    comma_free_tokens,
    count_words,
    running_total,
    space_tokens,
    total_tokens,
)
from millrace.session import materialize, new_folder_path
from millrace.sinks import write_formatted_lines, write_key_value_text
from millrace.sources import read_lines, read_table

CORPUS = "corpus_lines"
DEFAULT_NEEDLE = "ven"


def corpus(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, CORPUS, columns or ["file_name", "line_no", "line"])


# ---------------------------------------------------------------- word count


def word_counts(lines: DataFrame) -> DataFrame:
    """Case-sensitive word frequency: commas deleted, cut at spaces."""
    return count_words(comma_free_tokens(lines))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all lines: ``word, n``."""
    return word_counts(corpus(spark, data_dir, ["line"]))


WORD_TOKENS_CTE = """
tokens AS (
  SELECT unnest(string_split(replace(regexp_replace(line, '\\r$', ''), ',', ''), ' ')) AS word
  FROM corpus_lines
), words AS (SELECT word FROM tokens WHERE word <> '')
"""

WORD_COUNT_SQL = f"""
WITH {WORD_TOKENS_CTE}
SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word
"""


def word_count_of_files(spark: SparkSession, path: str) -> DataFrame:
    """The word count of a folder of plain text files."""
    return count_words(comma_free_tokens(read_lines(spark, path)))


def word_count_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count that also counts the empty word: the empty pieces between
    spaces, and a line that is empty after comma deletion."""
    lines = corpus(spark, data_dir, ["line"])
    return count_words(comma_free_tokens(lines, keep_empty=True))


WORD_COUNT_KEEP_EMPTY_SQL = """
WITH cleaned AS (
  SELECT replace(regexp_replace(line, '\\r$', ''), ',', '') AS s FROM corpus_lines
), tokens AS (
  SELECT unnest(CASE WHEN s = '' THEN [''::VARCHAR]
                     WHEN rtrim(s, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(s, ' '), ' ') END) AS word
  FROM cleaned
)
SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word
"""


def total_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens over all lines (one row, 0 on empty input)."""
    return total_tokens(corpus(spark, data_dir, ["line"]), comma_free_pieces("line"))


TOTAL_WORDS_SQL = f"""
WITH {WORD_TOKENS_CTE}
SELECT count(*)::BIGINT AS n FROM words
"""


def most_frequent_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word with the most occurrences; ties go to the smallest word."""
    return top_keys(word_count(spark, data_dir), "word", "n", 1)


MOST_FREQUENT_WORD_SQL = f"""
WITH {WORD_TOKENS_CTE}, counts AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word)
SELECT word, n FROM counts ORDER BY n DESC, word LIMIT 1
"""


def word_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word in byte order, the total count of all words up to and including it."""
    return running_total(word_count(spark, data_dir), "word", "n")


WORD_RUNNING_TOTAL_SQL = f"""
WITH {WORD_TOKENS_CTE}, counts AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word)
SELECT word, (sum(n) OVER (ORDER BY word ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
       AS running_n
FROM counts
"""


# ------------------------------------------------------------ per-file words


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each alphanumeric word in each file (by base name)."""
    lines = corpus(spark, data_dir, ["file_name", "line"]).select(
        base_name("file_name").alias("file_name"), "line"
    )
    return count_words(alnum_tokens(lines, keep=["file_name"]), by=["file_name"]).select(
        "file_name", "word", "n"
    )


def write_word_counts_by_file(counts: DataFrame, path: str) -> None:
    """Save ``word<TAB>file_name<TAB>n`` lines, ordered by word then file name."""
    write_key_value_text(counts, ["word", "file_name"], ["n"], path)


ALNUM_TOKENS_CTE = """
pieces AS (
  SELECT regexp_replace(file_name, '^.*/', '') AS file_name,
         unnest(string_split(line, ' ')) AS piece
  FROM corpus_lines
), alnum AS (
  SELECT file_name, regexp_replace(piece, '[^A-Za-z0-9]', '', 'g') AS word FROM pieces
), words AS (SELECT file_name, word FROM alnum WHERE word <> '')
"""

WORD_COUNT_BY_FILE_SQL = f"""
WITH {ALNUM_TOKENS_CTE}
SELECT file_name, word, count(*)::BIGINT AS n FROM words GROUP BY file_name, word
"""


def word_count_by_file_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-file word counts as text to a new folder and read the lines back."""
    path = new_folder_path(spark, "word-counts-by-file")
    write_word_counts_by_file(word_count_by_file(spark, data_dir), path)
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("text_line"))


WORD_COUNT_BY_FILE_TEXT_SQL = f"""
WITH {ALNUM_TOKENS_CTE}
SELECT word || chr(9) || file_name || chr(9) || count(*)::BIGINT::VARCHAR AS text_line
FROM words GROUP BY file_name, word
"""


def file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that characterise each file: frequent in it, rare in others.

    A word's score is its count in the file times the logarithm of all files
    with words over the files that hold the word. Ties go to the smaller word.
    """
    counts = materialize(word_count_by_file(spark, data_dir))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_holding"))
    files = counts.agg(F.count_distinct("file_name")).scalar()
    score = F.round(F.col("n") * F.log(files / F.col("_holding")), 6)
    order = Window.partitionBy("file_name").orderBy(F.col("score").desc(), "word")
    return (
        counts.join(holding, "word")
        .withColumn("score", score)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("file_name", "rank", "word", "n", "score")
    )


FILE_KEYWORDS_SQL = f"""
WITH {ALNUM_TOKENS_CTE}, counts AS (
  SELECT file_name, word, count(*)::BIGINT AS n FROM words GROUP BY file_name, word
), scored AS (
  SELECT file_name, word, n, round(n * ln((SELECT count(DISTINCT file_name) FROM counts)
         / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts
), ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word))::INT AS rank FROM scored
)
SELECT file_name, rank, word, n, score FROM ranked WHERE rank <= 10
"""


def distinct_words_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token length, the distinct alphanumeric words of that length, sorted."""
    tokens = alnum_tokens(corpus(spark, data_dir, ["line"]))
    with_length = tokens.select(F.length("word").alias("length"), "word")
    return collect_sorted(with_length, "length", "word", "words", distinct=True)


DISTINCT_WORDS_BY_LENGTH_SQL = f"""
WITH {ALNUM_TOKENS_CTE}
SELECT length(word)::INT AS length, list_sort(list(DISTINCT word)) AS words
FROM words GROUP BY 1
"""


def distinct_words_by_length_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row form of :func:`distinct_words_by_length`: ``length, word, n`` per
    distinct alphanumeric word, ``n`` its occurrences. No group is gathered
    into one row, so a length holding most of the vocabulary costs nothing extra."""
    counts = count_words(alnum_tokens(corpus(spark, data_dir, ["line"])))
    return counts.select(F.length("word").cast("int").alias("length"), "word", "n")


DISTINCT_WORDS_BY_LENGTH_ROWS_SQL = f"""
WITH {ALNUM_TOKENS_CTE}
SELECT length(word)::INT AS length, word, count(*)::BIGINT AS n FROM words GROUP BY word
"""


def words_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token length (in code points), every token of that length, repeats
    included, sorted by bytes."""
    counts = words_by_length_counts(spark, data_dir)
    entries = F.sort_array(F.collect_list(F.struct("word", "n")))
    expanded = F.flatten(F.transform(entries, lambda e: F.array_repeat(e["word"], e["n"].cast("int"))))
    return counts.groupBy("length").agg(expanded.alias("words"))


WORDS_BY_LENGTH_SQL = f"""
WITH {WORD_TOKENS_CTE}
SELECT length(word)::INT AS length, list_sort(list(word)) AS words FROM words GROUP BY 1
"""


def words_by_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row form of :func:`words_by_length`: ``length, word, n`` per distinct word."""
    return word_count(spark, data_dir).select(
        F.length("word").cast("int").alias("length"), "word", "n"
    )


WORDS_BY_LENGTH_COUNTS_SQL = f"""
WITH {WORD_TOKENS_CTE}
SELECT length(word)::INT AS length, word, count(*)::BIGINT AS n FROM words GROUP BY word
"""


def words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file name: its lines, its tokens and its distinct words.

    Texts are read and cut once; lines are counted from the file names alone.
    """
    lines = corpus(spark, data_dir, ["file_name"]).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    tokens = comma_free_tokens(corpus(spark, data_dir, ["file_name", "line"]), keep=["file_name"])
    words = count_words(tokens, by=["file_name"]).groupBy("file_name").agg(
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )
    return lines.join(words, "file_name", "left").fillna(0, ["tokens", "distinct_words"])


WORDS_PER_FILE_SQL = """
WITH per_file AS (
  SELECT file_name, count(*)::BIGINT AS lines FROM corpus_lines GROUP BY file_name
), tokens AS (
  SELECT file_name,
         unnest(string_split(replace(regexp_replace(line, '\\r$', ''), ',', ''), ' ')) AS word
  FROM corpus_lines
), per_file_words AS (
  SELECT file_name, count(*)::BIGINT AS tokens, count(DISTINCT word)::BIGINT AS distinct_words
  FROM tokens WHERE word <> '' GROUP BY file_name
)
SELECT p.file_name, p.lines, coalesce(w.tokens, 0)::BIGINT AS tokens,
       coalesce(w.distinct_words, 0)::BIGINT AS distinct_words
FROM per_file p LEFT JOIN per_file_words w USING (file_name)
"""


# ----------------------------------------------------- shell-style line tools


def space_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count that cuts only at spaces and keeps all punctuation."""
    return count_words(space_tokens(corpus(spark, data_dir, ["line"])))


SPACE_TOKEN_COUNT_SQL = """
WITH tokens AS (
  SELECT unnest(string_split(regexp_replace(line, '\\r$', ''), ' ')) AS word FROM corpus_lines
)
SELECT word, count(*)::BIGINT AS n FROM tokens WHERE word <> '' GROUP BY word
"""


def write_space_token_counts(counts: DataFrame, path: str) -> None:
    """Save counts as ``(word,n)`` lines, in any order."""
    write_formatted_lines(counts, "(%s,%d)", ["word", "n"], path)


def space_token_count_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the space-only word count as ``(word,n)`` lines to a new folder and read the lines back."""
    path = new_folder_path(spark, "space-token-counts")
    write_space_token_counts(space_token_count(spark, data_dir), path)
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("text_line"))


SPACE_TOKEN_COUNT_TEXT_SQL = f"""
SELECT '(' || word || ',' || n::VARCHAR || ')' AS text_line FROM ({SPACE_TOKEN_COUNT_SQL})
"""


def matching_lines(spark: SparkSession, data_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Lines holding ``needle`` as a literal, case-sensitive substring."""
    return filter_contains(corpus(spark, data_dir), needle).select("file_name", "line_no", "line")


MATCHING_LINES_SQL = """
SELECT file_name, line_no, line FROM corpus_lines WHERE contains(line, 'ven')
"""


def matching_line_count(spark: SparkSession, data_dir: str, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Number of lines holding ``needle`` (lines, not occurrences)."""
    matching = filter_contains(corpus(spark, data_dir, ["line"]), needle)
    return matching.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


MATCHING_LINE_COUNT_SQL = """
SELECT count(*)::BIGINT AS n FROM corpus_lines WHERE contains(line, 'ven')
"""


def read_lines_with_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with the base name of its file and its line number."""
    return corpus(spark, data_dir).select(
        base_name("file_name").alias("file_name"),
        "line_no",
        strip_trailing_cr("line").alias("line"),
    )


READ_LINES_WITH_FILE_SQL = """
SELECT regexp_replace(file_name, '^.*/', '') AS file_name, line_no,
       regexp_replace(line, '\\r$', '') AS line
FROM corpus_lines
"""


# ----------------------------------------------------------------- text sink


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Save word counts as ``word<TAB>n`` lines in ascending byte order of the word."""
    write_key_value_text(counts, ["word"], ["n"], path)


def write_word_counts_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word counts to a new folder and read the lines back."""
    path = new_folder_path(spark, "word-counts")
    write_word_counts(word_count(spark, data_dir), path)
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("text_line"))


WRITE_WORD_COUNTS_TEXT_SQL = f"""
WITH {WORD_TOKENS_CTE}
SELECT word || chr(9) || count(*)::BIGINT::VARCHAR AS text_line FROM words GROUP BY word
"""


# ------------------------------------------------------------------ sketches


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """The most frequent words, found with bounded memory.

    A frequent-items summary (at most ``1/support`` counters per task, merged
    across tasks) keeps every word whose count exceeds ``support`` of all
    tokens, possibly with a few others. Those candidates - at most
    ``1/support`` words, so the broadcast is bounded by construction - are
    then counted exactly in a second pass, together with all other tokens.
    Candidates with at most a tenth of ``support`` of all tokens are left out.
    Rows: ``word, n_est``.
    """
    tokens = comma_free_tokens(corpus(spark, data_dir, ["line"]))
    candidates = tokens.stat.freqItems(["word"], support).select(
        F.explode("word_freqItems").alias("candidate")
    )
    marked = tokens.join(F.broadcast(candidates), F.col("word") == F.col("candidate"), "left")
    # One row per candidate and one, with a null candidate, for all other tokens.
    counts = marked.groupBy(F.col("candidate").alias("word")).agg(F.count(F.lit(1)).alias("n_est"))
    total = F.sum("n_est").over(Window.partitionBy())
    frequent = counts.withColumn("_total", total).where(
        F.col("word").isNotNull() & (F.col("n_est") > F.col("_total") * (support / 10))
    )
    limit = int(round(1 / support))
    return frequent.drop("_total").orderBy(F.col("n_est").desc(), F.col("word")).limit(limit)


def approx_distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per file with a theta sketch per file.

    The sketch keeps at most 4096 hashes per file, is exact below that and
    merges across tasks, so a file with a third of all lines costs no more
    memory than a small one.
    """
    lines = corpus(spark, data_dir, ["file_name", "line"])
    # explode_outer keeps files without any token, which estimate 0.
    tokens = lines.select("file_name", F.explode_outer(comma_free_pieces("line")).alias("word"))
    return tokens.groupBy("file_name").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("word")).cast("bigint").alias("distinct_est")
    )
