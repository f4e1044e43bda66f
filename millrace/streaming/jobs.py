"""The streaming jobs.

Each job takes a landing folder (Parquet files with the raw table's schema,
arriving over time), an output folder and a checkpoint folder. It processes
what has landed and returns the current result, read from its outputs. Run it
again with the same folders after more files land, or after a stop, and it
continues from the last committed batch. A run takes all landed files in one
batch; ``max_files`` splits a large backlog into batches of that many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.tokens import comma_free_tokens, count_words
from millrace.plans.expenses import EXPENSE_COLUMNS, classify_expense_lines
from millrace.plans.hr import merge_employees
from millrace.plans.listens import LISTEN_COLUMNS, classify_listen_lines, listen_lines
from millrace.plans.records import songs_from_lines
from millrace.sinks import read_keyed_table
from millrace.sources.schemas import EMPLOYEES, LISTEN_LOG, RECORD_LINES, TEXT_LINES
from millrace.streaming.ingest import new_lines
from millrace.streaming.keyed_log import (
    latest_of,
    read_all,
    read_runs,
    run_available,
    run_writer,
    sums_of,
    write_batch_partition,
    write_run,
)


def _stream(spark: SparkSession, landing: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(landing)


# ----------------------------------------------------------- running counts


def word_count_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Word counts kept current as text lines land; the state store holds one
    count per word and each batch records the words it changed."""
    lines = _stream(spark, landing, TEXT_LINES, max_files)
    counts = count_words(comma_free_tokens(lines))
    run_available(counts.writeStream.outputMode("update").foreachBatch(run_writer(out, latest_of(["word"]))), checkpoint)
    return read_runs(spark, out, latest_of(["word"]))


def artist_count_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Songs per trimmed artist kept current as song files land."""
    lines = _stream(spark, landing, RECORD_LINES, max_files).where(F.col("folder") == "songs")
    counts = songs_from_lines(lines).groupBy("artist").agg(F.count(F.lit(1)).alias("n"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(run_writer(out, latest_of(["artist"]))), checkpoint)
    return read_runs(spark, out, latest_of(["artist"]))


def unique_listener_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """The distinct-listener count kept current; each user is stored once as
    a state key, so restarts and repeated files never count a user twice."""
    log = _stream(spark, landing, LISTEN_LOG, max_files)
    per_user = listen_lines(log).groupBy("user_id").agg(F.count(F.lit(1)).alias("listens"))
    run_available(per_user.writeStream.outputMode("update").foreachBatch(run_writer(out, latest_of(["user_id"]))), checkpoint)
    users = read_runs(spark, out, latest_of(["user_id"]))
    return users.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def hourly_listen_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, lateness: str = "1 hour", max_files: int | None = None
) -> DataFrame:
    """Valid listens per landing hour, the hours still open included.

    An hour closes once the watermark (latest landing time minus ``lateness``)
    passes its end; rows arriving for a closed hour are dropped. Spark judges
    a row late against the watermark of the previous micro-batch, so rows in
    the batch that closes their hour still count."""
    log = _stream(spark, landing, LISTEN_LOG, max_files)
    valid = classify_listen_lines(log).where(F.col("reason").isNull())
    # Event-time watermarks need a zoned timestamp; landing times are local
    # wall-clock values, so they are converted and the window bounds converted back.
    events = valid.select(F.col("landed_at").cast("timestamp").alias("event_time"))
    hourly = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("listens"))
        .select(
            F.col("window.start").cast("timestamp_ntz").alias("window_start"),
            F.col("window.end").cast("timestamp_ntz").alias("window_end"),
            "listens",
        )
    )
    run_available(hourly.writeStream.outputMode("update").foreachBatch(run_writer(out, latest_of(["window_start", "window_end"]))), checkpoint)
    return read_runs(spark, out, latest_of(["window_start", "window_end"]))


# ---------------------------------------------------------------- ingestion


def listen_ingest_stream(
    spark: SparkSession, landing: str, table: str, quarantine: str, keys: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Land listen lines into a typed listens table exactly once.

    A (file, line) delivered twice lands once, from its earliest-landed copy;
    invalid lines go to the quarantine once each; headers are dropped.
    """

    def parsed(lines: DataFrame) -> DataFrame:
        # Only rejected lines are needed once they are parsed.
        return classify_listen_lines(lines).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))

    def land(batch: DataFrame, batch_id: int) -> None:
        classified = new_lines(batch, batch_id, keys, order_col="landed_at", parse=parsed)
        write_batch_partition(classified.where(F.col("reason").isNull()).select(*LISTEN_COLUMNS), table, batch_id)
        rejects = classified.where(F.col("reason").isNotNull() & (F.col("reason") != "header"))
        write_batch_partition(rejects.select("file_name", "line_no", "line", "reason"), quarantine, batch_id)
        classified.unpersist()

    log = _stream(spark, landing, LISTEN_LOG, max_files)
    run_available(log.writeStream.foreachBatch(land), checkpoint)
    return read_all(spark, table)


def listens_per_day_stream(
    spark: SparkSession, landing: str, out: str, keys: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Listens, distinct users and late listens per listening day, as files land.

    Each batch lands its new lines exactly once (as in the listen ingest) and
    records per (day, user) how many listens and late listens it added; the
    current result sums those increments per day.
    """

    per_user = sums_of(["listen_date", "user_id"])

    def add(batch: DataFrame, batch_id: int) -> None:
        fresh = new_lines(batch, batch_id, keys, order_col="landed_at")
        valid = classify_listen_lines(fresh).where(F.col("reason").isNull())
        late = F.to_date("landed_at") > F.date_add("listen_date", 1)
        increments = valid.groupBy("listen_date", "user_id").agg(
            F.count(F.lit(1)).alias("listens"), F.count(F.when(late, F.lit(1))).alias("late_listens")
        )
        write_run(increments, out, batch_id, per_user)
        fresh.unpersist()

    log = _stream(spark, landing, LISTEN_LOG, max_files)
    run_available(log.writeStream.foreachBatch(add), checkpoint)
    return read_runs(spark, out, per_user).groupBy("listen_date").agg(
        F.sum("listens").cast("bigint").alias("listens"),
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.sum("late_listens").cast("bigint").alias("late_listens"),
    )


def expense_ingest_stream(
    spark: SparkSession, landing: str, table: str, quarantine: str, keys: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Append valid expense records to a typed table and invalid lines to a
    quarantine, each (file, line) once."""

    def land(batch: DataFrame, batch_id: int) -> None:
        fresh = new_lines(batch, batch_id, keys)
        classified = classify_expense_lines(fresh)
        write_batch_partition(classified.where(F.col("reason").isNull()).select(*EXPENSE_COLUMNS), table, batch_id)
        rejects = classified.where(F.col("reason").isNotNull())
        write_batch_partition(rejects.select("file_name", "line_no", "line", "reason"), quarantine, batch_id)
        fresh.unpersist()

    lines = _stream(spark, landing, TEXT_LINES, max_files)
    run_available(lines.writeStream.foreachBatch(land), checkpoint)
    return read_all(spark, table)


def employee_upsert_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Apply employee extracts to the stored current-employees table as they land.

    A newer version replaces the stored one; an older one that arrives later changes
    nothing, and neither does a batch replayed after a stop.
    """
    rows = _stream(spark, landing, EMPLOYEES, max_files)
    run_available(rows.writeStream.foreachBatch(lambda batch, _: merge_employees(batch, table)), checkpoint)
    return read_keyed_table(spark, table)
