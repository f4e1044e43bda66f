"""Command line: run one job over a data folder and save its result.

    python -m millrace list
    python -m millrace run word_count --data /data/raw --out /data/out/word-count
    python -m millrace run parse_expenses --data /data/raw --out /data/out/expenses \\
        --rejects /data/out/expense-rejects
    python -m millrace stream listen_ingest --landing /data/landing/listens \\
        --state /data/state/listen-ingest

``run`` reads the tables of ``--data`` (one ``<table>.parquet`` each) and
writes the result to ``--out``, which must not exist yet. Jobs whose
original output is a text file write that text (``word<TAB>n`` lines in key
order, ``(word,n)`` lines, ``sequence<TAB>[u1, u2]`` lines, ...); every other
job writes Parquet. Jobs that parse raw lines also write the lines they set
aside, with file name, line number and reason, when ``--rejects`` is given;
``--strict`` makes a parse that supports it fail on its first invalid line.

``stream`` processes every file that has landed in ``--landing`` since the
last run and keeps its outputs, progress and checkpoint under ``--state``;
run it again with the same folders to continue where it stopped.

Under ``spark-submit`` the session takes the cluster's settings; started
with plain ``python`` it runs on ``local[*]``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import associations, corpus, expenses, hr, listens, phrases, recommendations, records
from millrace.sinks import write_partitioned
from millrace.streaming import jobs as streaming_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # free text
    "word_count": corpus.word_count,
    "word_count_keep_empty": corpus.word_count_keep_empty,
    "total_words": corpus.total_words,
    "most_frequent_word": corpus.most_frequent_word,
    "word_running_total": corpus.word_running_total,
    "word_count_by_file": corpus.word_count_by_file,
    "distinct_words_by_length": corpus.distinct_words_by_length,
    "distinct_words_by_length_rows": corpus.distinct_words_by_length_rows,
    "words_by_length": corpus.words_by_length,
    "words_by_length_counts": corpus.words_by_length_counts,
    "words_per_file": corpus.words_per_file,
    "file_keywords": corpus.file_keywords,
    "space_token_count": corpus.space_token_count,
    "matching_line_count": corpus.matching_line_count,
    "matching_lines": corpus.matching_lines,
    "read_lines_with_file": corpus.read_lines_with_file,
    "approx_top_words": corpus.approx_top_words,
    "approx_distinct_words_per_file": corpus.approx_distinct_words_per_file,
    "phrase_search": phrases.phrase_search,
    "word_associations": associations.word_associations,
    # record files
    "line_field_count_filter": records.line_field_count_filter,
    "occupation_records": records.occupation_records,
    "occupation_rejects": records.occupation_rejects,
    "occupation_count": records.occupation_count,
    "top_occupation": records.top_occupation,
    "dna_groups": records.dna_groups,
    "dna_group_members": records.dna_group_members,
    "shared_sequences": records.shared_sequences,
    "shared_sequence_users": records.shared_sequence_users,
    "near_equal_sequences": records.near_equal_sequences,
    "artist_song_count": records.artist_song_count,
    "top_artist": records.top_artist,
    "artist_song_report": records.artist_song_report,
    "titles_with_several_artists": records.titles_with_several_artists,
    "ambiguous_title_artists": records.ambiguous_title_artists,
    "total_tracks": records.total_tracks,
    "tracklist_items": records.tracklist_items,
    "tracks_listed_together": associations.tracks_listed_together,
    "staff_department_join": records.staff_department_join,
    "staff_missing_department": records.staff_missing_department,
    "staff_dept_tagged": records.staff_dept_tagged,
    # listen log
    "parse_listens": listens.parse_listens,
    "listen_rejects": listens.listen_rejects,
    "unique_listener_count": listens.unique_listener_count,
    "unique_listener_roster": listens.unique_listener_roster,
    "distinct_listeners": listens.distinct_listeners,
    "top_listeners": listens.top_listeners,
    "listener_return_by_day": listens.listener_return_by_day,
    "listens_per_track": listens.listens_per_track,
    "top_tracks": listens.top_tracks,
    "late_listen_files": listens.late_listen_files,
    "redelivered_listen_files": listens.redelivered_listen_files,
    "approx_unique_listeners": listens.approx_unique_listeners,
    "approx_listeners_per_day": listens.approx_listeners_per_day,
    "skip_model": listens.skip_model,
    "skip_model_scores": listens.skip_model_scores,
    "track_recommendations": recommendations.track_recommendations,
    # expense ledgers
    "parse_expenses": expenses.parse_expenses,
    "expense_rejects": expenses.expense_rejects,
    "drop_header_lines": expenses.drop_header_lines,
    "employee_expense_total": expenses.employee_expense_total,
    "employee_dept_expense_total": expenses.employee_dept_expense_total,
    "expense_by_department": expenses.expense_by_department,
    "expense_total_with_names": expenses.expense_total_with_names,
    "expense_unknown_employees": expenses.expense_unknown_employees,
    "approx_expense_quantiles": expenses.approx_expense_quantiles,
    "expense_monthly_totals": expenses.expense_monthly_totals,
    "repeated_expense_claims": expenses.repeated_expense_claims,
    "manager_expense_rollup": expenses.manager_expense_rollup,
    "expense_by_department_held": expenses.expense_by_department_held,
    "unusual_expenses": expenses.unusual_expenses,
    # HR schema
    "employees_current": hr.employees_current,
    "employee_history": hr.employee_history,
    "employees_per_job": hr.employees_per_job,
    "salary_by_department": hr.salary_by_department,
    "departments_without_staff": hr.departments_without_staff,
    "headcount_by_region": hr.headcount_by_region,
    "emp_details_view": hr.emp_details_view,
    "hr_load_employees": hr.hr_load_employees,
    "hr_load_job_history": hr.hr_load_job_history,
    "unconverted_hire_dates": hr.unconverted_hire_dates,
    "unconverted_job_history_dates": hr.unconverted_job_history_dates,
    "declared_width_violations": hr.declared_width_violations,
    "hr_primary_key_violations": hr.hr_primary_key_violations,
    "hr_foreign_key_violations": hr.hr_foreign_key_violations,
    "hr_constraint_summary": hr.hr_constraint_summary,
    "salary_out_of_range": hr.salary_out_of_range,
    "job_history_bad_periods": hr.job_history_bad_periods,
    "career_moves": hr.career_moves,
    "manager_levels": hr.manager_levels,
    "management_chain": hr.management_chain,
    "reports_all_levels": hr.reports_all_levels,
    "typed_hr_tables": hr.typed_hr_tables,
}

# Jobs saved in their own layout: the text of the original line-oriented
# jobs, or day partitions.
WRITERS: dict[str, Callable[[DataFrame, str], None]] = {
    "word_count": corpus.write_word_counts,
    "word_count_by_file": corpus.write_word_counts_by_file,
    "space_token_count": corpus.write_space_token_counts,
    "occupation_count": records.write_occupation_counts,
    "dna_groups": records.write_dna_groups,
    "staff_department_join": records.write_staff_departments,
    "unique_listener_count": listens.write_listener_count,
    "employee_expense_total": expenses.write_expense_totals,
    # The typed listens, one folder per listening day, so later reads of a
    # few days prune the rest.
    "parse_listens": lambda df, path: write_partitioned(df, ["listen_date"], path),
}

# Lines set aside by the parse each job starts from.
REJECTS: dict[str, Job] = {
    "hr_load_employees": hr.unconverted_hire_dates,
    "hr_load_job_history": hr.unconverted_job_history_dates,
    "occupation_count": records.occupation_rejects,
    "occupation_records": records.occupation_rejects,
    "parse_listens": listens.listen_rejects,
    "parse_expenses": expenses.expense_rejects,
    "employee_expense_total": expenses.expense_rejects,
    "employee_dept_expense_total": expenses.expense_rejects,
}


# Parses that can stop the job at the first line breaking the schema.
STRICT: dict[str, Job] = {
    "parse_expenses": lambda spark, data_dir: expenses.parse_expense_lines(
        expenses.expense_lines(spark, data_dir), strict=True
    ),
}


def run_job(
    spark: SparkSession, name: str, data_dir: str, out: str, rejects: str | None = None, strict: bool = False
) -> None:
    """Run job ``name`` over ``data_dir`` and save its result to ``out``.

    With ``strict``, a job that supports it fails on its first invalid line
    instead of setting such lines aside.
    """
    if strict and name not in STRICT:
        raise ValueError(f"{name} has no strict mode; jobs with one: {', '.join(sorted(STRICT))}")
    if rejects is not None and name not in REJECTS:
        raise ValueError(f"{name} sets no lines aside; jobs that do: {', '.join(sorted(REJECTS))}")
    result = (STRICT[name] if strict else JOBS[name])(spark, data_dir)
    writer = WRITERS.get(name)
    if writer is not None:
        writer(result, out)
    else:
        result.write.mode("errorifexists").parquet(out)
    if rejects is not None:
        REJECTS[name](spark, data_dir).write.mode("errorifexists").parquet(rejects)


def _state(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {k: f"{root}/{k}" for k in ("out", "quarantine", "keys", "checkpoint")}


# Streaming jobs: name -> job of (spark, landing folder, state folders).
STREAM_JOBS: dict[str, Callable[[SparkSession, str, dict[str, str]], DataFrame]] = {
    "word_count": lambda spark, landing, s: streaming_jobs.word_count_stream(
        spark, landing, s["out"], s["checkpoint"]),
    "artist_counts": lambda spark, landing, s: streaming_jobs.artist_count_stream(
        spark, landing, s["out"], s["checkpoint"]),
    "unique_listeners": lambda spark, landing, s: streaming_jobs.unique_listener_stream(
        spark, landing, s["out"], s["checkpoint"]),
    "listens_hourly": lambda spark, landing, s: streaming_jobs.hourly_listen_stream(
        spark, landing, s["out"], s["checkpoint"]),
    "listens_per_day": lambda spark, landing, s: streaming_jobs.listens_per_day_stream(
        spark, landing, s["out"], s["keys"], s["checkpoint"]),
    "listen_ingest": lambda spark, landing, s: streaming_jobs.listen_ingest_stream(
        spark, landing, s["out"], s["quarantine"], s["keys"], s["checkpoint"]),
    "expense_ingest": lambda spark, landing, s: streaming_jobs.expense_ingest_stream(
        spark, landing, s["out"], s["quarantine"], s["keys"], s["checkpoint"]),
    "employees_upsert": lambda spark, landing, s: streaming_jobs.employee_upsert_stream(
        spark, landing, s["out"], s["checkpoint"]),
}
STREAMS = list(STREAM_JOBS)


def run_stream(spark: SparkSession, name: str, landing: str, state: str) -> DataFrame:
    """Process what has landed for streaming job ``name``; returns its current result.

    ``state`` holds the job's outputs, landed keys, quarantine and checkpoint
    in sub-folders, so the same ``state`` resumes where the last run stopped.
    """
    return STREAM_JOBS[name](spark, landing, _state(state))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch and streaming jobs")
    run = sub.add_parser("run", help="run a batch job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    run.add_argument("--out", required=True, help="new output folder")
    run.add_argument("--rejects", help="new folder for lines set aside by the parse")
    run.add_argument("--strict", action="store_true", help="fail on the first invalid line instead")
    stream = sub.add_parser("stream", help="process newly landed files for a streaming job")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--landing", required=True, help="folder the raw Parquet files land in")
    stream.add_argument("--state", required=True, help="folder for outputs, progress and checkpoint")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("batch:  " + " ".join(sorted(JOBS)))
        print("stream: " + " ".join(STREAMS))
        return 0
    spark = SparkSession.builder.appName(f"millrace-{args.job}").getOrCreate()
    if args.command == "run":
        run_job(spark, args.job, args.data, args.out, args.rejects, args.strict)
    else:
        run_stream(spark, args.job, args.landing, args.state).show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
