"""The command line runs a job into a new folder in the job's own layout."""

from __future__ import annotations

import datetime
import glob
import os
import tempfile

import pytest

from millrace import cli
from tests.tables import LISTEN_SCHEMA, RECORD_SCHEMA, TEXT_SCHEMA, lines_of, records_of, write_tables


def _text_lines(path):
    out = []
    for part in sorted(glob.glob(f"{path}/part-*")):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


@pytest.fixture(scope="module")
def data_dir(spark):
    files = {"a.txt": ["b a, a", ""], "c d.txt": ["a"]}
    ledger = {"expenses/2026-01/x.csv": ["empId,dept,category,expenses", "7,IT,food,10", "7,IT,food,n/a", "8,HR"]}
    return write_tables(spark, {
        "corpus_lines": (lines_of(files), TEXT_SCHEMA),
        "expense_lines": (lines_of(ledger), TEXT_SCHEMA),
    })


def test_text_job_writes_sorted_key_value_lines(spark, data_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/wc"
    cli.run_job(spark, "word_count", data_dir, out)
    assert _text_lines(out) == ["a\t3", "b\t1"]
    with pytest.raises(Exception):
        cli.run_job(spark, "word_count", data_dir, out)


def test_per_file_counts_name_word_then_file(spark, data_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/wcf"
    cli.run_job(spark, "word_count_by_file", data_dir, out)
    assert _text_lines(out) == ["a\ta.txt\t2", "a\tc d.txt\t1", "b\ta.txt\t1"]


def test_parse_job_writes_parquet_and_rejects(spark, data_dir):
    root = tempfile.mkdtemp(prefix="cli-")
    cli.run_job(spark, "parse_expenses", data_dir, f"{root}/ok", rejects=f"{root}/bad")
    ok = spark.read.parquet(f"{root}/ok").select("emp_id", "expenses").collect()
    bad = sorted(r["reason"] for r in spark.read.parquet(f"{root}/bad").collect())
    assert [tuple(r) for r in ok] == [(7, 10)]
    assert bad == ["expenses", "fields"]


def test_stream_job_continues_from_its_state(spark):
    root = tempfile.mkdtemp(prefix="cli-")
    landing, state = f"{root}/landing", f"{root}/state"
    first = spark.createDataFrame(lines_of({"a.txt": ["x y", "x"]}), TEXT_SCHEMA)
    first.coalesce(1).write.parquet(f"{landing}/part1")
    got = {r["word"]: r["n"] for r in cli.run_stream(spark, "word_count", f"{landing}/*", state).collect()}
    assert got == {"x": 2, "y": 1}
    second = spark.createDataFrame(lines_of({"b.txt": ["y z"]}), TEXT_SCHEMA)
    second.coalesce(1).write.parquet(f"{landing}/part2")
    got = {r["word"]: r["n"] for r in cli.run_stream(spark, "word_count", f"{landing}/*", state).collect()}
    assert got == {"x": 2, "y": 2, "z": 1}
    with pytest.raises(KeyError):
        cli.run_stream(spark, "no_such_stream", landing, state)


def test_listens_are_written_by_day(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/listens"
    cli.run_job(spark, "parse_listens", small_dir, out)
    days = [d for d in os.listdir(out) if d.startswith("listen_date=")]
    assert len(days) > 1
    assert spark.read.parquet(out).count() == cli.JOBS["parse_listens"](spark, small_dir).count()


#: Job, its input lines, and the exact lines it must write.
WRITTEN = {
    "word_count": ("text", ["b a, a", "B"], ["B\t1", "a\t2", "b\t1"]),
    "word_count_by_file": ("text", ["b a. a"], ["a\tf.txt\t2", "b\tf.txt\t1"]),
    "space_token_count": ("text", ["b, a", "a"], ["(a,2)", "(b,,1)"]),
    "occupation_count": ("occupations", ["Ada,Pilot", "Bo,Cook", "Cy,Cook", "Di"], ["Cook\t2", "Pilot\t1"]),
    "dna_groups": ("sequences", ["u2 ACG", "u1 ACG", "u3 A"], ["A\t[u3]", "ACG\t[u1, u2]"]),
    "staff_department_join": ("staff", ["7|Ann_Lee|d1", "8|Bo|d9"], ["7,Ann_Lee\tSales"]),
    "unique_listener_count": ("listens", ["UserId|TrackId|Shared|Radio|Skip", "9|1|0|1|0", "9|2|0|1|0", "8|2|0|0|0\r"], ["2"]),
    "employee_expense_total": ("ledger", ["empId,dept,category,expenses", "10,IT,food,5", "007,IT,food,3", "7,HR,car,4"], ["7\t7", "10\t5"]),
}


@pytest.mark.parametrize("name", sorted(n for n in cli.WRITERS if n != "parse_listens"))
def test_every_text_job_writes_exactly_these_lines(spark, name):
    kind, lines, wanted = WRITTEN[name]
    landed = datetime.datetime(2026, 1, 2)
    folder = write_tables(spark, {
        "corpus_lines": (lines_of({"f.txt": lines}), TEXT_SCHEMA),
        "expense_lines": (lines_of({"expenses/2026-01/f.csv": lines}), TEXT_SCHEMA),
        "record_lines": (records_of(kind, lines) + records_of("depts", ["d1|Sales", "d2|IT"]), RECORD_SCHEMA),
        "listen_log": ([("listens/2026-01-01/f.log", n, landed, line) for n, line in enumerate(lines)], LISTEN_SCHEMA),
    })
    cli.run_job(spark, name, folder, f"{folder}/out")
    written = _text_lines(f"{folder}/out")
    assert (sorted(written) if name == "space_token_count" else written) == wanted


@pytest.mark.parametrize("name", sorted(cli.REJECTS))
def test_every_reject_output_is_written(spark, small_dir, name):
    root = tempfile.mkdtemp(prefix="cli-")
    cli.run_job(spark, name, small_dir, f"{root}/out", rejects=f"{root}/rejects")
    written = spark.read.parquet(f"{root}/rejects")
    assert written.count() == cli.REJECTS[name](spark, small_dir).count()


def test_every_job_name_resolves_to_a_job():
    assert all(callable(job) for job in cli.JOBS.values())
    assert set(cli.WRITERS) <= set(cli.JOBS) and set(cli.REJECTS) <= set(cli.JOBS)


def test_strict_parse_fails_on_a_bad_line(spark, data_dir):
    root = tempfile.mkdtemp(prefix="cli-")
    with pytest.raises(Exception):
        cli.run_job(spark, "parse_expenses", data_dir, f"{root}/out", strict=True)
    with pytest.raises(ValueError):
        cli.run_job(spark, "word_count", data_dir, f"{root}/wc", strict=True)
