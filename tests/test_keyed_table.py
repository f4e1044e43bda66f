"""The stored keyed table: merges, untouched files and interrupted writes."""

from __future__ import annotations

import os
import tempfile

import pytest

from millrace.plans import hr
from millrace.sinks import keyed_table
from millrace.sinks import merge_latest, read_keyed_table

ROWS = "id int, v string, at int"


def _files(path: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def _held(spark, path: str, version: int | None = None) -> list[tuple]:
    return sorted((tuple(row) for row in read_keyed_table(spark, path, version).collect()), key=str)


@pytest.fixture()
def path():
    return tempfile.mkdtemp(prefix="keyed-") + "/table"


def test_only_newer_versions_replace_rows(spark, path):
    first = [(n, "first", 10) for n in range(40)] + [(3, "older", 1), (None, "nobody", 5), (50, "undated", None)]
    assert merge_latest(spark.createDataFrame(first, ROWS), path, "id", "at", buckets=8) == 1
    assert len(_held(spark, path)) == 42 and (3, "first", 10) in _held(spark, path)

    before = _files(path)
    # The same rows, older ones and equally old ones that differ change no file.
    for rows in (first, [(3, "older", 9), (50, "undated again", None)], [(3, "other", 10)], []):
        assert merge_latest(spark.createDataFrame(rows, ROWS), path, "id", "at") == 1
    assert _files(path) == before

    assert merge_latest(spark.createDataFrame([(3, "newer", 11), (50, "dated", 1), (60, "new", 0), (None, "somebody", 6)], ROWS), path, "id", "at") == 2
    now = _held(spark, path)
    assert len(now) == 43 and {(3, "newer", 11), (50, "dated", 1), (60, "new", 0), (None, "somebody", 6)} <= set(now)
    assert (3, "first", 10) in _held(spark, path, version=1)


def test_a_merge_writes_only_the_buckets_it_changes(spark, path):
    merge_latest(spark.createDataFrame([(n, "first", 1) for n in range(200)], ROWS), path, "id", "at", buckets=16)
    before = set(read_keyed_table(spark, path).inputFiles())
    merge_latest(spark.createDataFrame([(7, "second", 2)], ROWS), path, "id", "at")
    after = set(read_keyed_table(spark, path).inputFiles())
    assert len(before) == len(after) == 16 and len(before & after) == 15


def test_a_merge_cut_short_leaves_the_old_version(spark, path, monkeypatch):
    merge_latest(spark.createDataFrame([(1, "old", 1)], ROWS), path, "id", "at", buckets=2)
    newer = spark.createDataFrame([(1, "new", 2), (2, "new", 2)], ROWS)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(keyed_table, "_publish", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        merge_latest(newer, path, "id", "at")
    monkeypatch.undo()
    assert _held(spark, path) == [(1, "old", 1)]
    merge_latest(newer, path, "id", "at")
    assert _held(spark, path) == [(1, "new", 2), (2, "new", 2)]


def test_empty_and_missing_tables(spark, path):
    with pytest.raises(FileNotFoundError):
        read_keyed_table(spark, path)
    assert merge_latest(spark.createDataFrame([], ROWS), path, "id", "at") == 1
    assert read_keyed_table(spark, path).columns == ["id", "v", "at"] and _held(spark, path) == []
    merge_latest(spark.createDataFrame([(1, "a", 1)], ROWS), path, "id", "at")
    assert _held(spark, path) == [(1, "a", 1)]


def test_latest_history_versions_are_the_current_employees(spark, small_dir, odd_dir):
    """Also where an employee's latest rows share their time and differ."""
    for folder in (small_dir, odd_dir):
        current = hr.employees_current(spark, folder).drop("extracted_at")
        latest = hr.employee_history(spark, folder).where("valid_to IS NULL").select(*current.columns)
        assert current.count() == latest.count() and current.exceptAll(latest).count() == 0


def test_one_period_spelled_two_ways_is_one(spark):
    from tests.tables import write_tables

    rows = [
        (1, "07-MAR-2019", "09-MAR-2019", "A", 1), (1, "7-mar-2019", "9-Mar-2019", "B", 2),
        (2, "07-MAR-2019", "01-MAR-2019", "A", 1), (2, "7-MAR-2019", "1-MAR-2019", "A", 1),
    ]
    schema = "employee_id long, start_date string, end_date string, job_id string, department_id long"
    bad = hr.job_history_bad_periods(spark, write_tables(spark, {"job_history": (rows, schema)})).collect()
    assert [(row.employee_id, row.reason) for row in bad] == [(2, "reversed")]
