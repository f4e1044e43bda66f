"""Frequent sets of tracks against a count of all sets, and scores that need no table."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from millrace.operators import keyed
from millrace.operators.quantiles import exact_quantiles
from millrace.plans import associations, expenses, phrases
from tests.tables import RECORD_SCHEMA, TEXT_SCHEMA, lines_of, records_of, write_tables


def _direct(lines: list[str], least: int) -> dict[tuple[str, str], tuple]:
    lists = [set(filter(None, line.split(","))) for line in lines]
    lists = [held for held in lists if held]
    counts = Counter(part for held in lists for size in range(1, len(held) + 1) for part in combinations(sorted(held), size))
    rules = {}
    for tracks, n in counts.items():
        if len(tracks) > 1 and n >= least:
            for then in tracks:
                rest = tuple(track for track in tracks if track != then)
                confidence = n / counts[rest]
                rules[",".join(rest), then] = (n, confidence, confidence / (counts[then,] / len(lists)))
    return rules


def test_rules_equal_a_count_of_all_sets(spark):
    lines = ["a,b,c", "c,b,,a,a", "b,a", "a", "", ",,", " ,b", " ,b,d", "d,e", "e,d,B"]
    folder = write_tables(spark, {"record_lines": (records_of("tracklists", lines), RECORD_SCHEMA)})
    for least in (1, 2, 3):
        found = associations.tracks_listed_together(spark, folder, least_lists=least).collect()
        wanted = _direct(lines, least)
        assert {(row.titles, row.then_title) for row in found} == set(wanted) and len(found) == len(wanted)
        for row in found:
            assert (row.lists, row.confidence, row.lift) == pytest.approx(wanted[row.titles, row.then_title])


def test_given_track_lists(spark, small_dir):
    lines = [row.line for row in spark.read.parquet(f"{small_dir}/record_lines.parquet").where("folder = 'tracklists'").collect()]
    pairs = Counter(pair for line in lines for pair in combinations(sorted(set(filter(None, line.split(",")))), 2))
    found = associations.tracks_listed_together(spark, small_dir).collect()
    in_pairs = {(row.titles, row.then_title): row.lists for row in found if "," not in row.titles and row.titles < row.then_title}
    assert in_pairs == {pair: n for pair, n in pairs.items() if n >= 2}


def test_lists_of_one_file_are_shared_out(spark):
    lists = spark.range(0, 25_000, 1, 1).selectExpr("array(concat('a', id % 50), concat('b', id % 50), concat('c', id)) AS tracks")
    sets = associations.frequent_sets(lists, "tracks", 100)
    assert sets.rdd.getNumPartitions() >= 3
    pairs = {tuple(row.tracks): row.lists for row in sets.collect() if len(row.tracks) > 1}
    assert pairs == {(f"a{n}", f"b{n}"): 500 for n in range(50)}


def test_no_lists_and_no_words(spark):
    folder = write_tables(spark, {"record_lines": ([], RECORD_SCHEMA), "corpus_lines": ([], TEXT_SCHEMA)})
    assert associations.tracks_listed_together(spark, folder).count() == 0
    assert associations.word_associations(spark, folder).count() == 0
    assert phrases.phrase_search(spark, folder).count() == 0


def test_a_phrase_reads_only_the_partitions_of_its_words(spark):
    lines = lines_of({"a.txt": ["one, two - three one two", "Two one"] + [f"w{n} x{n}" for n in range(300)], "b.txt": ["two three"]})
    folder = write_tables(spark, {"corpus_lines": (lines, TEXT_SCHEMA)})
    index = f"{folder}/index"
    phrases.write_word_index(spark.read.parquet(f"{folder}/corpus_lines.parquet"), index)
    found = phrases.search_phrases(spark, index, ["one two", "two three", "one one", "three"])
    assert sorted(map(tuple, found.collect())) == [
        ("one two", "a.txt", 1, 1), ("one two", "a.txt", 1, 4), ("three", "a.txt", 1, 3), ("three", "b.txt", 1, 2),
        ("two three", "a.txt", 1, 2), ("two three", "b.txt", 1, 1),
    ]
    plan = phrases.search_phrases(spark, index, ["one two"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan and "In(word, [" in plan


def test_quantiles_of_a_wide_group(spark):
    values = [(group, value) for group, size in (("hot", 999), ("few", 3), (None, 2)) for value in (n * 7_919_113 % 4_294_967_296 - 2**31 for n in range(size))]
    found = exact_quantiles(spark.createDataFrame([*values, ("none", None)], "g string, v int"), "g", "v", 4, {"q1": 1, "q4": 4})
    for row in found.collect():
        held = sorted(value for group, value in values if group == row.g)
        assert (row.q1, row.q4) == (held[-(-len(held) // 4) - 1], held[-1])
    assert found.count() == 3


def test_expenses_follow_an_employee_who_changes_departments(spark):
    periods = [
        (7, "15-JAN-2025", "31-JAN-2026", "J", 10), (7, "01-FEB-2026", "28-FEB-2026", "J", 20), (7, "01-FEB-2026", "28-FEB-2026", "J", 20),
        (7, "05-MAR-2026", "01-APR-2026", "J", 30), (7, "01-APR-2026", None, "J", 40), (7, "01-JAN-2026", "31-DEC-2026", "J", None),
    ]
    ledgers = {f"expenses/2026-0{month}/x.csv": ["empId,dept,category,expenses", f"7,IT,food,{10**month}", "8,IT,food,1"] for month in range(1, 6)}
    folder = write_tables(spark, {
        "job_history": (periods, "employee_id long, start_date string, end_date string, job_id string, department_id long"),
        "expense_lines": (lines_of(ledgers), TEXT_SCHEMA),
    })
    spark.sql("SELECT 7L AS employee_id, timestamp_ntz'2026-01-01' AS extracted_at, 50L AS department_id").write.parquet(f"{folder}/employees.parquet")
    found = {(row.month, row.department_id): (row.total, row.lines) for row in expenses.expense_by_department_held(spark, folder).collect()}
    held = {1: 10, 2: 20, 3: 50, 4: 30, 5: 50}
    assert found == {(f"2026-0{m}", held[m]): (10**m, 1) for m in held} | {(f"2026-0{m}", None): (1, 1) for m in held}


def test_postings_of_a_frequent_word_are_shared_out(spark, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 10)
    folder = write_tables(spark, {"corpus_lines": ([("a.txt", n, "one two one") for n in range(20)], TEXT_SCHEMA)})
    found = phrases.phrase_search(spark, folder, ["one two"])
    assert found.rdd.getNumPartitions() == 6
    assert sorted(map(tuple, found.collect())) == [("one two", "a.txt", n, 1) for n in range(20)]
