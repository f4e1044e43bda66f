"""The jobs on small hand-built inputs with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from millrace.plans import corpus, expenses, listens, records
from tests.tables import (
    LISTEN_SCHEMA, RECORD_SCHEMA, TEXT_SCHEMA, lines_of, records_of, write_tables,
)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def text_dir(spark):
    files = {
        "notes/a.txt": ["red fish, blue fish! ", "Red  fish"],
        "notes/b.txt": ["", "a-b blue,sky = fish"],
    }
    return write_tables(spark, {"corpus_lines": (lines_of(files), TEXT_SCHEMA)})


def test_word_count(spark, text_dir):
    got = rows(corpus.word_count(spark, text_dir))
    assert got == sorted([("=", 1), ("Red", 1), ("a-b", 1), ("blue", 1), ("bluesky", 1),
                          ("fish", 3), ("fish!", 1), ("red", 1)])


def test_word_count_keep_empty(spark, text_dir):
    got = dict(rows(corpus.word_count_keep_empty(spark, text_dir)))
    assert got[""] == 2 and got["fish"] == 3 and len(got) == 9


def test_running_total_total_and_top(spark, text_dir):
    running = [r[1] for r in sorted(corpus.word_running_total(spark, text_dir).collect())]
    assert running == [1, 2, 3, 4, 5, 8, 9, 10]
    assert corpus.total_words(spark, text_dir).collect()[0][0] == 10
    assert rows(corpus.most_frequent_word(spark, text_dir)) == [("fish", 3)]


def test_word_count_by_file(spark, text_dir):
    got = rows(corpus.word_count_by_file(spark, text_dir))
    assert got == sorted([("a.txt", "Red", 1), ("a.txt", "blue", 1), ("a.txt", "fish", 3), ("a.txt", "red", 1),
                          ("b.txt", "ab", 1), ("b.txt", "bluesky", 1), ("b.txt", "fish", 1)])


def test_words_by_length(spark, text_dir):
    got = {r[0]: list(r[1]) for r in corpus.words_by_length(spark, text_dir).collect()}
    assert got == {1: ["="], 3: ["Red", "a-b", "red"], 4: ["blue", "fish", "fish", "fish"], 5: ["fish!"],
                   7: ["bluesky"]}
    distinct = {r[0]: list(r[1]) for r in corpus.distinct_words_by_length(spark, text_dir).collect()}
    assert distinct == {2: ["ab"], 3: ["Red", "red"], 4: ["blue", "fish"], 7: ["bluesky"]}


def test_matching_lines(spark, text_dir):
    assert corpus.matching_line_count(spark, text_dir, "fish").collect()[0][0] == 3
    assert corpus.matching_line_count(spark, text_dir, "FISH").collect()[0][0] == 0


def test_empty_corpus_gives_zero_totals(spark):
    empty = write_tables(spark, {"corpus_lines": ([], TEXT_SCHEMA)})
    assert corpus.total_words(spark, empty).collect()[0][0] == 0
    assert corpus.most_frequent_word(spark, empty).count() == 0
    assert corpus.matching_line_count(spark, empty).collect()[0][0] == 0


@pytest.fixture(scope="module")
def record_dir(spark):
    lines = (
        records_of("occupations", ["Ada,Pilot", "Bo,Baker", "Cy,Pilot,extra", "Di, Pilot", "", "Solo"])
        + records_of("sequences", ["u2 AAC", "u10 AAC", "u2 AAC", "u3 CAA", "u1  ACG", "lonely"])
        + records_of("songs", ["s1,Zed", "s2, Zed\t", "s3,Amy", "s4,Amy,", "s5,part 2,Amy", "s6,", "s1,Amy"])
        + records_of("tracklists", ["t1,t2,,t1", " ,t3,", ""])
        + records_of("staff", ["empId,empName,deptId", "1|Tom_Lee|7", "2|Ivy|7", "3|Uma|9", "4|Max"])
        + records_of("depts", ["deptId,deptName", "7|Air_Ops", "8|Lab"])
    )
    return write_tables(spark, {"record_lines": (lines, RECORD_SCHEMA)})


def test_occupations(spark, record_dir):
    assert rows(records.occupation_count(spark, record_dir)) == [(" Pilot", 1), ("Baker", 1), ("Pilot", 2)]
    assert rows(records.top_occupation(spark, record_dir)) == [("Pilot", 2)]
    rejects = rows(records.occupation_rejects(spark, record_dir).select("line_no"))
    assert rejects == [(5,), (6,)]


def test_dna_groups(spark, record_dir):
    got = {r[0]: (list(r[1]), r[2]) for r in records.dna_groups(spark, record_dir).collect()}
    assert got == {"AAC": (["u10", "u2", "u2"], 3), "CAA": (["u3"], 1), "": (["u1"], 1)}
    shared = [(r[0], list(r[1]), r[2]) for r in records.shared_sequences(spark, record_dir).collect()]
    assert shared == [("AAC", ["u10", "u2"], 2)]


def test_songs(spark, record_dir):
    assert rows(records.artist_song_count(spark, record_dir)) == [("Amy", 3), ("Zed", 2)]
    assert rows(records.top_artist(spark, record_dir)) == [("Amy", 3)]
    report = rows(records.artist_song_report(spark, record_dir))
    assert report == [("artist", "Amy", 3), ("artist", "Zed", 2), ("top", "Amy", 3)]
    several = [(r[0], list(r[1]), r[2]) for r in records.titles_with_several_artists(spark, record_dir).collect()]
    assert several == [("s1", ["Amy", "Zed"], 2)]


def test_track_lists(spark, record_dir):
    assert records.total_tracks(spark, record_dir).collect()[0][0] == 5
    items = rows(records.tracklist_items(spark, record_dir).select("line_no", "position", "item"))
    assert items == [(1, 1, "t1"), (1, 2, "t2"), (1, 3, "t1"), (2, 1, " "), (2, 2, "t3")]


def test_staff_join(spark, record_dir):
    assert rows(records.staff_department_join(spark, record_dir)) == [("1", "Tom_Lee", "Air_Ops"), ("2", "Ivy", "Air_Ops")]
    missing = rows(records.staff_missing_department(spark, record_dir).select("emp_id"))
    assert missing == [("3",)]
    tags = rows(records.staff_dept_tagged(spark, record_dir).select("tag"))
    assert tags == [("dept",)] * 2 + [("emp",)] * 3


@pytest.fixture(scope="module")
def expense_dir(spark):
    lines = [
        "empId,d,c,e", "1,ops,fuel,10", "1,lab,fuel,5", "empId,d,c,e", "2,ops,pay,2147483647", "2,ops,pay,1",
        "10,ops,refund,-4", "3,ops,x,12.50", " 4,ops,x,1", "5,ops", "007,ops,x,3", "", "6,ops,x,9999999999",
        "EMPID,d,c,e",
    ]
    return write_tables(spark, {"expense_lines": (lines_of({"expenses/2026-01/l.csv": lines}), TEXT_SCHEMA)})


def test_expense_totals(spark, expense_dir):
    totals = rows(expenses.employee_expense_total(spark, expense_dir))
    assert totals == [(1, 15), (2, 2147483648), (7, 3), (10, -4)]
    by_dept = rows(expenses.employee_dept_expense_total(spark, expense_dir))
    assert by_dept == [(1, "lab", 5), (1, "ops", 10), (2, "ops", 2147483648), (7, "ops", 3), (10, "ops", -4)]


def test_expense_rejects_partition_the_lines(spark, expense_dir):
    rejects = rows(expenses.expense_rejects(spark, expense_dir).select("line_no", "reason"))
    assert rejects == [(8, "expenses"), (9, "emp_id"), (10, "fields"), (12, "fields"), (13, "expenses"),
                       (14, "emp_id")]
    assert expenses.parse_expenses(spark, expense_dir).count() == 6
    assert expenses.drop_header_lines(spark, expense_dir).count() == 12


def test_strict_expense_parse_fails(spark, expense_dir):
    strict = expenses.parse_expense_lines(expenses.expense_lines(spark, expense_dir), strict=True)
    with pytest.raises(Exception, match="invalid expense line"):
        strict.collect()


def test_listens(spark):
    landed = datetime.datetime(2026, 1, 2, 3, 0)
    lines = ["UserId|t|s|r|k", "9|1|0|1|0", "10|1|1|0|0", "9|2|0|0|1", "11|3|0|1|", "12|3", "13|4|yes|0|1\r"]
    rows_ = [("listens/2026-01-01/c-1.log", i + 1, landed, line) for i, line in enumerate(lines)]
    folder = write_tables(spark, {"listen_log": (rows_, LISTEN_SCHEMA)})
    assert listens.unique_listener_count(spark, folder).collect()[0][0] == 3
    roster = listens.unique_listener_roster(spark, folder).collect()[0]
    assert list(roster[0]) == ["10", "13", "9"] and roster[1] == 3
    parsed = listens.parse_listens(spark, folder)
    assert parsed.count() == 3
    assert {r[0] for r in parsed.select("listen_date").collect()} == {datetime.date(2026, 1, 1)}
    reasons = rows(listens.listen_rejects(spark, folder).select("line_no", "reason"))
    assert reasons == [(5, "fields"), (6, "fields"), (7, "flags")]
    late = listens.late_listen_files(spark, folder)
    assert late.count() == 0


def test_empty_listen_log(spark):
    folder = write_tables(spark, {"listen_log": ([], LISTEN_SCHEMA)})
    assert listens.unique_listener_count(spark, folder).collect()[0][0] == 0
    roster = listens.unique_listener_roster(spark, folder).collect()[0]
    assert list(roster[0]) == [] and roster[1] == 0
