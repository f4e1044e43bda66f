"""Line, record, keyed and relational operators on small hand-built inputs."""

from __future__ import annotations

import datetime
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from millrace.operators.keyed import count_distinct
from millrace.operators.lines import (
    count_list_items,
    drop_header_rows,
    explode_list,
    filter_contains,
    filter_field_count,
    parse_delimited,
    select_fields,
)
from millrace.operators.relational import snowflake_details
from millrace.sinks import load_typed_table
from millrace.sources import read_delimited, read_multi


def lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no bigint, line string")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


EXPENSE = [("emp", "int"), ("dept", "string"), ("amount", "int")]


def test_parse_delimited_reasons_follow_field_order(spark):
    df = lines(spark, ["7,IT,10", "7,IT", " 7,IT,1", "7,IT, 1", "+7,IT,-3", "7,IT,1e3", "7,IT,2147483648",
                       "7,,5,extra", "7,IT,5,", ""])
    got = rows(parse_delimited(df, ",", EXPENSE, keep=["line_no"], on_bad="keep").select("line_no", "reason"))
    assert got == [(1, None), (2, "fields"), (3, "emp"), (4, "amount"), (5, None), (6, "amount"),
                   (7, "amount"), (8, None), (9, None), (10, "fields")]
    good = rows(parse_delimited(df, ",", EXPENSE, keep=["line_no"]))
    assert good == [(1, 7, "IT", 10), (5, 7, "IT", -3), (8, 7, "", 5), (9, 7, "IT", 5)]


def test_parse_delimited_exact_and_fail(spark):
    df = lines(spark, ["a|b", "a|b|c", "a|b|"])
    fields = [("x", "string"), ("y", "string")]
    assert rows(parse_delimited(df, "|", fields, keep=["line_no"], exact=True)) == [(1, "a", "b"), (3, "a", "b")]
    with pytest.raises(Exception):
        parse_delimited(df, "|", fields, exact=True, on_bad="fail").collect()
    with pytest.raises(ValueError):
        parse_delimited(df, "|", fields, on_bad="ignore")


def test_header_and_field_count_filters(spark):
    df = lines(spark, ["empId,dept", "1,a", "empId", "x,empId", "a,b,", "a,,b", ""])
    assert [r.line for r in drop_header_rows(df, ",", "empId").orderBy("line_no").collect()] == [
        "1,a", "x,empId", "a,b,", "a,,b", ""]
    assert [r.line for r in filter_field_count(df, ",", 2).orderBy("line_no").collect()] == [
        "empId,dept", "1,a", "x,empId", "a,b,"]
    assert [r.line for r in filter_contains(df, "emp").orderBy("line_no").collect()] == [
        "empId,dept", "empId", "x,empId"]


def test_list_separators_are_literal(spark):
    df = spark.createDataFrame([("ab|cd",), ("ab.cd",)], "line string")
    assert count_list_items(df, "|").collect()[0][0] == 3
    assert count_list_items(df, ".").collect()[0][0] == 3


def test_list_items(spark):
    df = lines(spark, ["a,b,,a", "", ", ,", "x"])
    got = rows(explode_list(df, ",", keep=["line_no"], position="position"))
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (3, 1, " "), (4, 1, "x")]
    assert count_list_items(df).collect()[0][0] == 5
    assert count_list_items(df.where("false")).collect()[0][0] == 0


def test_select_fields_reorders_and_renames(spark):
    df = spark.createDataFrame([("Ada", "Pilot")], "name string, occupation string")
    out = select_fields(df, {"job": "occupation", "who": "name"})
    assert out.columns == ["job", "who"] and out.collect()[0] == ("Pilot", "Ada")


def test_distinct_values_are_counted(spark):
    df = spark.createDataFrame([(" Queen",), ("Queen\t",), ("queen",), (None,), ("\tQueen \r",)], "artist string")
    assert count_distinct(df, "artist").collect()[0][0] == 4
    assert count_distinct(df.where("false"), "artist").collect()[0][0] == 0


def test_snowflake_details_drops_null_and_unmatched_keys(spark):
    fact = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id int, dept int").alias("f")
    dept = spark.createDataFrame([(10, 100, "Sales")], "dept int, loc int, dname string").alias("d")
    loc = spark.createDataFrame([(100, "Oslo")], "loc int, city string").alias("l")
    out = snowflake_details(
        fact,
        [(dept, F.col("f.dept") == F.col("d.dept")), (loc, F.col("d.loc") == F.col("l.loc"))],
        ["f.id", "d.dname", "l.city"],
    )
    assert rows(out) == [(1, "Sales", "Oslo")]


def test_read_delimited_and_multi(spark):
    root = tempfile.mkdtemp(prefix="delimited-")
    os.makedirs(f"{root}/emps")
    os.makedirs(f"{root}/depts")
    with open(f"{root}/emps/part a+b.txt", "w", encoding="utf-8") as fh:
        fh.write("1|Tom_Lee|10\n2|Ann\n3|Bo|20|x\n")
    with open(f"{root}/depts/d.txt", "w", encoding="utf-8") as fh:
        fh.write("10|Sales\n20|IT|\n")
    emp_fields = [("emp_id", "int"), ("name", "string"), ("dept_id", "int")]
    got = rows(read_delimited(spark, f"{root}/emps", "|", emp_fields))
    assert got == [("part a+b.txt", 1, "Tom_Lee", 10), ("part a+b.txt", 3, "Bo", 20)]
    both = read_multi(spark, {
        "emps": (f"{root}/emps", "|", emp_fields),
        "depts": (f"{root}/depts", "|", [("dept_id", "int"), ("dept_name", "string")]),
    }, exact=True)
    assert rows(both["emps"].select("emp_id")) == [(1,)]
    assert rows(both["depts"].select("dept_id", "dept_name")) == [(10, "Sales"), (20, "IT")]


def test_load_typed_table_appends_and_enforces_widths(spark):
    db = f"typed_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tempfile.mkdtemp(prefix='typed-')}/{db}'")
    ddl = "code CHAR(2), name VARCHAR(5), n BIGINT"
    load_typed_table(spark.createDataFrame([("NO", "Oslo", 1)], "code string, name string, n bigint"), f"{db}.t", ddl)
    load_typed_table(spark.createDataFrame([("SE", "Lund", 2)], "code string, name string, n bigint"), f"{db}.t", ddl)
    assert rows(spark.table(f"{db}.t")) == [("NO", "Oslo", 1), ("SE", "Lund", 2)]
    with pytest.raises(Exception):
        load_typed_table(spark.createDataFrame([("DK", "Copenhagen", 3)], "code string, name string, n bigint"),
                         f"{db}.t", ddl)


def test_tokenizers_fold_case_only_when_asked(spark):
    from millrace.operators.tokens import alnum_tokens, comma_free_tokens, count_words, space_tokens

    df = spark.createDataFrame([("Fish fish, FISH! Naïve\r",)], "line string")
    assert rows(count_words(comma_free_tokens(df))) == [("FISH!", 1), ("Fish", 1), ("Naïve", 1), ("fish", 1)]
    assert rows(count_words(comma_free_tokens(df, lowercase=True))) == [("fish", 2), ("fish!", 1), ("naïve", 1)]
    assert rows(count_words(alnum_tokens(df, lowercase=True))) == [("fish", 3), ("nave", 1)]
    assert rows(count_words(space_tokens(df, lowercase=True))) == [("fish", 1), ("fish!", 1), ("fish,", 1), ("naïve", 1)]


def test_join_lookup_drop_keep_fail(spark):
    from millrace.operators.relational import join_lookup

    staff = spark.createDataFrame([(1, "7"), (2, "7"), (3, "9"), (4, None)], "emp int, dept string")
    depts = spark.createDataFrame([("7", "Air_Ops"), ("8", "Lab")], "dept string, name string")
    assert rows(join_lookup(staff, depts, "dept").select("emp", "name")) == [(1, "Air_Ops"), (2, "Air_Ops")]
    kept = {r["emp"]: r["name"] for r in join_lookup(staff, depts, "dept", on_missing="keep").collect()}
    assert kept == {1: "Air_Ops", 2: "Air_Ops", 3: None, 4: None}
    with pytest.raises(Exception):
        join_lookup(staff, depts, "dept", on_missing="fail").collect()
    assert join_lookup(staff.where("emp < 3"), depts, "dept", on_missing="fail").count() == 2


def test_unions(spark):
    from millrace.operators.relational import union_all, union_tagged
    from millrace.sources import int_range

    low, high = int_range(spark, 1, 1_000), int_range(spark, 1_001, 1_000_000, partitions=8)
    both = union_all(low, high)
    assert both.agg(F.count("id"), F.sum("id")).collect()[0] == (1_000_000, 500_000_500_000)
    pairs = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], "k string, v int")
    tagged = union_tagged({"x": pairs.select("k"), "y": pairs.select("v")})
    assert tagged.columns == ["tag", "k", "v"] and tagged.where("tag = 'y'").count() == 3


def test_summary_row(spark):
    from millrace.operators.keyed import top_keys, with_summary_row

    counts = spark.createDataFrame([("Amy", 2), ("Zed", 2), ("Bo", 1)], "artist string, n bigint")
    report = with_summary_row(counts, "artist", "n", top_keys(counts, "artist", "n"))
    assert rows(report.where("row_kind = 'summary'")) == [("summary", "Amy", 2)]
    assert report.where("row_kind = 'group'").count() == 3


def test_deduplicated_listen_log_keeps_the_earliest_copy(spark):
    import datetime

    from millrace.plans.listens import deduplicated_listen_log

    t0, t1 = datetime.datetime(2026, 1, 2), datetime.datetime(2026, 1, 9)
    log = spark.createDataFrame(
        [("f", 1, t1, "9|1|0|1|0 again"), ("f", 1, t0, "9|1|0|1|0"), ("f", 2, t1, "10|1|0|0|0")],
        "file_name string, line_no bigint, landed_at timestamp_ntz, line string",
    )
    assert rows(deduplicated_listen_log(log)) == [("f", 1, t0, "9|1|0|1|0"), ("f", 2, t1, "10|1|0|0|0")]


def test_latest_versions_breaks_ties_the_same_way_every_time(spark):
    from millrace.operators.keyed import latest_versions

    # Made-up versions: two rows of id 1 share the latest time and differ.
    rows_ = [(1, "a", 5), (1, "b", 5), (1, "c", 3), (2, "x", 1)]
    picks = set()
    for order in (rows_, rows_[::-1], rows_[1:] + rows_[:1]):
        for parts in (1, 3):
            df = spark.createDataFrame(order, "id int, v string, at int").repartition(parts)
            picks.add(tuple(sorted(tuple(r) for r in latest_versions(df, "id", "at").collect())))
    assert len(picks) == 1
    (pick,) = picks
    assert pick[0][2] == 5 and pick[0][1] in ("a", "b") and pick[1] == (2, "x", 1)


def test_repeated_lines_are_grouped_without_holding_an_input_split(spark, monkeypatch):
    from millrace.operators import keyed
    from millrace.plans.listens import redelivered_listen_files
    from tests.tables import LISTEN_SCHEMA, write_tables

    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 10)
    t = datetime.datetime(2026, 1, 2)
    log = [("f", n, t, f"line {n}") for n in range(60)] + [("f", 7, t, "line 7"), ("f", 8, t, "other")]
    repeated = redelivered_listen_files(spark, write_tables(spark, {"listen_log": (log, LISTEN_SCHEMA)}))
    assert repeated.rdd.getNumPartitions() == 7
    assert rows(repeated) == [("f", 7, 2, True), ("f", 8, 2, False)]
