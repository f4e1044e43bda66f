"""Field splitting and parsing expressions on edge cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from millrace.functions import (
    ascii_alnum,
    base_name,
    control_trim,
    day_month_year_date,
    field_count,
    first_field,
    is_digits,
    is_int32_text,
    line_split,
    strip_trailing_cr,
    to_int32,
)


def _eval(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_line_split_follows_java_split(spark):
    values = ["a,b", "a,,b", "a,b,", "a,,", "", ",,,", ",a", "a", None, " , "]
    got = _eval(spark, values, lambda c: line_split(c, ","))
    assert got == [
        ["a", "b"], ["a", "", "b"], ["a", "b"], ["a"], [""], [], ["", "a"], ["a"], None, [" ", " "],
    ]


def test_line_split_treats_separator_literally(spark):
    got = _eval(spark, ["1|Tom_Lee|7", "a|b|", "a.b"], lambda c: line_split(c, "|"))
    assert got == [["1", "Tom_Lee", "7"], ["a", "b"], ["a.b"]]
    assert _eval(spark, ["a.b.c"], lambda c: line_split(c, "."))[0] == ["a", "b", "c"]


def test_field_count_and_first_field(spark):
    assert _eval(spark, ["", "a,", "a,b,", ",,"], lambda c: field_count(c, ",")) == [1, 1, 2, 0]
    assert _eval(spark, ["empId,x", "empId", " empId,x", ""], lambda c: first_field(c, ",")) == [
        "empId", "empId", " empId", ""]


def test_strip_trailing_cr_removes_one(spark):
    got = _eval(spark, ["abc\r", "abc\r\r", "abc", "\r", "a\rb"], strip_trailing_cr)
    assert got == ["abc", "abc\r", "abc", "", "a\rb"]


@pytest.mark.parametrize(
    "text,ok,value",
    [
        ("7", True, 7), ("007", True, 7), ("+45", True, 45), ("-4", True, -4),
        ("2147483647", True, 2147483647), ("-2147483648", True, -2147483648),
        ("2147483648", False, None), ("9999999999", False, None), (" 300", False, None),
        ("12.50", False, None), ("", False, None), ("1e3", False, None), ("n/a", False, None),
        (None, False, None), ("+", False, None), ("1 ", False, None),
    ],
)
def test_int32_text(spark, text, ok, value):
    assert _eval(spark, [text], is_int32_text) == [ok]
    assert _eval(spark, [text], to_int32) == [value]


def test_control_trim_strips_up_to_space(spark):
    got = _eval(spark, [" Zed\t", "\tAmy \r", "  ", "A B", "\x01x\x1f"], control_trim)
    assert got == ["Zed", "Amy", "", "A B", "x"]


def test_dates_convert_only_day_mon_year(spark):
    got = _eval(
        spark,
        ["17-jun-2004", "7-Mar-2019", "07-MAR-2019", "2019-03-07", "", None, "31-FEB-2011",
         "29-FEB-2012", " 17-JUN-2004", "17-JUNE-2004", "17-JUN-04"],
        day_month_year_date,
    )
    d = datetime.date
    assert got == [d(2004, 6, 17), d(2019, 3, 7), d(2019, 3, 7), None, None, None, None,
                   d(2012, 2, 29), None, None, None]


def test_base_name_and_alnum(spark):
    assert _eval(spark, ["a/b/c d%20e+f.txt", "plain"], base_name) == ["c d%20e+f.txt", "plain"]
    assert _eval(spark, ["naïve!", "fish,", "\t"], ascii_alnum) == ["nave", "fish", ""]


def test_final_line_breaks_are_not_part_of_a_number_or_name(spark):
    assert _eval(spark, ["100", "100\r", "100\n", "100\u0085"], is_int32_text) == [True, False, False, False]
    assert _eval(spark, ["7", "7\n"], is_digits) == [True, False]
    assert _eval(spark, ["Ana \u0085", " Ana \n"], control_trim) == ["Ana \u0085", "Ana"]


def test_separators_of_any_length_drop_trailing_empty_fields(spark):
    lines = ["a||b||", "||a", "||||", "", "a|||", "a"]
    assert _eval(spark, lines, lambda c: line_split(c, "||")) == [["a", "b"], ["", "a"], [], [""], ["a", "|"], ["a"]]
