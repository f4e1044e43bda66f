"""Laws that tie the jobs to one another, checked on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.plans import corpus, expenses, hr, listens, records


def one(df):
    return df.collect()[0][0]


def test_word_totals_agree(spark, small_dir):
    counts = corpus.word_count(spark, small_dir)
    total = one(corpus.total_words(spark, small_dir))
    assert one(counts.agg(F.sum("n"))) == total
    assert one(corpus.word_running_total(spark, small_dir).agg(F.max("running_n"))) == total
    assert one(corpus.words_per_file(spark, small_dir).agg(F.sum("tokens"))) == total
    assert one(corpus.words_by_length(spark, small_dir).agg(F.sum(F.size("words")))) == total
    keep_empty = corpus.word_count_keep_empty(spark, small_dir).where("word <> ''")
    assert sorted(keep_empty.collect()) == sorted(counts.collect())


def test_expense_totals_roll_up(spark, small_dir):
    by_dept = expenses.employee_dept_expense_total(spark, small_dir).groupBy("emp_id").agg(
        F.sum("total").alias("total")
    )
    assert sorted(by_dept.collect()) == sorted(expenses.employee_expense_total(spark, small_dir).collect())
    lines = expenses.expense_lines(spark, small_dir)
    parsed = expenses.parse_expenses(spark, small_dir).count()
    rejected = expenses.expense_rejects(spark, small_dir).count()
    assert parsed + rejected == expenses.drop_header_lines(spark, small_dir).count() <= lines.count()


def test_listener_counts_agree(spark, small_dir):
    n = one(listens.unique_listener_count(spark, small_dir))
    roster = listens.unique_listener_roster(spark, small_dir).collect()[0]
    assert n == roster["n"] == len(roster["users"]) == listens.distinct_listeners(spark, small_dir).count()


def test_join_and_missing_departments_partition_the_staff(spark, small_dir):
    staff = records.staff_records(spark, small_dir)
    dept_ids = records.dept_records(spark, small_dir).select("dept_id").distinct()
    matched = staff.join(dept_ids, "dept_id", "left_semi").count()
    missing = records.staff_missing_department(spark, small_dir).count()
    assert matched + missing == staff.count()
    assert records.staff_department_join(spark, small_dir).count() >= matched


def test_redelivery_law(spark, small_dir):
    log = listens.listen_log(spark, small_dir)
    repeated = listens.redelivered_listen_files(spark, small_dir)
    copies = one(repeated.agg(F.coalesce(F.sum("copies"), F.lit(0))))
    distinct_keys = log.select("file_name", "line_no").distinct().count()
    assert log.count() - copies + repeated.count() == distinct_keys


def test_chain_length_is_the_level(spark, small_dir):
    levels = hr.manager_levels(spark, small_dir)
    chains = hr.management_chain(spark, small_dir)
    bad = levels.join(chains, "employee_id").where((F.col("status") == "ok") & (F.size("chain") != F.col("level")))
    assert bad.count() == 0
    assert levels.count() == hr.employees_current(spark, small_dir).count()
