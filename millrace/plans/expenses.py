"""Jobs over the comma-separated expense ledgers.

Input is ``expense_lines`` (``file_name, line_no, line``) with lines
``empId,dept,category,expenses``. Every file starts with a header and
headers recur inside files; some lines are short or long, amounts may be
decimals, blank, padded or out of the 32-bit range. A line is valid when it
has at least four fields and its first and fourth fields are 32-bit integers
written with an optional sign and digits only; anything else is set aside
with a reason, never silently summed.

Totals are 64-bit, so sums of amounts near 2**31 do not wrap.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.hierarchy import totals_below
from millrace.operators.keyed import sum_by
from millrace.operators.lines import drop_header_rows, parse_delimited
from millrace.operators.quantiles import exact_quantiles
from millrace.plans.hr import (
    EMPLOYEES_CURRENT_CTE,
    current_employee_columns,
    current_managers,
    direct_reports,
    hr_date_sql,
    table,
    typed_job_history,
)
from millrace.plans.sqlparts import line_split_sql
from millrace.session import materialize
from millrace.sinks import write_key_value_text
from millrace.sources import read_delimited, read_table

EXPENSE_LINES = "expense_lines"
HEADER_FIELD = "empId"
EXPENSE_COLUMNS = ["file_name", "line_no", "emp_id", "dept", "category", "expenses"]
QUANTILES = [0.25, 0.5, 0.75, 0.95, 0.99]


def expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPENSE_LINES, ["file_name", "line_no", "line"])


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop every line whose first comma field is exactly ``empId``."""
    return drop_header_rows(lines, ",", HEADER_FIELD)


# The expense record by position: field name and type.
EXPENSE_FIELDS = [("emp_id", "int"), ("dept", "string"), ("category", "string"), ("expenses", "int")]


def classify_expense_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with typed fields and ``reason``: null when valid, else
    ``fields`` (fewer than four), ``emp_id`` or ``expenses`` (not an integer)."""
    return parse_delimited(
        drop_headers(lines), ",", EXPENSE_FIELDS, keep=["file_name", "line_no", "line"], on_bad="keep"
    )


def parse_expense_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Valid expense records. With ``strict`` the job fails on the first
    invalid line instead of setting it aside."""
    classified = classify_expense_lines(lines)
    if strict:
        failure = F.raise_error(
            F.concat(F.lit("invalid expense line "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"),
                     F.lit(" ("), F.col("reason"), F.lit(")"))
        )
        classified = classified.where(F.when(F.col("reason").isNotNull(), failure.isNull()).otherwise(F.lit(True)))
    return classified.where(F.col("reason").isNull()).select(*EXPENSE_COLUMNS)


def expense_rejects_of(lines: DataFrame) -> DataFrame:
    classified = classify_expense_lines(lines)
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed expense records of every valid line."""
    return parse_expense_lines(expense_lines(spark, data_dir))


def expense_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: every non-header line that is not a valid record, with why."""
    return expense_rejects_of(expense_lines(spark, data_dir))


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All expense lines except header lines, wherever they occur."""
    return drop_headers(expense_lines(spark, data_dir))


def repeated_expense_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses that may be claimed twice: one employee, category and amount on several lines."""
    claims = parse_expenses(spark, data_dir).groupBy("emp_id", "category", "expenses").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files")
    )
    return claims.where(F.col("lines") > 1)


def manager_expense_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manager: own expenses, and those of everyone under them at any level as well.

    Expenses are summed per employee first; those of unknown employees are left out.
    """
    own = sum_by(parse_expenses(spark, data_dir), ["emp_id"], "expenses", "own_total")
    staff = current_managers(spark, data_dir).join(
        own.select(F.col("emp_id").cast("bigint").alias("employee_id"), "own_total"), "employee_id", "left"
    )
    staff = materialize(staff.fillna(0, ["own_total"]))
    below = totals_below(staff, "employee_id", "manager_id", "own_total", "_below")
    managers = staff.join(direct_reports(staff), "employee_id", "left_semi").join(below, "employee_id")
    return managers.select("employee_id", "own_total", (F.col("own_total") + F.col("_below")).alias("total"))


_INT32_OK = (
    "(regexp_full_match({e}, '[+-]?[0-9]+') AND TRY_CAST({e} AS HUGEINT) BETWEEN -2147483648 AND 2147483647)"
)

EXPENSE_FIELDS_CTE = f"""
split AS (
  SELECT file_name, line_no, line, {line_split_sql('line', ',')} AS f FROM expense_lines
  WHERE split_part(line, ',', 1) <> 'empId'
), classified AS (
  SELECT file_name, line_no, line, f,
         CASE WHEN len(f) < 4 THEN 'fields'
              WHEN NOT coalesce({_INT32_OK.format(e='f[1]')}, false) THEN 'emp_id'
              WHEN NOT coalesce({_INT32_OK.format(e='f[4]')}, false) THEN 'expenses' END AS reason
  FROM split
), valid AS (
  SELECT file_name, line_no, CAST(f[1] AS INTEGER) AS emp_id, f[2] AS dept, f[3] AS category,
         CAST(f[4] AS INTEGER) AS expenses
  FROM classified WHERE reason IS NULL
)
"""

PARSE_EXPENSES_SQL = f"WITH {EXPENSE_FIELDS_CTE} SELECT * FROM valid"

REPEATED_EXPENSE_CLAIMS_SQL = f"""
WITH {EXPENSE_FIELDS_CTE}
SELECT emp_id, category, expenses, count(*)::BIGINT AS lines, count(DISTINCT file_name)::BIGINT AS files
FROM valid GROUP BY emp_id, category, expenses HAVING count(*) > 1
"""

EXPENSE_REJECTS_SQL = f"""
WITH {EXPENSE_FIELDS_CTE} SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL
"""

DROP_HEADER_LINES_SQL = """
SELECT file_name, line_no, line FROM expense_lines WHERE split_part(line, ',', 1) <> 'empId'
"""


def employee_expense_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total valid expenses per employee id (``007`` and ``7`` are one id)."""
    totals = sum_by(parse_expenses(spark, data_dir), ["emp_id"], "expenses")
    return totals.select(F.col("emp_id").cast("bigint").alias("emp_id"), "total")


def employee_expense_total_of_files(spark: SparkSession, path: str) -> DataFrame:
    """:func:`employee_expense_total` over a folder of text files. A header has no id, so it is no record."""
    totals = sum_by(read_delimited(spark, path, ",", EXPENSE_FIELDS), ["emp_id"], "expenses")
    return totals.select(F.col("emp_id").cast("bigint").alias("emp_id"), "total")


EMPLOYEE_EXPENSE_TOTAL_SQL = f"""
WITH {EXPENSE_FIELDS_CTE}
SELECT emp_id::BIGINT AS emp_id, sum(expenses)::BIGINT AS total FROM valid GROUP BY emp_id
"""


def write_expense_totals(totals: DataFrame, path: str) -> None:
    """Save ``emp_id<TAB>total`` lines in id order."""
    write_key_value_text(totals, ["emp_id"], ["total"], path)


def employee_dept_expense_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total valid expenses per employee id and department as written."""
    totals = sum_by(parse_expenses(spark, data_dir), ["emp_id", "dept"], "expenses")
    return totals.select(F.col("emp_id").cast("bigint").alias("emp_id"), "dept", "total")


EMPLOYEE_DEPT_EXPENSE_TOTAL_SQL = f"""
WITH {EXPENSE_FIELDS_CTE}
SELECT emp_id::BIGINT AS emp_id, dept, sum(expenses)::BIGINT AS total FROM valid GROUP BY emp_id, dept
"""


def _per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid expenses reduced to one row per employee id before any join."""
    return parse_expenses(spark, data_dir).groupBy(F.col("emp_id").cast("bigint").alias("emp_id")).agg(
        F.sum(F.col("expenses").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("lines")
    )


def expense_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid expenses per HR department of the current employee who spent them.

    Expenses are summed per employee first, so the joins to employees and
    departments carry one row per employee rather than one per expense line.
    """
    per_emp = _per_employee(spark, data_dir)
    current = current_employee_columns(spark, data_dir, ["department_id"]).select(
        F.col("employee_id").alias("emp_id"), "department_id"
    )
    depts = table(spark, data_dir, "departments", ["department_id", "department_name"])
    joined = per_emp.join(current, "emp_id").join(depts, "department_id")
    return joined.groupBy("department_id", "department_name").agg(
        F.sum("total").cast("bigint").alias("total"), F.sum("lines").cast("bigint").alias("lines")
    )


EXPENSE_BY_DEPARTMENT_SQL = f"""
WITH {EXPENSE_FIELDS_CTE}, {EMPLOYEES_CURRENT_CTE}
SELECT d.department_id, d.department_name, sum(v.expenses)::BIGINT AS total, count(*)::BIGINT AS lines
FROM valid v JOIN current e ON e.employee_id = v.emp_id
JOIN departments d ON d.department_id = e.department_id
GROUP BY d.department_id, d.department_name
"""


def expense_total_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense totals per employee id with the current employee's name (null if unknown)."""
    totals = employee_expense_total(spark, data_dir)
    names = current_employee_columns(spark, data_dir, ["first_name", "last_name"]).select(
        F.col("employee_id").alias("emp_id"), "first_name", "last_name"
    )
    return totals.join(names, "emp_id", "left").select("emp_id", "first_name", "last_name", "total")


EXPENSE_TOTAL_WITH_NAMES_SQL = f"""
WITH {EXPENSE_FIELDS_CTE}, {EMPLOYEES_CURRENT_CTE},
totals AS (SELECT emp_id::BIGINT AS emp_id, sum(expenses)::BIGINT AS total FROM valid GROUP BY emp_id)
SELECT t.emp_id, e.first_name, e.last_name, t.total FROM totals t LEFT JOIN current e ON e.employee_id = t.emp_id
"""


def expense_unknown_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid expense lines naming an id held by no employee row (any version).

    The unknown ids are found first, from the distinct ids the ledgers use
    (aggregated on each task before the shuffle); the lines are then kept by
    a semi-join to that set. Only distinct ids cross the network, never every
    expense line, and the unknown set - usually small - is broadcast when
    adaptive execution measures it under the broadcast threshold.
    """
    records = parse_expenses(spark, data_dir).withColumn("_id", F.col("emp_id").cast("bigint"))
    used = records.groupBy("_id").agg(F.count(F.lit(1)).alias("_lines"))
    known = table(spark, data_dir, "employees", ["employee_id"]).groupBy(
        F.col("employee_id").alias("_id")
    ).agg(F.lit(True).alias("_known"))
    # A left join and a null test rather than an anti-join: the optimizer
    # would move an anti-join beneath the aggregation, back onto every line.
    unknown = used.join(known, "_id", "left").where(F.col("_known").isNull()).select("_id")
    missing = records.join(unknown, "_id", "left_semi")
    return missing.select("file_name", "line_no", "emp_id", "expenses")


EXPENSE_UNKNOWN_EMPLOYEES_SQL = f"""
WITH {EXPENSE_FIELDS_CTE}
SELECT file_name, line_no, emp_id, expenses FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = v.emp_id)
"""


_MONTH_IN_PATH = "([0-9]{4}-[0-9]{2})/[^/]*$"


def ledger_month(file_name: str = "file_name"):
    """The first day of the ledger month a file belongs to, from its
    ``YYYY-MM`` folder; null for a file outside such a folder."""
    month = F.regexp_extract(F.col(file_name), _MONTH_IN_PATH, 1)
    return F.when(month != "", F.try_to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd"))


def expense_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid expenses per ledger month and category: lines, distinct
    employee ids and the exact 64-bit total, to follow spending over time."""
    records = parse_expenses(spark, data_dir)
    return records.groupBy(ledger_month().alias("month"), "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("emp_id").alias("employees"),
        F.sum(F.col("expenses").cast("bigint")).alias("total"),
    )


EXPENSE_MONTHLY_TOTALS_SQL = f"""
WITH {EXPENSE_FIELDS_CTE}
SELECT TRY_CAST(nullif(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}})/[^/]*$', 1), '') || '-01' AS DATE) AS month,
       category, count(*)::BIGINT AS lines, count(DISTINCT emp_id)::BIGINT AS employees,
       sum(expenses)::BIGINT AS total
FROM valid GROUP BY 1, 2
"""


def _department_by_month(history: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """``emp_id, month, held``: the department each employee held on the first day of each month in question.

    Every period is turned into the months it covers, so the expenses of a month meet their
    department by equal keys. Of several periods, the one that started last counts, then
    the one with the greatest department id.
    """
    begin = F.greatest(F.add_months(F.trunc(F.date_sub("start_date", 1), "month"), 1), F.lit(first))
    end = F.least("end_date", F.lit(last))
    periods = history.dropna(subset=["start_date", "end_date", "department_id"]).distinct().where(begin <= end)
    months = periods.withColumn("month", F.explode(F.sequence(begin, end, F.expr("INTERVAL 1 MONTH"))))
    latest = F.max(F.struct("start_date", "department_id"))
    return months.groupBy(F.col("employee_id").alias("emp_id"), "month").agg(latest.alias("_period")).select(
        "emp_id", "month", F.col("_period.department_id").alias("held")
    )


def expense_by_department_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid expenses per month and the department their employee belonged to on its first day.

    Where the job history covers that day with no department, the employee's latest
    record counts. Expenses of unknown employees have none.
    """
    spent = materialize(
        parse_expenses(spark, data_dir)
        .groupBy(F.col("emp_id").cast("bigint").alias("emp_id"), ledger_month().alias("month"))
        .agg(F.sum(F.col("expenses").cast("bigint")).alias("total"), F.count(F.lit(1)).alias("lines"))
    )
    months = spent.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    history = typed_job_history(table(spark, data_dir, "job_history"))
    held = _department_by_month(history, months["first"], months["last"])
    newest = F.max(F.struct("extracted_at", "department_id"))
    now = table(spark, data_dir, "employees", ["employee_id", "extracted_at", "department_id"]).groupBy(
        F.col("employee_id").alias("emp_id")
    ).agg(newest.alias("_latest"))
    department = F.coalesce("held", F.col("_latest.department_id"))
    joined = spent.join(held, ["emp_id", "month"], "left").join(now, "emp_id", "left")
    return joined.groupBy(F.date_format("month", "yyyy-MM").alias("month"), department.alias("department_id")).agg(
        F.sum("total").alias("total"), F.sum("lines").alias("lines")
    )


EXPENSE_BY_DEPARTMENT_HELD_SQL = f"""
WITH {EXPENSE_FIELDS_CTE}, spent AS (
  SELECT emp_id, expenses, TRY_CAST(regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}})/[^/]*$', 1) || '-01' AS DATE) AS day FROM valid
), periods AS (
  SELECT employee_id, {hr_date_sql('start_date')} AS s, {hr_date_sql('end_date')} AS e, department_id FROM job_history
), days AS (SELECT DISTINCT emp_id, day FROM spent), held AS (
  SELECT emp_id, day, arg_max(department_id, (s, department_id)) AS department_id
  FROM days JOIN periods ON employee_id = emp_id AND day BETWEEN s AND e WHERE department_id IS NOT NULL GROUP BY ALL
), latest AS (
  SELECT employee_id AS emp_id, max(department_id) AS department_id
  FROM (SELECT *, max(extracted_at) OVER (PARTITION BY employee_id) AS newest FROM employees)
  WHERE extracted_at = newest GROUP BY ALL
)
SELECT strftime(day, '%Y-%m') AS month, coalesce(h.department_id, l.department_id) AS department_id,
       sum(expenses)::BIGINT AS total, count(*)::BIGINT AS lines
FROM spent LEFT JOIN held h USING (emp_id, day) LEFT JOIN latest l USING (emp_id) GROUP BY ALL
"""


def unusual_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid expenses far outside the middle half of their category.

    An amount is unusual beyond three times the distance of the quartiles from the
    nearer one; all amounts of a category share the bounds ``low`` and ``high``.
    """
    records = parse_expenses(spark, data_dir)
    quartiles = exact_quantiles(records, "category", "expenses", 4, {"q1": 1, "q3": 3})
    q1, q3 = F.col("q1").cast("bigint"), F.col("q3").cast("bigint")
    bounds = quartiles.select("category", (q1 - 3 * (q3 - q1)).alias("low"), (q3 + 3 * (q3 - q1)).alias("high"))
    return (
        records.join(bounds, "category")
        .where(~F.col("expenses").between(F.col("low"), F.col("high")))
        .select("file_name", "line_no", "emp_id", "category", "expenses", "low", "high")
    )


UNUSUAL_EXPENSES_SQL = f"""
WITH {EXPENSE_FIELDS_CTE}, ranked AS (
  SELECT category, expenses::BIGINT AS x, row_number() OVER (PARTITION BY category ORDER BY expenses) AS r,
         count(*) OVER (PARTITION BY category) AS n
  FROM valid
), quartiles AS (
  SELECT category, max(x) FILTER (WHERE r = (n + 3) // 4) AS q1, max(x) FILTER (WHERE r = (3 * n + 3) // 4) AS q3
  FROM ranked GROUP BY category
), bounds AS (SELECT category, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM quartiles)
SELECT file_name, line_no, emp_id, category, expenses, low, high
FROM valid JOIN bounds USING (category) WHERE expenses < low OR expenses > high
"""


def approx_expense_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and tail quantiles of valid amounts per category.

    Each value is an amount present in the category whose rank is within
    ``1/accuracy`` of the requested rank; the per-category summaries are
    built partially on each task and merged, so a dominant category costs no
    more memory than a small one.
    """
    records = parse_expenses(spark, data_dir)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_cat = records.groupBy("category").agg(
        F.percentile_approx("expenses", qs, accuracy).alias("values")
    )
    return per_cat.select(
        "category",
        F.posexplode("values").alias("i", "value"),
    ).select("category", F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("int").alias("value"))
