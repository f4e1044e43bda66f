"""Jobs over the HR schema: typed loads, the current-employee merge, the
details view, key-constraint reports, the management hierarchy and checks on
salaries, periods and declared text widths.

Tables (one Parquet file each): ``regions``, ``countries``, ``locations``,
``departments``, ``jobs``, ``employees`` (an extract: an employee may appear
in several versions, newest ``extracted_at`` wins) and ``job_history``.
Dates arrive as ``DD-MON-YYYY`` text.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions import day_month_year_date
from millrace.operators.constraints import count_keys, foreign_key_violations, primary_key_violations
from millrace.operators.hierarchy import ancestor_chains, root_levels, totals_below
from millrace.operators.keyed import count_by, latest_versions
from millrace.operators.periods import overlapping_periods
from millrace.operators.relational import define_view, snowflake_details, union_all
from millrace.session import materialize, new_folder_path, shared_folder
from millrace.sinks import load_typed_table, merge_latest, read_keyed_table
from millrace.sources import read_table

EMPLOYEE_COLUMNS = [
    "employee_id", "first_name", "last_name", "email", "phone_number", "hire_date", "job_id",
    "salary", "commission_pct", "manager_id", "department_id", "extracted_at",
]


def table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, name, columns)


# ------------------------------------------------------------ current table


def current_employees(employees: DataFrame) -> DataFrame:
    return latest_versions(employees.select(*EMPLOYEE_COLUMNS), "employee_id", "extracted_at")


def merge_employees(extract: DataFrame, path: str) -> None:
    """Merge an extract into the current-employees table at ``path``, newer versions winning."""
    merge_latest(extract.select(*EMPLOYEE_COLUMNS), path, "employee_id", "extracted_at", buckets=16)


def employees_current(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The current employees table: the latest extracted version of each employee.

    The extract is merged into the stored table at ``path``, a new one by default.
    """
    path = path or new_folder_path(spark, "employees-current")
    merge_employees(table(spark, data_dir, "employees"), path)
    return read_keyed_table(spark, path)


def current_employee_columns(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The current version of each employee, reading only ``columns``.

    The same merge as :func:`employees_current`, but the scan reads just the
    key, the version and the listed columns, so a job that needs two of the
    twelve columns does not read the other ten.
    """
    wanted = [c for c in columns if c not in ("employee_id", "extracted_at")]
    rows = table(spark, data_dir, "employees", ["employee_id", *wanted, "extracted_at"])
    return latest_versions(rows, "employee_id", "extracted_at")


EMPLOYEES_CURRENT_CTE = """
current AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY extracted_at DESC) AS _rn
    FROM employees) WHERE _rn = 1
)
"""

EMPLOYEES_CURRENT_SQL = f"WITH {EMPLOYEES_CURRENT_CTE} SELECT * FROM current"


def employees_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees per job id (null is its own group)."""
    return count_by(current_employee_columns(spark, data_dir, ["job_id"]).select("job_id"), ["job_id"])


EMPLOYEES_PER_JOB_SQL = f"""
WITH {EMPLOYEES_CURRENT_CTE} SELECT job_id, count(*)::BIGINT AS n FROM current GROUP BY job_id
"""


def salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: headcount, salaried headcount, exact salary total and mean."""
    current = current_employee_columns(spark, data_dir, ["department_id", "salary"])
    per_dept = current.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count("salary").alias("salaried"),
        F.sum("salary").cast("decimal(18,2)").alias("total_salary"),
    )
    return per_dept.withColumn(
        "avg_salary", F.col("total_salary").cast("double") / F.col("salaried")
    )


SALARY_BY_DEPARTMENT_SQL = f"""
WITH {EMPLOYEES_CURRENT_CTE}
SELECT department_id, count(*)::BIGINT AS headcount, count(salary)::BIGINT AS salaried,
       sum(salary)::DECIMAL(18,2) AS total_salary,
       CASE WHEN count(salary) > 0 THEN sum(salary)::DOUBLE / count(salary) END AS avg_salary
FROM current GROUP BY department_id
"""


def departments_without_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments that no current employee belongs to.

    The staffed side is reduced to distinct department ids on each task
    before the shuffle, so the anti-join carries one row per department.
    """
    depts = table(spark, data_dir, "departments", ["department_id", "department_name", "manager_id"])
    staffed = current_employee_columns(spark, data_dir, ["department_id"]).select("department_id").distinct()
    return depts.join(staffed, "department_id", "left_anti")


DEPARTMENTS_WITHOUT_STAFF_SQL = f"""
WITH {EMPLOYEES_CURRENT_CTE}
SELECT department_id, department_name, manager_id FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM current c WHERE c.department_id = d.department_id)
"""


def headcount_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees per region, through department, location and country.

    Employees are counted per department first, so the chain of joins to the
    small geography tables carries one row per department, not per employee.
    """
    per_dept = count_by(
        current_employee_columns(spark, data_dir, ["department_id"]).select("department_id"), ["department_id"], "_n"
    )
    depts = table(spark, data_dir, "departments", ["department_id", "location_id"])
    locs = table(spark, data_dir, "locations", ["location_id", "country_id"])
    countries = table(spark, data_dir, "countries", ["country_id", "region_id"])
    regions = table(spark, data_dir, "regions", ["region_id", "region_name"])
    chain = (
        per_dept.join(depts, "department_id")
        .join(locs, "location_id")
        .join(countries, "country_id")
        .join(regions, "region_id")
    )
    return chain.groupBy("region_id", "region_name").agg(F.sum("_n").cast("bigint").alias("headcount"))


HEADCOUNT_BY_REGION_SQL = f"""
WITH {EMPLOYEES_CURRENT_CTE}
SELECT r.region_id, r.region_name, count(*)::BIGINT AS headcount
FROM current e JOIN departments d ON e.department_id = d.department_id
JOIN locations l ON d.location_id = l.location_id
JOIN countries c ON l.country_id = c.country_id
JOIN regions r ON c.region_id = r.region_id
GROUP BY r.region_id, r.region_name
"""


# ---------------------------------------------------------------- the view

DETAILS_VIEW_NAME = "emp_details_view"

# The details view's column names, in order.
DETAILS_VIEW_COLUMNS = [
    "employee_id", "job_id", "manager_id", "department_id", "location_id", "country_id",
    "first_name", "last_name", "salary", "commission_pct", "department_name", "job_title",
    "city", "state_province", "country_name", "region_name",
]


def emp_details_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee row with job, department, location, country and region
    (inner joins), defined as the temporary view ``emp_details_view``."""
    e = table(spark, data_dir, "employees").alias("e")
    j = table(spark, data_dir, "jobs", ["job_id", "job_title"]).alias("j")
    d = table(spark, data_dir, "departments", ["department_id", "department_name", "location_id"]).alias("d")
    loc = table(spark, data_dir, "locations", ["location_id", "city", "state_province", "country_id"]).alias("l")
    c = table(spark, data_dir, "countries", ["country_id", "country_name", "region_id"]).alias("c")
    r = table(spark, data_dir, "regions", ["region_id", "region_name"]).alias("r")
    dims = [
        (j, F.col("e.job_id") == F.col("j.job_id")),
        (d, F.col("e.department_id") == F.col("d.department_id")),
        (loc, F.col("d.location_id") == F.col("l.location_id")),
        (c, F.col("l.country_id") == F.col("c.country_id")),
        (r, F.col("c.region_id") == F.col("r.region_id")),
    ]
    selected = snowflake_details(e, dims, [
        "e.employee_id", "e.job_id", "e.manager_id", "e.department_id", "d.location_id",
        "l.country_id", "e.first_name", "e.last_name", "e.salary", "e.commission_pct",
        "d.department_name", "j.job_title", "l.city", "l.state_province", "c.country_name",
        "r.region_name",
    ])
    return define_view(selected, DETAILS_VIEW_NAME, DETAILS_VIEW_COLUMNS)


EMP_DETAILS_VIEW_SQL = """
SELECT e.employee_id, e.job_id, e.manager_id, e.department_id, d.location_id, l.country_id,
       e.first_name, e.last_name, e.salary, e.commission_pct, d.department_name, j.job_title,
       l.city, l.state_province, c.country_name, r.region_name
FROM employees e JOIN jobs j ON e.job_id = j.job_id
JOIN departments d ON e.department_id = d.department_id
JOIN locations l ON d.location_id = l.location_id
JOIN countries c ON l.country_id = c.country_id
JOIN regions r ON c.region_id = r.region_id
"""


# ------------------------------------------------------------- typed loads


def typed_employees(employees: DataFrame) -> DataFrame:
    """Employees with ``hire_date`` converted from ``DD-MON-YYYY`` text to a date."""
    return employees.select(
        *[day_month_year_date("hire_date").alias("hire_date") if c == "hire_date" else F.col(c) for c in EMPLOYEE_COLUMNS]
    )


def hire_date_rejects(employees: DataFrame) -> DataFrame:
    """Rows whose non-null hire_date text does not convert to a date."""
    bad = F.col("hire_date").isNotNull() & day_month_year_date("hire_date").isNull()
    return employees.where(bad).select("employee_id", "hire_date", "extracted_at")


def _new_database(spark: SparkSession) -> str:
    """A new database whose tables lie under the shared folder."""
    name = f"hr_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{shared_folder(spark)}/{name}'")
    return name


def _loaded(rows: DataFrame, name: str, stored: str | None) -> DataFrame:
    """Append ``rows`` to the table ``stored``, created with their columns if need be, and read it back.

    By default that is table ``name`` of a new database.
    """
    stored = stored or f"{_new_database(rows.sparkSession)}.{name}"
    load_typed_table(rows, stored, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema))
    return rows.sparkSession.table(stored)


def hr_load_employees(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """The employees extract in a typed table, repeats kept and dates converted.

    Name the table ``stored`` to append to it; by default a new one is created.
    """
    return _loaded(typed_employees(table(spark, data_dir, "employees")), "employees", stored)


def unconverted_hire_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows whose non-null hire date text is no valid ``DD-MON-YYYY``
    date: what the typed load sets aside."""
    return hire_date_rejects(table(spark, data_dir, "employees"))


HR_DATE_MONTHS = "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC']"


def hr_date_sql(expr: str) -> str:
    """DuckDB conversion of ``DD-MON-YYYY`` text to a date, null when invalid."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') THEN "
        f"try_strptime(split_part({expr}, '-', 1) || '-' || "
        f"list_position({HR_DATE_MONTHS}, upper(split_part({expr}, '-', 2)))::VARCHAR || '-' || "
        f"split_part({expr}, '-', 3), '%d-%m-%Y')::DATE END)"
    )


HR_LOAD_EMPLOYEES_SQL = f"""
SELECT employee_id, first_name, last_name, email, phone_number, {hr_date_sql('hire_date')} AS hire_date,
       job_id, salary, commission_pct, manager_id, department_id, extracted_at
FROM employees
"""


def typed_job_history(history: DataFrame) -> DataFrame:
    return history.select(
        "employee_id",
        day_month_year_date("start_date").alias("start_date"),
        day_month_year_date("end_date").alias("end_date"),
        "job_id",
        "department_id",
    )


def job_history_date_rejects(history: DataFrame) -> DataFrame:
    """Job history rows with a non-null date text that does not convert."""
    bad_start = F.col("start_date").isNotNull() & day_month_year_date("start_date").isNull()
    bad_end = F.col("end_date").isNotNull() & day_month_year_date("end_date").isNull()
    return history.where(bad_start | bad_end)


def hr_load_job_history(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """The job history in a typed table, start and end dates converted from text; ``stored`` as for employees."""
    return _loaded(typed_job_history(table(spark, data_dir, "job_history")), "job_history", stored)


HR_LOAD_JOB_HISTORY_SQL = f"""
SELECT employee_id, {hr_date_sql('start_date')} AS start_date, {hr_date_sql('end_date')} AS end_date,
       job_id, department_id
FROM job_history
"""


def unconverted_job_history_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job history rows with a non-null start or end date text that is no
    valid ``DD-MON-YYYY`` date."""
    return job_history_date_rejects(table(spark, data_dir, "job_history"))


UNCONVERTED_HIRE_DATES_SQL = f"""
SELECT employee_id, hire_date, extracted_at FROM employees
WHERE hire_date IS NOT NULL AND {hr_date_sql('hire_date')} IS NULL
"""

UNCONVERTED_JOB_HISTORY_DATES_SQL = f"""
SELECT * FROM job_history
WHERE (start_date IS NOT NULL AND {hr_date_sql('start_date')} IS NULL)
   OR (end_date IS NOT NULL AND {hr_date_sql('end_date')} IS NULL)
"""


# Declared text widths of the HR schema, in characters: (table, column, width).
DECLARED_WIDTHS = [
    ("countries", "country_id", 2),
    ("countries", "country_name", 40),
    ("locations", "street_address", 40),
    ("locations", "postal_code", 12),
    ("locations", "city", 30),
    ("locations", "state_province", 25),
    ("departments", "department_name", 30),
    ("jobs", "job_id", 10),
    ("jobs", "job_title", 35),
    ("employees", "first_name", 20),
    ("employees", "last_name", 25),
    ("employees", "email", 25),
    ("employees", "phone_number", 20),
    ("employees", "job_id", 10),
]

# The first column of each table, used as the row's key in reports.
ROW_KEYS = {
    "regions": "region_id",
    "countries": "country_id",
    "locations": "location_id",
    "departments": "department_id",
    "jobs": "job_id",
    "employees": "employee_id",
    "job_history": "employee_id",
}


def width_violations(df: DataFrame, table_name: str, widths: dict[str, int]) -> DataFrame:
    """Values longer than their declared width, one row per offending value.

    All checked columns of a row are examined in one pass: each row becomes an
    array of (column, value) entries that is filtered and exploded, so the
    table is scanned once however many columns are declared.
    """
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.lit(w).alias("width"))
            for c, w in widths.items()
        ]
    )
    too_long = F.filter(entries, lambda e: F.length(e["value"]) > e["width"])
    exploded = df.select(
        F.col(ROW_KEYS[table_name]).cast("string").alias("row_key"), F.explode(too_long).alias("e")
    )
    return exploded.select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        "row_key",
        F.col("e.value").alias("value"),
        F.length("e.value").cast("int").alias("length"),
    )


def _widths_by_table() -> dict[str, dict[str, int]]:
    by_table: dict[str, dict[str, int]] = {}
    for t, c, w in DECLARED_WIDTHS:
        by_table.setdefault(t, {})[c] = w
    return by_table


def declared_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than the width the HR schema declares for them."""
    parts = [
        width_violations(table(spark, data_dir, t), t, widths) for t, widths in _widths_by_table().items()
    ]
    return union_all(*parts)


DECLARED_WIDTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {ROW_KEYS[t]}::VARCHAR AS row_key, "
    f"{c} AS value, length({c})::INT AS length FROM {t} WHERE length({c}) > {w}"
    for t, c, w in DECLARED_WIDTHS
)


# ------------------------------------------------------------- constraints

# Declared primary keys: (constraint name, table, key columns).
PRIMARY_KEYS = [
    ("reg_id_pk", "regions", ["region_id"]),
    ("country_c_id_pk", "countries", ["country_id"]),
    ("loc_id_pk", "locations", ["location_id"]),
    ("dept_id_pk", "departments", ["department_id"]),
    ("job_id_pk", "jobs", ["job_id"]),
    ("emp_emp_id_pk", "employees", ["employee_id"]),
    ("jhist_emp_id_st_date_pk", "job_history", ["employee_id", "start_date"]),
]

# Declared foreign keys: (constraint name, child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("countr_reg_fk", "countries", "region_id", "regions", "region_id"),
    ("loc_c_id_fk", "locations", "country_id", "countries", "country_id"),
    ("dept_loc_fk", "departments", "location_id", "locations", "location_id"),
    ("dept_mgr_fk", "departments", "manager_id", "employees", "employee_id"),
    ("emp_job_fk", "employees", "job_id", "jobs", "job_id"),
    ("emp_dept_fk", "employees", "department_id", "departments", "department_id"),
    ("jhist_job_fk", "job_history", "job_id", "jobs", "job_id"),
    ("jhist_emp_fk", "job_history", "employee_id", "employees", "employee_id"),
    ("jhist_dept_fk", "job_history", "department_id", "departments", "department_id"),
]


def _key(table_name: str, columns: list[str]) -> str:
    return f"{table_name}.{'+'.join(columns)}"


def _primary_keys() -> list[tuple[str, list[str]]]:
    return [(name, columns) for _, name, columns in PRIMARY_KEYS]


def _references() -> list[tuple[str, list[str]]]:
    """The child and parent columns of all foreign keys."""
    return [side for _, child, column, parent, parent_column in FOREIGN_KEYS for side in ((child, [column]), (parent, [parent_column]))]


def _key_counts(spark: SparkSession, data_dir: str, keys: list[tuple[str, list[str]]]) -> DataFrame:
    """How many rows hold each value of the ``keys``; every table is read once, its key columns only."""
    by_table: dict[str, dict[str, list[str]]] = {}
    for name, columns in keys:
        by_table.setdefault(name, {})[_key(name, columns)] = columns
    return union_all(
        *(
            count_keys(table(spark, data_dir, name, sorted({column for columns in held.values() for column in columns})), held)
            for name, held in by_table.items()
        )
    )


def _primary_violations(counts: DataFrame) -> DataFrame:
    return primary_key_violations(counts, {constraint: _key(name, columns) for constraint, name, columns in PRIMARY_KEYS})


def _foreign_violations(counts: DataFrame) -> DataFrame:
    return foreign_key_violations(
        counts,
        {constraint: (_key(child, [column]), _key(parent, [parent_column])) for constraint, child, column, parent, parent_column in FOREIGN_KEYS},
    )


def hr_primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated key values of the seven HR primary keys."""
    return _primary_violations(_key_counts(spark, data_dir, _primary_keys()))


def _pk_sql(name: str, t: str, keys: list[str]) -> str:
    text = " || '|' || ".join(f"coalesce({k}::VARCHAR, 'null')" for k in keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return (
        f"SELECT '{name}' AS constraint_name, {text} AS key_text, count(*)::BIGINT AS n, "
        f"CASE WHEN {any_null} THEN 'null' ELSE 'duplicate' END AS reason "
        f"FROM {t} GROUP BY {', '.join(keys)} HAVING {any_null} OR count(*) > 1"
    )


HR_PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_pk_sql(*pk) for pk in PRIMARY_KEYS)


def hr_foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child values of the nine HR foreign keys that have no parent row."""
    return _foreign_violations(materialize(_key_counts(spark, data_dir, _references())))


def _fk_sql(name: str, child: str, ccol: str, parent: str, pcol: str) -> str:
    return (
        f"SELECT '{name}' AS constraint_name, c.{ccol}::VARCHAR AS missing_value, count(*)::BIGINT AS n "
        f"FROM {child} c WHERE c.{ccol} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol}) GROUP BY c.{ccol}"
    )


HR_FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_fk_sql(*fk) for fk in FOREIGN_KEYS)


def hr_constraint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating rows per declared constraint, all sixteen listed, zeros included."""
    counts = materialize(_key_counts(spark, data_dir, _primary_keys() + _references()))
    pk = _primary_violations(counts).select("constraint_name", "n")
    fk = _foreign_violations(counts).select("constraint_name", "n")
    bad = pk.unionByName(fk).groupBy("constraint_name").agg(F.sum("n").alias("bad_rows"))
    declared = spark.createDataFrame(
        [(name, "primary") for name, _, _ in PRIMARY_KEYS] + [(fk[0], "foreign") for fk in FOREIGN_KEYS],
        "constraint_name string, kind string",
    )
    return declared.join(bad, "constraint_name", "left").select(
        "constraint_name", "kind", F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows")
    )


_DECLARED_VALUES = ", ".join(
    [f"('{name}', 'primary')" for name, _, _ in PRIMARY_KEYS] + [f"('{fk[0]}', 'foreign')" for fk in FOREIGN_KEYS]
)

HR_CONSTRAINT_SUMMARY_SQL = f"""
WITH bad AS (
  SELECT constraint_name, n FROM ({HR_PRIMARY_KEY_VIOLATIONS_SQL})
  UNION ALL
  SELECT constraint_name, n FROM ({HR_FOREIGN_KEY_VIOLATIONS_SQL})
), declared AS (SELECT * FROM (VALUES {_DECLARED_VALUES}) AS t(constraint_name, kind))
SELECT d.constraint_name, d.kind, coalesce(sum(b.n), 0)::BIGINT AS bad_rows
FROM declared d LEFT JOIN bad b USING (constraint_name) GROUP BY d.constraint_name, d.kind
"""


# ---------------------------------------------------------- salary, periods


def salary_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees paid below their job's minimum or above its maximum."""
    current = current_employee_columns(spark, data_dir, ["job_id", "salary"]).select("employee_id", "job_id", "salary")
    jobs = table(spark, data_dir, "jobs", ["job_id", "min_salary", "max_salary"])
    joined = current.where(F.col("salary").isNotNull()).join(jobs, "job_id")
    side = F.when(F.col("salary") < F.col("min_salary"), F.lit("below")).when(
        F.col("max_salary").isNotNull() & (F.col("salary") > F.col("max_salary")), F.lit("above")
    )
    return joined.select(
        "employee_id", "job_id", "salary", "min_salary", "max_salary", side.alias("side")
    ).where(F.col("side").isNotNull())


SALARY_OUT_OF_RANGE_SQL = f"""
WITH {EMPLOYEES_CURRENT_CTE}, j AS (
  SELECT e.employee_id, e.job_id, e.salary, j.min_salary, j.max_salary,
         CASE WHEN e.salary < j.min_salary THEN 'below'
              WHEN j.max_salary IS NOT NULL AND e.salary > j.max_salary THEN 'above' END AS side
  FROM current e JOIN jobs j ON e.job_id = j.job_id WHERE e.salary IS NOT NULL
)
SELECT * FROM j WHERE side IS NOT NULL
"""


def job_history_bad_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct job-history periods that end before they start (``reversed``)
    or share a day with another period of the same employee (``overlap``).

    Periods with the same dates are one, however the dates are spelled."""
    history = typed_job_history(table(spark, data_dir, "job_history"))
    periods = history.select("employee_id", "start_date", "end_date").dropna(subset=["start_date", "end_date"]).distinct()
    reversed_ = periods.where(F.col("end_date") < F.col("start_date")).select(
        "employee_id", "start_date", "end_date", F.lit("reversed").alias("reason")
    )
    forward = periods.where(F.col("end_date") >= F.col("start_date"))
    flagged = overlapping_periods(forward, "employee_id", "start_date", "end_date")
    overlap = flagged.where("overlaps").select(
        "employee_id", "start_date", "end_date", F.lit("overlap").alias("reason")
    )
    return reversed_.unionByName(overlap)


JOB_HISTORY_BAD_PERIODS_SQL = f"""
WITH p AS (
  SELECT DISTINCT employee_id, {hr_date_sql('start_date')} AS s, {hr_date_sql('end_date')} AS e
  FROM job_history
), v AS (SELECT * FROM p WHERE s IS NOT NULL AND e IS NOT NULL)
SELECT employee_id, s AS start_date, e AS end_date, 'reversed' AS reason FROM v WHERE e < s
UNION ALL
SELECT a.employee_id, a.s, a.e, 'overlap' FROM v a
WHERE a.e >= a.s AND EXISTS (
  SELECT 1 FROM v b WHERE b.employee_id = a.employee_id AND b.e >= b.s
    AND NOT (b.s = a.s AND b.e = a.e) AND b.s <= a.e AND a.s <= b.e)
"""


# --------------------------------------------------------------- hierarchy


def current_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``employee_id, manager_id`` of the current employees."""
    return current_employee_columns(spark, data_dir, ["manager_id"]).select("employee_id", "manager_id")


def manager_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current employee's level under a top manager (null manager), the
    top manager reached, and ``ok``, ``orphan`` or ``cycle``."""
    ok = F.col("status") == "ok"
    return root_levels(current_managers(spark, data_dir), "employee_id", "manager_id").select(
        "employee_id",
        F.when(ok, F.col("level")).cast("int").alias("level"),
        F.when(ok, F.col("top")).alias("top_id"),
        "status",
    )


def management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current employee's managers, nearest first."""
    return ancestor_chains(current_managers(spark, data_dir), "employee_id", "manager_id").select("employee_id", "chain")


def direct_reports(managers: DataFrame) -> DataFrame:
    """``employee_id, direct`` of every employee who manages at least one other row."""
    direct = managers.groupBy(F.col("manager_id").alias("employee_id")).agg(F.count(F.lit(1)).alias("direct"))
    return direct.join(managers.select("employee_id"), "employee_id", "left_semi")


def reports_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manager: direct reports and all distinct reports at any depth."""
    current = materialize(current_managers(spark, data_dir))
    under = totals_below(current.withColumn("_one", F.lit(1)), "employee_id", "manager_id", "_one")
    return direct_reports(current).join(under, "employee_id").select("employee_id", "direct", "total")


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each employee's record, with the time it held.

    A version starts where a row differs from the one before in any column but
    ``extracted_at``, and lasts until the next one; the latest has no end. Of
    differing rows with the same ``extracted_at``, one counts: the one that the
    current employees table holds, if it is the latest.
    """
    values = [c for c in EMPLOYEE_COLUMNS if c != "extracted_at"]
    record = F.struct(*values)
    extracts = table(spark, data_dir, "employees").groupBy("employee_id", "extracted_at").agg(
        F.max_by(record, F.xxhash64(*EMPLOYEE_COLUMNS)).alias("record")
    )
    in_time = Window.partitionBy("employee_id").orderBy("extracted_at")
    starts = extracts.withColumn("_before", F.lag("record").over(in_time)).where(
        ~F.col("record").eqNullSafe(F.col("_before"))
    )
    return starts.select(
        "record.*", F.col("extracted_at").alias("valid_from"), F.lead("extracted_at").over(in_time).alias("valid_to")
    )


EMPLOYEE_HISTORY_SQL = """
WITH marked AS (
  SELECT *, lag(e) OVER (PARTITION BY employee_id ORDER BY extracted_at) AS before
  FROM (SELECT DISTINCT extracted_at, employee_id, struct_pack(employee_id, first_name, last_name, email,
          phone_number, hire_date, job_id, salary, commission_pct, manager_id, department_id) AS e FROM employees)
)
SELECT e.*, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY employee_id ORDER BY extracted_at) AS valid_to
FROM marked WHERE e IS DISTINCT FROM before
"""


def career_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which jobs follow each job, along every employee's job history to their present job.

    A path holds an employee's different posts by start date, then the job of their latest
    record. ``share`` is the part of all moves away from ``from_job`` that lead to ``to_job``.
    """
    posts = typed_job_history(table(spark, data_dir, "job_history")).select("employee_id", "start_date", "job_id").dropna().distinct()
    extracts = table(spark, data_dir, "employees", ["employee_id", "extracted_at", "job_id"])
    present = (
        extracts.groupBy("employee_id", "extracted_at")
        .agg(F.min("job_id").alias("job_id"))
        .groupBy("employee_id")
        .agg(F.max_by("job_id", "extracted_at").alias("job_id"))
        .dropna()
    )
    steps = posts.withColumn("_present", F.lit(False)).unionByName(present.withColumn("_present", F.lit(True)), allowMissingColumns=True)
    path = Window.partitionBy("employee_id").orderBy("_present", "start_date", "job_id")
    moves = (
        steps.select(F.lag("job_id").over(path).alias("from_job"), F.col("job_id").alias("to_job"))
        .where(F.col("from_job") != F.col("to_job"))
        .groupBy("from_job", "to_job")
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    away = F.sum("moves").over(Window.partitionBy("from_job"))
    return moves.withColumn("share", F.col("moves") / away)


CAREER_MOVES_SQL = f"""
WITH posts AS (
  SELECT DISTINCT employee_id, {hr_date_sql('start_date')} AS day, job_id FROM job_history
), present AS (
  SELECT employee_id, min(job_id) AS job_id
  FROM (SELECT *, max(extracted_at) OVER (PARTITION BY employee_id) AS newest FROM employees)
  WHERE extracted_at = newest GROUP BY employee_id
), steps AS (
  SELECT employee_id, day, job_id, 0 AS last FROM posts WHERE day IS NOT NULL AND job_id IS NOT NULL
  UNION ALL SELECT employee_id, NULL, job_id, 1 FROM present WHERE job_id IS NOT NULL
), moves AS (
  SELECT lag(job_id) OVER (PARTITION BY employee_id ORDER BY last, day, job_id) AS from_job, job_id AS to_job FROM steps
)
SELECT from_job, to_job, count(*)::BIGINT AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_job) AS share
FROM moves WHERE from_job <> to_job GROUP BY from_job, to_job
"""


# --------------------------------------------------------------- typed tables

# Declared column types of the seven HR tables, in order.
HR_TABLE_DDL = {
    "regions": "region_id BIGINT, region_name VARCHAR(25)",
    "countries": "country_id CHAR(2), country_name VARCHAR(40), region_id BIGINT",
    "locations": "location_id BIGINT, street_address VARCHAR(40), postal_code VARCHAR(12), "
    "city VARCHAR(30), state_province VARCHAR(25), country_id CHAR(2)",
    "departments": "department_id BIGINT, department_name VARCHAR(30), manager_id BIGINT, location_id BIGINT",
    "jobs": "job_id VARCHAR(10), job_title VARCHAR(35), min_salary BIGINT, max_salary BIGINT",
    "employees": "employee_id BIGINT, first_name VARCHAR(20), last_name VARCHAR(25), email VARCHAR(25), "
    "phone_number VARCHAR(20), hire_date DATE, job_id VARCHAR(10), salary DECIMAL(8,2), "
    "commission_pct DECIMAL(2,2), manager_id BIGINT, department_id BIGINT",
    "job_history": "employee_id BIGINT, start_date DATE, end_date DATE, job_id VARCHAR(10), department_id BIGINT",
}


def _typed_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name == "employees":
        return typed_employees(table(spark, data_dir, name)).drop("extracted_at")
    if name == "job_history":
        return typed_job_history(table(spark, data_dir, name))
    return table(spark, data_dir, name)


def _fits_widths(name: str) -> F.Column:
    """Whether no text of a row is longer than its column's declared type allows."""
    fits = F.lit(True)
    for column, width in re.findall(r"(\w+) (?:VAR)?CHAR\((\d+)\)", HR_TABLE_DDL[name]):
        fits = fits & F.coalesce(F.length(column) <= int(width), F.lit(True))
    return fits


def typed_hr_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Create the seven HR tables with their declared types and load them.

    Tables live in a new database under the shared folder. Dates are
    converted; rows holding a value longer than its declared width, which the
    typed table would reject, are set aside. Returns per table the rows
    loaded and set aside, counted from the stored tables.
    """
    db = database or f"hr_{uuid.uuid4().hex[:10]}"
    location = f"{shared_folder(spark)}/{db}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    reports = []
    for name, ddl in HR_TABLE_DDL.items():
        rows = _typed_rows(spark, data_dir, name)
        fits = _fits_widths(name)
        load_typed_table(rows.where(fits), f"{db}.{name}", ddl)
        set_aside = rows.where(~fits).agg(F.count(F.lit(1)).alias("set_aside"))
        loaded = spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("loaded"))
        reports.append(
            loaded.select(F.lit(name).alias("table_name"), "loaded", set_aside.scalar().alias("set_aside"))
        )
    return union_all(*reports)
