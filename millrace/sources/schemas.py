"""Declared schemas of the input tables.

Reads pass these schemas instead of inferring them from Parquet footers:
no inference job runs per read, and a file whose columns drift from the
declared layout fails at the read rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STRING, _LONG = T.StringType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


# Raw line tables: one row per line of a landed file.
TEXT_LINES = _schema(("file_name", _STRING), ("line_no", _LONG), ("line", _STRING))
RECORD_LINES = _schema(("folder", _STRING), ("file_name", _STRING), ("line_no", _LONG), ("line", _STRING))
LISTEN_LOG = _schema(
    ("file_name", _STRING), ("line_no", _LONG), ("landed_at", T.TimestampNTZType()), ("line", _STRING)
)

# The HR tables, typed as extracted: ids BIGINT, dates still text.
REGIONS = _schema(("region_id", _LONG), ("region_name", _STRING))
COUNTRIES = _schema(("country_id", _STRING), ("country_name", _STRING), ("region_id", _LONG))
LOCATIONS = _schema(
    ("location_id", _LONG), ("street_address", _STRING), ("postal_code", _STRING), ("city", _STRING),
    ("state_province", _STRING), ("country_id", _STRING),
)
JOBS = _schema(("job_id", _STRING), ("job_title", _STRING), ("min_salary", _LONG), ("max_salary", _LONG))
DEPARTMENTS = _schema(
    ("department_id", _LONG), ("department_name", _STRING), ("manager_id", _LONG), ("location_id", _LONG)
)
EMPLOYEES = _schema(
    ("employee_id", _LONG), ("first_name", _STRING), ("last_name", _STRING), ("email", _STRING),
    ("phone_number", _STRING), ("hire_date", _STRING), ("job_id", _STRING), ("salary", T.DecimalType(8, 2)),
    ("commission_pct", T.DecimalType(2, 2)), ("manager_id", _LONG), ("department_id", _LONG),
    ("extracted_at", T.TimestampNTZType()),
)
JOB_HISTORY = _schema(
    ("employee_id", _LONG), ("start_date", _STRING), ("end_date", _STRING), ("job_id", _STRING),
    ("department_id", _LONG),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "corpus_lines": TEXT_LINES,
    "expense_lines": TEXT_LINES,
    "record_lines": RECORD_LINES,
    "listen_log": LISTEN_LOG,
    "regions": REGIONS,
    "countries": COUNTRIES,
    "locations": LOCATIONS,
    "jobs": JOBS,
    "departments": DEPARTMENTS,
    "employees": EMPLOYEES,
    "job_history": JOB_HISTORY,
}
