"""Every job that carries reference SQL returns the same rows as that SQL run
on DuckDB over the same tables, on the small scale and on the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from millrace.plans import associations, corpus, expenses, hr, listens, phrases, records
from tests.compare import assert_same_rows
from tests.conftest import duck_views

MODULES = [corpus, records, listens, expenses, hr, associations, phrases]

# Jobs whose result may legitimately differ from the SQL on some inputs:
# when an employee's latest versions tie and differ, either is correct.
TIE_DEPENDENT = {"employees_current", "employee_history"}


def _pairs():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and name.isupper():
                job = name[: -len("_SQL")].lower()
                if hasattr(module, job):
                    yield pytest.param(module, job, name, id=job)


PAIRS = list(_pairs())


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck_views(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck_views(odd_dir)


def test_every_job_with_sql_is_found():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("module,job,sql_name", PAIRS)
def test_small_scale(spark, small_dir, small_con, module, job, sql_name):
    assert_same_rows(getattr(module, job)(spark, small_dir), small_con, getattr(module, sql_name))


@pytest.mark.parametrize("module,job,sql_name", PAIRS)
def test_odd_tables(spark, odd_dir, odd_con, module, job, sql_name):
    if job in TIE_DEPENDENT:
        pytest.skip("result is open where latest versions tie")
    assert_same_rows(getattr(module, job)(spark, odd_dir), odd_con, getattr(module, sql_name))
