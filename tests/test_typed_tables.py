"""The typed HR load: declared types, converted dates, and every source row
either loaded or set aside for a value longer than its declared width."""

from __future__ import annotations

import uuid

from millrace.plans import hr
from tests.conftest import duck_views


def test_typed_hr_tables_account_for_every_row(spark, small_dir):
    db = f"hr_check_{uuid.uuid4().hex[:8]}"
    report = {r["table_name"]: (r["loaded"], r["set_aside"]) for r in hr.typed_hr_tables(spark, small_dir, db).collect()}
    con = duck_views(small_dir)
    assert set(report) == set(hr.HR_TABLE_DDL)
    for name in hr.HR_TABLE_DDL:
        widths = [(c, w) for t, c, w in hr.DECLARED_WIDTHS if t == name]
        too_long = " OR ".join(f"length({c}) > {w}" for c, w in widths) or "false"
        total, bad = con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE coalesce({too_long}, false)) FROM {name}"
        ).fetchone()
        assert report[name] == (total - bad, bad), name
    types = dict(spark.table(f"{db}.employees").dtypes)
    assert types["hire_date"] == "date" and types["salary"] == "decimal(8,2)"
    assert types["first_name"] == "string" and types["commission_pct"] == "decimal(2,2)"
    history = dict(spark.table(f"{db}.job_history").dtypes)
    assert history["start_date"] == "date" and history["end_date"] == "date"


def test_rows_wider_than_any_declared_column_do_not_fit(spark):
    regions = spark.createDataFrame([(1, "x" * 26), (2, "x" * 25), (3, None)], "region_id bigint, region_name string")
    assert [r[0] for r in regions.where(hr._fits_widths("regions")).collect()] == [2, 3]
