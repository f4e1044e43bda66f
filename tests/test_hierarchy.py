"""Manager chains, levels and report counts against a direct walk."""

from __future__ import annotations

import datetime

from millrace.operators.hierarchy import ancestor_chains, totals_below
from millrace.plans import expenses, hr
from tests.tables import write_tables


def walk(parents: dict[int, int | None]) -> dict[int, tuple[list[int], str]]:
    """Follow parent links one step at a time (the definition)."""
    out = {}
    for node in parents:
        chain, seen, cur = [], {node}, parents[node]
        status = "ok"
        while cur is not None:
            if cur in seen:
                status = "cycle"
                break
            chain.append(cur)
            if cur not in parents:
                status = "orphan"
                break
            seen.add(cur)
            cur = parents[cur]
        out[node] = (chain, status)
    return out


# Made-up hierarchy: a tree, an orphan branch, a cycle with a tail, a self loop.
PARENTS = {
    1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 9,
    20: 999, 21: 20, 22: 21,
    30: 31, 31: 32, 32: 30, 33: 30, 34: 33,
    40: 40, 41: 40,
}


def test_chains_match_direct_walk(spark):
    nodes = spark.createDataFrame(list(PARENTS.items()), "id bigint, parent bigint")
    got = {r[0]: (list(r[1]), r[2]) for r in ancestor_chains(nodes, "id", "parent").collect()}
    assert got == walk(PARENTS)


def test_hr_hierarchy_jobs(spark):
    stamp = datetime.datetime(2026, 1, 1)
    rows = [
        (k, "f", "l", "e", "p", "01-JAN-2020", "J", None, None, v, 10, stamp) for k, v in PARENTS.items()
    ]
    schema = (
        "employee_id bigint, first_name string, last_name string, email string, phone_number string, "
        "hire_date string, job_id string, salary decimal(8,2), commission_pct decimal(2,2), manager_id bigint, "
        "department_id bigint, extracted_at timestamp_ntz"
    )
    folder = write_tables(spark, {"employees": (rows, schema)})
    expected = walk(PARENTS)
    levels = {r[0]: (r[1], r[2], r[3]) for r in hr.manager_levels(spark, folder).collect()}
    for node, (chain, status) in expected.items():
        if status == "ok":
            assert levels[node] == (len(chain), chain[-1] if chain else node, "ok")
        else:
            assert levels[node] == (None, None, status)
    reports = {r[0]: (r[1], r[2]) for r in hr.reports_all_levels(spark, folder).collect()}
    for manager in {p for p in PARENTS.values() if p in PARENTS}:
        direct = sum(1 for p in PARENTS.values() if p == manager)
        total = sum(1 for node, (chain, _) in expected.items() if manager in chain)
        assert reports[manager] == (direct, total), manager
    assert set(reports) == {p for p in PARENTS.values() if p in PARENTS}


def test_hierarchy_on_table(spark, small_dir):
    current = hr.employees_current(spark, small_dir).select("employee_id", "manager_id").collect()
    parents = {r[0]: r[1] for r in current}
    got = {r[0]: (list(r[1]), r[2]) for r in ancestor_chains(
        spark.createDataFrame(list(parents.items()), "id bigint, parent bigint"), "id", "parent").collect()}
    assert got == walk(parents)


def test_totals_below_match_the_listed_ancestors(spark):
    nodes = spark.createDataFrame([(k, v, k) for k, v in PARENTS.items()], "id bigint, parent bigint, value bigint")
    got = dict(totals_below(nodes, "id", "parent", "value").collect())
    chains = walk(PARENTS)
    assert got == {node: sum(k for k, (chain, _) in chains.items() if node in chain) for node in PARENTS}


def test_expense_rollup_matches_a_direct_walk(spark, small_dir):
    parents = dict(hr.current_managers(spark, small_dir).collect())
    own = {r[0]: r[1] for r in expenses.employee_expense_total(spark, small_dir).collect()}
    totals = {node: own.get(node, 0) for node in set(parents.values()) & set(parents)}
    for node, (chain, _) in walk(parents).items():
        for above in set(chain) & set(parents):
            totals[above] += own.get(node, 0)
    got = {r[0]: (r[1], r[2]) for r in expenses.manager_expense_rollup(spark, small_dir).collect()}
    assert got == {node: (own.get(node, 0), total) for node, total in totals.items()}
