"""Physical plans of every job: no Python evaluation, no cartesian or
nested-loop joins, and a window over one partition only where its input is
bounded by construction."""

from __future__ import annotations

import pytest

from millrace import cli

FORBIDDEN = [
    "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
    "FlatMapGroupsInPandas", "MapInPandas",
]

# Jobs whose single-partition window sees a bounded input: the per-bucket
# offsets of the running total (at most 65,536 rows) and the rank of a top-k.
BOUNDED_GLOBAL_WINDOWS = {"word_running_total", "top_listeners", "top_tracks"}


@pytest.fixture(scope="module")
def static_plans(spark):
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def bracket_groups(text: str) -> list[str]:
    """The top-level ``[...]`` groups of a plan node's description."""
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i])
    return groups


def global_windows(plan: str) -> int:
    """Window nodes without partition keys: ``Window [exprs], [order]``."""
    found = 0
    for line in plan.split("\n"):
        if "Window [" not in line:
            continue
        groups = bracket_groups(line.split("Window ", 1)[1])
        if len(groups) == 2 and (" ASC" in groups[1] or " DESC" in groups[1]):
            found += 1
    return found


def test_global_window_detection():
    partitioned = "+- Window [sum(n#7L) windowspecdefinition(b#1, w#2 ASC) AS x#3], [b#1], [w#2 ASC NULLS FIRST]"
    single = "+- Window [sum(n#7L) windowspecdefinition(b#1 ASC) AS x#3], [b#1 ASC NULLS FIRST]"
    assert global_windows(partitioned) == 0 and global_windows(single) == 1


@pytest.mark.parametrize("name", sorted(cli.JOBS))
def test_plan_shape(spark, small_dir, static_plans, name):
    plan = cli.JOBS[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]
    if global_windows(plan):
        assert name in BOUNDED_GLOBAL_WINDOWS


@pytest.mark.parametrize("name", sorted(BOUNDED_GLOBAL_WINDOWS))
def test_bounded_global_windows_are_seen(spark, small_dir, static_plans, name):
    plan = cli.JOBS[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert global_windows(plan) >= 1


RECORD_JOBS = sorted(n for n, job in cli.JOBS.items() if job.__module__.endswith("plans.records"))
LINE_ONLY_LISTEN_JOBS = [
    "unique_listener_count", "unique_listener_roster", "distinct_listeners", "top_listeners",
    "approx_unique_listeners",
]


@pytest.mark.parametrize("name", RECORD_JOBS)
def test_record_jobs_push_their_folder_into_the_scan(spark, small_dir, static_plans, name):
    plan = cli.JOBS[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line and "record_lines" in line]
    if not scans:
        # The job reads an aggregate materialized earlier, not the table.
        assert "ExistingRDD" in plan
        return
    assert all("EqualTo(folder," in line for line in scans)


@pytest.mark.parametrize("name", LINE_ONLY_LISTEN_JOBS)
def test_listener_jobs_read_only_the_line(spark, small_dir, static_plans, name):
    plan = cli.JOBS[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema: ", 1)[1] for line in plan.split("\n") if "ReadSchema: " in line]
    if not schemas:
        assert "ExistingRDD" in plan
        return
    assert all(s.startswith("struct<line:string>") for s in schemas)
