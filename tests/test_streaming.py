"""Streaming jobs: restarts, repeated deliveries and final state equal to batch."""

from __future__ import annotations

import datetime
import os
import random
import tempfile
import time

import pytest

from millrace.operators import keyed
from millrace.plans import corpus, expenses, hr, listens
from millrace.streaming import ingest, jobs, keyed_log
from tests.tables import LISTEN_SCHEMA, TEXT_SCHEMA, write_tables

_clock = [time.time() - 100_000]


def land(spark, landing: str, rows, schema: str, name: str) -> None:
    """Drop one file into the landing folder, newer than every earlier one."""
    tmp = tempfile.mkdtemp(prefix="landing-tmp-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(tmp + "/d")
    part = [f for f in os.listdir(tmp + "/d") if f.startswith("part-")][0]
    os.makedirs(landing, exist_ok=True)
    target = f"{landing}/{name}.parquet"
    os.rename(f"{tmp}/d/{part}", target)
    _clock[0] += 10
    os.utime(target, (_clock[0], _clock[0]))


def folders():
    root = tempfile.mkdtemp(prefix="stream-")
    return {k: f"{root}/{k}" for k in ("landing", "out", "quarantine", "keys", "checkpoint")}


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count_stream_resumes(spark):
    f = folders()
    first = [("n/a.txt", 1, "red fish, blue fish"), ("n/a.txt", 2, "Red  fish\r")]
    second = [("n/b.txt", 1, "fish = fish!"), ("n/b.txt", 2, "")]
    land(spark, f["landing"], first, TEXT_SCHEMA, "0001")
    jobs.word_count_stream(spark, f["landing"], f["out"], f["checkpoint"])
    land(spark, f["landing"], second, TEXT_SCHEMA, "0002")
    got = jobs.word_count_stream(spark, f["landing"], f["out"], f["checkpoint"])
    # A third run with nothing new changes nothing.
    again = jobs.word_count_stream(spark, f["landing"], f["out"], f["checkpoint"])
    batch = corpus.word_count(spark, write_tables(spark, {"corpus_lines": (first + second, TEXT_SCHEMA)}))
    assert rows(got) == rows(batch) == rows(again)


def test_listen_ingest_lands_each_line_once(spark):
    f = folders()
    t0 = datetime.datetime(2026, 1, 2, 1, 0)
    t1 = datetime.datetime(2026, 1, 9, 1, 0)
    name = "listens/2026-01-01/c-1.log"
    delivery = ["UserId|TrackId|Shared|Radio|Skip", "9|1|0|1|0", "10|1|1|0|0", "bad", "11|2|yes|0|1"]
    first = [(name, i + 1, t0, line) for i, line in enumerate(delivery)]
    again = [(name, i + 1, t1, line) for i, line in enumerate(delivery)]
    other = [("listens/2026-01-02/c-2.log", 1, t1, "12|3|0|0|1")]
    land(spark, f["landing"], first, LISTEN_SCHEMA, "0001")
    jobs.listen_ingest_stream(spark, f["landing"], f["out"], f["quarantine"], f["keys"], f["checkpoint"])
    land(spark, f["landing"], again + other, LISTEN_SCHEMA, "0002")
    got = jobs.listen_ingest_stream(spark, f["landing"], f["out"], f["quarantine"], f["keys"], f["checkpoint"])
    assert rows(got.select("file_name", "line_no", "landed_at")) == [
        (name, 2, t0), (name, 3, t0), ("listens/2026-01-02/c-2.log", 1, t1)]
    quarantine = rows(spark.read.parquet(f["quarantine"]).select("line_no", "reason"))
    assert quarantine == [(4, "fields"), (5, "flags")]


def test_listen_ingest_parses_each_line_once(spark, monkeypatch):
    f = folders()
    above_cache = []

    def write(df, path, batch_id):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "InMemoryRelation" in plan
        above_cache.append(plan.split("InMemoryRelation")[0])
        keyed_log.write_batch_partition(df, path, batch_id)

    monkeypatch.setattr(jobs, "write_batch_partition", write)
    lines = [("listens/2026-01-01/c-1.log", n, datetime.datetime(2026, 1, 2), line) for n, line in enumerate(["9|1|0|1|0", "bad"])]
    land(spark, f["landing"], lines, LISTEN_SCHEMA, "0001")
    got = jobs.listen_ingest_stream(spark, f["landing"], f["out"], f["quarantine"], f["keys"], f["checkpoint"])
    assert rows(got.select("line_no", "user_id")) == [(0, "9")]
    assert rows(spark.read.parquet(f["quarantine"]).select("line", "reason")) == [("bad", "fields")]
    assert len(above_cache) == 2 and not any("Generate" in plan or "split" in plan for plan in above_cache)


def test_listens_per_day_counts_redelivery_once(spark):
    f = folders()
    t0 = datetime.datetime(2026, 1, 5, 1, 0)
    rows_ = [("listens/2026-01-01/c-1.log", 1, t0, "9|1|0|1|0"), ("listens/2026-01-01/c-1.log", 2, t0, "10|1|0|1|0")]
    redelivered = [(n, i, datetime.datetime(2026, 1, 7), line) for n, i, _, line in rows_]
    land(spark, f["landing"], rows_, LISTEN_SCHEMA, "0001")
    land(spark, f["landing"], redelivered, LISTEN_SCHEMA, "0002")
    got = rows(jobs.listens_per_day_stream(spark, f["landing"], f["out"], f["keys"], f["checkpoint"]))
    assert got == [(datetime.date(2026, 1, 1), 2, 2, 2)]


def test_listens_per_day_cache_new_lines_once(spark, monkeypatch):
    f = folders()
    cached = []

    def write(changes, path, batch_id, merge):
        cached.append(changes._jdf.queryExecution().optimizedPlan().toString().count("InMemoryRelation"))
        keyed_log.write_run(changes, path, batch_id, merge)

    monkeypatch.setattr(jobs, "write_run", write)
    name, landed = "listens/2026-01-01/c-1.log", datetime.datetime(2026, 1, 2)
    land(spark, f["landing"], [(name, 1, landed, "9|1|0|1|0")], LISTEN_SCHEMA, "0001")
    jobs.listens_per_day_stream(spark, f["landing"], f["out"], f["keys"], f["checkpoint"])
    # The second batch brings a known line again and a new one, so it looks up the stored keys.
    again = [(name, 1, landed, "9|1|0|1|0"), (name, 2, datetime.datetime(2026, 1, 4), "9|2|0|1|0")]
    land(spark, f["landing"], again, LISTEN_SCHEMA, "0002")
    got = jobs.listens_per_day_stream(spark, f["landing"], f["out"], f["keys"], f["checkpoint"])
    assert rows(got) == [(datetime.date(2026, 1, 1), 2, 1, 1)]
    assert cached == [1, 1]


def test_expense_ingest_matches_batch(spark, small_dir):
    f = folders()
    lines = expenses.expense_lines(spark, small_dir)
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    half = len(names) // 2
    for i, group in enumerate([names[:half], names[half:]]):
        part = [tuple(r) for r in lines.where(lines.file_name.isin(group)).collect()]
        land(spark, f["landing"], part, TEXT_SCHEMA, f"{i:04d}")
        got = jobs.expense_ingest_stream(spark, f["landing"], f["out"], f["quarantine"], f["keys"], f["checkpoint"])
    assert rows(got) == rows(expenses.parse_expenses(spark, small_dir))
    assert rows(spark.read.parquet(f["quarantine"]).drop("batch_id")) == rows(expenses.expense_rejects(spark, small_dir))


def test_employee_upsert_keeps_newest(spark, small_dir):
    f = folders()
    employees = hr.table(spark, small_dir, "employees")
    schema = employees.schema
    ordered = employees.orderBy(employees.extracted_at.desc()).collect()
    # Newest versions land first, older ones later: the older must not win.
    half = len(ordered) // 2
    land(spark, f["landing"], ordered[:half], schema, "0001")
    jobs.employee_upsert_stream(spark, f["landing"], f["out"], f["checkpoint"])
    land(spark, f["landing"], ordered[half:], schema, "0002")
    got = jobs.employee_upsert_stream(spark, f["landing"], f["out"], f["checkpoint"])
    assert rows(got) == rows(hr.employees_current(spark, small_dir))


def test_unique_listener_stream_matches_batch(spark, small_dir):
    f = folders()
    log = listens.listen_log(spark, small_dir)
    land(spark, f["landing"], log.collect(), LISTEN_SCHEMA, "0001")
    land(spark, f["landing"], log.limit(50).collect(), LISTEN_SCHEMA, "0002")
    got = jobs.unique_listener_stream(spark, f["landing"], f["out"], f["checkpoint"])
    assert rows(got) == rows(listens.unique_listener_count(spark, small_dir))


def test_a_late_file_opens_only_the_keys_that_may_hold_it(spark):
    keys = tempfile.mkdtemp(prefix="keys-") + "/keys"
    schema = "file_name string, line_no bigint"
    for batch_id in range(10):
        stored = [(f"listens/2026-01-{batch_id + 1:02d}/{n}.log", line) for n in range(20) for line in (1, 2)]
        ingest.record_keys(spark.createDataFrame(stored, schema), batch_id, keys)
    late = spark.createDataFrame([("listens/2026-01-03/7.log", 1), ("listens/2026-01-11/1.log", 1)], schema)
    prior = ingest.landed_before(late, 10, keys)
    assert {name.split("batch_id=")[1].split("/")[0] for name in prior.inputFiles()} == {"2"}
    assert ("listens/2026-01-03/7.log", 1) in rows(prior)
    # New files open none, and a replayed batch does not see its own keys.
    assert ingest.landed_before(late.where("file_name LIKE '%-11/%'"), 10, keys) is None
    assert ingest.landed_before(late, 2, keys) is None
    assert ingest.landed_before(late, 0, keys) is None


def test_new_lines_are_shuffled_and_cached_once(spark, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 2)
    keys = tempfile.mkdtemp(prefix="keys-") + "/keys"
    early, late = datetime.datetime(2026, 1, 2), datetime.datetime(2026, 1, 3)

    def landed(batch_id, *lines):
        fresh = ingest.new_lines(spark.createDataFrame(lines, LISTEN_SCHEMA), batch_id, keys, order_col="landed_at")
        return fresh, sorted(map(tuple, fresh.collect()), key=str)

    # A line without a file name is never known from an earlier batch.
    _, got = landed(0, ("a.log", 1, late, "x"), ("a.log", 1, early, None), ("a.log", 2, early, "y"), (None, 1, early, "z"), (None, 1, late, "z"))
    assert got == [("a.log", 1, early, None), ("a.log", 2, early, "y"), (None, 1, early, "z")]
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        fresh, got = landed(1, ("a.log", 1, late, "x"), ("a.log", 3, late, "w"), ("b.log", 1, late, "v"), ("b.log", 1, late, "v"), (None, 1, late, "z"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert got == [("a.log", 3, late, "w"), ("b.log", 1, late, "v"), (None, 1, late, "z")]
    plan = fresh._jdf.queryExecution().optimizedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("InMemoryRelation") == 1
    # One shuffle of the lines and one of the stored keys.
    assert plan.count("Exchange hashpartitioning") == 2


def test_a_log_of_many_batches_is_read_from_few_runs(spark):
    """Counts of a hundred batches equal their direct result, and the runs read grow with the logarithm only."""
    chance = random.Random(2)
    log, latest, sums = tempfile.mkdtemp(prefix="log-"), {}, {}
    for batch_id in range(100):
        changed = {chance.choice("abcdefgh"): chance.randrange(1000) for _ in range(3)}
        changes = spark.createDataFrame(list(changed.items()), "word string, n bigint").coalesce(1)
        keyed_log.write_run(changes, f"{log}/latest", batch_id, keyed_log.latest_of(["word"]))
        latest |= changed
        if batch_id < 20:
            keyed_log.write_run(changes, f"{log}/sums", batch_id, keyed_log.sums_of(["word"]))
            sums = {word: sums.get(word, 0) + changed.get(word, 0) for word in sums | changed}
    assert rows(keyed_log.read_runs(spark, f"{log}/latest", keyed_log.latest_of(["word"]))) == sorted(latest.items())
    assert rows(keyed_log.read_runs(spark, f"{log}/sums", keyed_log.sums_of(["word"]))) == sorted(sums.items())
    runs = keyed_log.fewest_runs(spark, f"{log}/latest")
    assert [run.rsplit("/", 1)[1] for run in runs] == ["run-0-63", "run-64-71", "run-72-79", "run-80-87", "run-88-95", "run-96-96", "run-97-97", "run-98-98", "run-99-99"]
    assert len(keyed_log.fewest_runs(spark, f"{log}/latest", before=64)) == 1
    # A merge that was cut short is not read: the smaller runs stand in for it.
    os.remove(f"{log}/latest/run-0-63/_SUCCESS")
    assert len(keyed_log.fewest_runs(spark, f"{log}/latest")) == 16
    assert rows(keyed_log.read_runs(spark, f"{log}/latest", keyed_log.latest_of(["word"]))) == sorted(latest.items())


def test_ingest_fails_when_the_stored_keys_are_gone(spark):
    f = folders()
    line = ("listens/2026-01-01/c-1.log", 1, datetime.datetime(2026, 1, 2), "9|1|0|1|0")
    land(spark, f["landing"], [line], LISTEN_SCHEMA, "0001")
    jobs.listen_ingest_stream(spark, f["landing"], f["out"], f["quarantine"], f["keys"], f["checkpoint"])
    land(spark, f["landing"], [line], LISTEN_SCHEMA, "0002")
    with pytest.raises(Exception, match="holds no changes of batch 0"):
        jobs.listen_ingest_stream(spark, f["landing"], f["out"], f["quarantine"], f["keys"] + "-lost", f["checkpoint"])


def test_a_run_takes_all_landed_files_in_one_batch(spark):
    f = folders()
    for n in range(3):
        land(spark, f["landing"], [(f"n/{n}.txt", 1, "red fish")], TEXT_SCHEMA, f"{n:04d}")
    jobs.word_count_stream(spark, f["landing"], f["out"], f["checkpoint"])
    assert os.listdir(f["out"]) == ["run-0-0"]


def test_hourly_windows_drop_rows_for_closed_hours(spark):
    f = folders()
    name = "listens/2026-01-02/c-{}.log"

    def file_rows(n, landed, count):
        return [(name.format(n), i + 1, landed, f"{n}{i}|7|0|0|0") for i in range(count)]

    day = datetime.datetime(2026, 1, 2)
    land(spark, f["landing"], file_rows(1, day.replace(hour=10), 3), LISTEN_SCHEMA, "0001")
    land(spark, f["landing"], file_rows(2, day.replace(hour=12, minute=30), 2), LISTEN_SCHEMA, "0002")
    land(spark, f["landing"], file_rows(3, day.replace(hour=13), 1), LISTEN_SCHEMA, "0003")
    # Lands once the watermark (latest landing less one hour) has passed the
    # end of its hour, and a batch has gone by since: the hour is closed.
    land(spark, f["landing"], file_rows(4, day.replace(hour=10, minute=15), 4), LISTEN_SCHEMA, "0004")
    land(spark, f["landing"], file_rows(5, day.replace(hour=15), 1), LISTEN_SCHEMA, "0005")
    got = jobs.hourly_listen_stream(spark, f["landing"], f["out"], f["checkpoint"], max_files=1)
    counts = {r["window_start"].hour: r["listens"] for r in got.collect()}
    assert counts == {10: 3, 12: 2, 13: 1, 15: 1}
