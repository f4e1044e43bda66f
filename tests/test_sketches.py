"""Approximate jobs meet their stated error bounds against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.plans import corpus, expenses, listens


def test_approx_top_words_bounds(spark, medium_dir):
    exact = {r[0]: r[1] for r in corpus.word_count(spark, medium_dir).collect()}
    total = sum(exact.values())
    approx = {r[0]: r[1] for r in corpus.approx_top_words(spark, medium_dir).collect()}
    assert len(approx) <= 100
    for word, n in exact.items():
        if n > total / 100:
            assert word in approx
    for word, est in approx.items():
        assert exact[word] <= est <= exact[word] + total / 1000
        assert exact[word] > total / 1000


def test_approx_distinct_words_per_file(spark, medium_dir):
    exact = {r[0]: r[3] for r in corpus.words_per_file(spark, medium_dir).collect()}
    est = {r[0]: r[1] for r in corpus.approx_distinct_words_per_file(spark, medium_dir).collect()}
    assert set(est) == set(exact)
    close = 0
    for name, n in exact.items():
        if n < 100:
            assert est[name] == n
        close += abs(est[name] - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_approx_unique_listeners(spark, medium_dir):
    exact = listens.unique_listener_count(spark, medium_dir).collect()[0][0]
    est = listens.approx_unique_listeners(spark, medium_dir).collect()[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_listeners_per_day(spark, medium_dir):
    valid = listens.parse_listens(spark, medium_dir)
    exact = {r[0]: r[1] for r in valid.groupBy("listen_date").agg(F.count_distinct("user_id")).collect()}
    est = {r[0]: r[1] for r in listens.approx_listeners_per_day(spark, medium_dir).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())
    assert close >= 0.95 * len(exact)


def test_approx_expense_quantiles_ranks(spark, medium_dir):
    records = expenses.parse_expenses(spark, medium_dir)
    amounts: dict[str, list[int]] = {}
    for cat, value in records.select("category", "expenses").collect():
        amounts.setdefault(cat, []).append(value)
    got = expenses.approx_expense_quantiles(spark, medium_dir).collect()
    assert len(got) == 5 * len(amounts)
    for cat, q, value in got:
        values = sorted(amounts[cat])
        n = len(values)
        assert value in values
        lo = values.index(value) + 1
        hi = n - values[::-1].index(value)
        # Some rank held by this value is within 0.01 N of q N.
        assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
