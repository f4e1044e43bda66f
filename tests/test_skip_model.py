"""The skip model equals the maximum-likelihood fit found by Newton's method."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from millrace.plans import listens


def newton_fit(cells):
    x = np.array([[1.0, s, r] for s, r, _, _ in cells])
    n = np.array([c[2] for c in cells])
    y = np.array([c[3] for c in cells])
    beta = np.zeros(3)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (y - n * p)
        hess = (x * (n * p * (1 - p))[:, None]).T @ x
        beta = beta + np.linalg.solve(hess, grad)
    return beta


def test_skip_model_is_mle(spark, medium_dir):
    valid = listens.parse_listens(spark, medium_dir)
    grouped = valid.groupBy("shared", "radio").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("skip").cast("int")).alias("skips")
    )
    cells = [(float(r["shared"]), float(r["radio"]), float(r["n"]), float(r["skips"])) for r in grouped.collect()]
    expected = newton_fit(cells)
    got = {r[0]: (r[1], r[2]) for r in listens.skip_model(spark, medium_dir).collect()}
    assert np.allclose([got["intercept"][0], got["shared"][0], got["radio"][0]], expected, atol=1e-4)
    shared_rate = sum(c[3] for c in cells if c[0] == 1) / sum(c[2] for c in cells if c[0] == 1)
    assert abs(got["shared"][1] - shared_rate) < 1e-9


def test_skip_model_scores_match_a_direct_average(spark, small_dir):
    coef = {r["term"]: r["coef"] for r in listens.skip_model(spark, small_dir).collect()}
    rows = listens.parse_listens(spark, small_dir).select("track_id", "shared", "radio", "skip").collect()
    per_track: dict = {}
    for r in rows:
        logit = coef["intercept"] + coef["shared"] * r["shared"] + coef["radio"] * r["radio"]
        acc = per_track.setdefault(r["track_id"], [0, 0.0, 0])
        acc[0] += 1
        acc[1] += 1 / (1 + np.exp(-logit))
        acc[2] += int(r["skip"])
    got = {r["track_id"]: r for r in listens.skip_model_scores(spark, small_dir).collect()}
    assert set(got) == set(per_track)
    for track, (n, predicted, skips) in per_track.items():
        row = got[track]
        assert row["listens"] == n
        assert abs(row["predicted_skip_rate"] - predicted / n) < 1e-9
        assert abs(row["actual_skip_rate"] - skips / n) < 1e-12
        assert abs(row["excess_skip_rate"] - (skips - predicted) / n) < 1e-9
