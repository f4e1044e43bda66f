"""Tracks that listeners have not played yet but are likely to.

Listeners and tracks get a few latent factors each, fitted by alternating least
squares to how often every listener played every track (``pyspark.ml``'s ALS for
implicit feedback). A track suits a listener as far as their factors agree, and it
gets a head start by the share of all listeners who play it: where tastes tell little,
the common favourites are the best guess. How much that counts is chosen by trial, on
plays that some of the listeners' factors were fitted without.

To recommend, the factors of up to :data:`TRACKS_PER_PASS` tracks are sent to every
task, which scores them for its listeners in blocks, leaves out what they have
played and keeps each listener's best. More tracks take more passes, so neither a
task nor the driver ever holds the factors of all tracks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.tokens import running_total
from millrace.plans.listens import listen_log, valid_listens
from millrace.session import materialize

TRACKS_PER_PASS = 250_000
#: Weights of a track's share of listeners that are tried, and one in how many listeners takes part.
POPULARITY = (0.1, 3.0, 100.0)
TRIAL_LISTENERS = 20
_SCORES_AT_ONCE = 8_000_000


def play_counts(listens: DataFrame) -> DataFrame:
    """``user_id, track_id, plays`` of every pair in the listens."""
    return listens.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("plays"))


def _numbered(plays: DataFrame, key: str, number: str) -> DataFrame:
    """Every different ``key`` with a whole number from 1 on, as the model needs."""
    keys = plays.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_one", F.lit(1))
    return running_total(keys, key, "_one", number).withColumn(number, F.col(number).cast("int"))


def _best_unplayed(listeners: DataFrame, first: int, factors: np.ndarray, k: int) -> DataFrame:
    """``user_no, track_no, score``: the ``k`` best tracks, numbered from ``first`` on, that each listener has not played."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, _SCORES_AT_ONCE // len(factors))
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                users = part.column("user_no").to_numpy()
                scores = np.array(part.column("features").to_pylist(), dtype=np.float32) @ factors.T
                for row, played in enumerate(part.column("played")):
                    if played.is_valid:
                        scores[row, played.values.to_numpy() - first] = -np.inf
                best = np.argpartition(-scores, min(k, len(factors)) - 1, axis=1)[:, :k]
                found = np.take_along_axis(scores, best, axis=1)
                row, place = np.nonzero(found > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(users[row]), pa.array((best[row, place] + first).astype(np.int32)), pa.array(found[row, place])],
                    ["user_no", "track_no", "score"],
                )

    return listeners.select("user_no", "features", "played").mapInArrow(score, "user_no int, track_no int, score float")


def _best_tracks(listeners: DataFrame, tracks: DataFrame, pairs: DataFrame, most: int, popularity: float, k: int) -> DataFrame:
    """``user_no, track_no, score, rank``: the ``k`` best tracks that are not among each listener's ``pairs``."""
    # The share of listeners is one more factor, which weighs the same for every listener.
    weighted = listeners.withColumn("features", F.concat("features", F.array(F.lit(popularity).cast("float"))))
    found = None
    for first in range(1, most + 1, TRACKS_PER_PASS):
        in_pass = F.col("track_no").between(first, first + TRACKS_PER_PASS - 1)
        rows = tracks.where(in_pass).toArrow()
        factors = np.array(rows["features"].to_pylist(), dtype=np.float32)
        matrix = np.zeros((min(TRACKS_PER_PASS, most + 1 - first), factors.shape[1] if len(factors) else 1), dtype=np.float32)
        matrix[rows["track_no"].to_numpy() - first] = factors
        played = pairs.where(in_pass).groupBy("user_no").agg(F.collect_list("track_no").alias("played"))
        best = _best_unplayed(weighted.join(played, "user_no", "left"), first, matrix, k)
        found = best if found is None else found.union(best)
    rank = F.row_number().over(Window.partitionBy("user_no").orderBy(F.desc("score"), "track_no"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def recommend_tracks(
    plays: DataFrame, k: int = 10, factors: int = 16, rounds: int = 8, alpha: float = 10.0, regularization: float = 0.1, seed: int = 7
) -> DataFrame:
    """``user_id, rank, track_id, score``: up to ``k`` unplayed tracks for every listener, best first.

    ``plays`` holds one row per ``user_id, track_id`` with the number of ``plays``;
    rows without a user or track are ignored. Plays count by their logarithm, so
    one listener who repeats a track a thousand times does not outweigh a hundred
    who chose it. A listener who has played nearly all tracks gets fewer.
    """
    users, tracks = materialize(_numbered(plays, "user_id", "user_no")), materialize(_numbered(plays, "track_id", "track_no"))
    most = tracks.agg(F.max("track_no")).first()[0]
    if most is None:
        return plays.select("user_id", F.lit(0).alias("rank"), "track_id", F.lit(0.0).cast("float").alias("score")).where(F.lit(False))
    pairs = materialize(
        plays.join(users, "user_id").join(tracks, "track_id").select("user_no", "track_no", F.log1p("plays").cast("float").alias("weight"))
    )
    # One play of every twentieth listener who has several is kept for the trial.
    drawn = F.max_by("track_no", F.xxhash64("user_no", "track_no")).alias("track_no")
    trial = pairs.where(F.pmod(F.xxhash64("user_no"), F.lit(TRIAL_LISTENERS)) == 0).groupBy("user_no")
    held = materialize(trial.agg(drawn, F.count(F.lit(1)).alias("n")).where("n > 1").select("user_no", "track_no"))
    known = materialize(pairs.join(held, ["user_no", "track_no"], "left_anti"))
    model = ALS(
        rank=factors, maxIter=rounds, regParam=regularization, alpha=alpha, implicitPrefs=True, seed=seed,
        userCol="user_no", itemCol="track_no", ratingCol="weight",
    ).fit(known)
    listeners = materialize(model.userFactors.withColumnRenamed("id", "user_no"))
    share = known.groupBy("track_no").agg((F.count(F.lit(1)) / listeners.count()).cast("float").alias("share"))
    suited = materialize(
        model.itemFactors.withColumnRenamed("id", "track_no")
        .join(share, "track_no")
        .select("track_no", F.concat("features", F.array("share")).alias("features"))
    )

    asked = materialize(listeners.join(held, "user_no", "left_semi"))
    of_asked = known.join(held, "user_no", "left_semi")
    hits = {
        popularity: _best_tracks(asked, suited, of_asked, most, popularity, k).join(held, ["user_no", "track_no"], "left_semi").count()
        for popularity in POPULARITY
    }
    best = _best_tracks(listeners, suited, pairs, most, max(hits, key=hits.get), k)
    return best.join(users, "user_no").join(tracks, "track_no").select("user_id", "rank", "track_id", "score")


def track_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten tracks for every listener that they have not played yet."""
    listens = valid_listens(listen_log(spark, data_dir))
    return recommend_tracks(materialize(play_counts(listens)))
