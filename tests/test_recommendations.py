"""Recommended tracks: nothing played, better than the charts, whatever the number of passes."""

from __future__ import annotations

import random

import pytest

from millrace.plans import recommendations
from millrace.plans.recommendations import recommend_tracks

PLAYS = "user_id string, track_id string, plays long"


@pytest.fixture(scope="module")
def tastes():
    """Made-up plays of listeners who mostly keep to one of eight tastes, and one held-out track each."""
    chance = random.Random(4)
    held, plays = {}, []
    for user in range(600):
        own = [f"{user % 8}-{n}" for n in range(25)]
        played = chance.sample(own, 12) + [f"hit-{n}" for n in range(15) if chance.random() < 0.2]
        held[f"u{user}"] = played.pop(chance.randrange(len(played)))
        plays += [(f"u{user}", track, chance.choice([1, 1, 2, 30])) for track in played]
    plays += [("bot", track, 500) for track in {track for _, track, _ in plays}]
    return plays, held


@pytest.mark.parametrize("tracks_per_pass", [250_000, 90])
def test_recommendations_beat_the_most_played_tracks(spark, monkeypatch, tastes, tracks_per_pass):
    monkeypatch.setattr(recommendations, "TRACKS_PER_PASS", tracks_per_pass)
    plays, held = tastes
    found: dict[str, list] = {}
    for row in recommend_tracks(spark.createDataFrame(plays, PLAYS)).orderBy("user_id", "rank").collect():
        found.setdefault(row.user_id, []).append(row.track_id)
    played: dict[str, set] = {}
    listeners: dict[str, int] = {}
    for user, track, _ in plays:
        played.setdefault(user, set()).add(track)
        listeners[track] = listeners.get(track, 0) + 1
    charts = sorted(listeners, key=listeners.get, reverse=True)

    assert "bot" not in found and len(found) == 600
    assert all(len(tracks) == len(set(tracks)) == 10 and not played[user] & set(tracks) for user, tracks in found.items())
    hits = sum(track in found[user] for user, track in held.items())
    popular = sum(track in [t for t in charts if t not in played[user]][:10] for user, track in held.items())
    assert hits > 2 * popular and popular > 50


def test_odd_plays(spark):
    plays = spark.createDataFrame([("a", "1", 1), ("a", None, 5), (None, "1", 2), ("b", "2", 1)], PLAYS)
    assert sorted((row.user_id, row.rank, row.track_id) for row in recommend_tracks(plays).collect()) == [("a", 1, "2"), ("b", 1, "1")]
    assert recommend_tracks(plays.where("false")).count() == 0
