"""Row forms hold exactly what the one-list-per-group results hold."""

from __future__ import annotations

from collections import Counter

from millrace.plans import corpus, listens, records


def test_dna_members_rebuild_the_groups(spark, small_dir):
    rebuilt: dict = {}
    for r in records.dna_group_members(spark, small_dir).collect():
        rebuilt.setdefault(r["sequence"], []).extend([r["user_id"]] * r["copies"])
    groups = {r["sequence"]: list(r["users"]) for r in records.dna_groups(spark, small_dir).collect()}
    assert {k: sorted(v, key=lambda u: u.encode()) for k, v in rebuilt.items()} == groups


def test_distinct_word_rows_rebuild_the_lists(spark, small_dir):
    rebuilt: dict = {}
    for r in corpus.distinct_words_by_length_rows(spark, small_dir).collect():
        rebuilt.setdefault(r["length"], []).append(r["word"])
    lists = {r["length"]: list(r["words"]) for r in corpus.distinct_words_by_length(spark, small_dir).collect()}
    assert {k: sorted(v, key=lambda w: w.encode()) for k, v in rebuilt.items()} == lists


def test_word_rows_rebuild_the_token_lists(spark, small_dir):
    rebuilt: dict = {}
    for r in corpus.words_by_length_counts(spark, small_dir).collect():
        rebuilt.setdefault(r["length"], Counter())[r["word"]] += r["n"]
    lists = {r["length"]: Counter(r["words"]) for r in corpus.words_by_length(spark, small_dir).collect()}
    assert rebuilt == lists


def test_listener_rows_rebuild_the_roster(spark, small_dir):
    users = sorted((r["user_id"] for r in listens.distinct_listeners(spark, small_dir).collect()),
                   key=lambda u: u.encode())
    roster = listens.unique_listener_roster(spark, small_dir).collect()[0]
    assert list(roster["users"]) == users and roster["n"] == len(users)


def test_shared_rows_rebuild_the_lists(spark, small_dir):
    for rows, lists in (
        (records.shared_sequence_users, records.shared_sequences),
        (records.ambiguous_title_artists, records.titles_with_several_artists),
    ):
        rebuilt: dict = {}
        for key, value in rows(spark, small_dir).collect():
            rebuilt.setdefault(key, []).append(value)
        expected = {r[0]: list(r[1]) for r in lists(spark, small_dir).collect()}
        assert {k: sorted(v, key=lambda x: x.encode()) for k, v in rebuilt.items()} == expected
