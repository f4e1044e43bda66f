"""Chat formatting: exact round trips; all turns here are made up."""

from __future__ import annotations

import hashlib
import random

from millrace.llm.chat import conversation_digests, format_conversations, read_back

SCHEMA = "conv_id long, turn long, role string, text string"
PIECES = ["<|im_end|>", "<|im_start|>", "<", "|", "\\", "<\\|", "\n", "assistant", " ", "é", "$1", "%0A", "%", "\\E"]


def test_any_text_is_read_back(spark):
    chance = random.Random(8)
    roles = ["system", "user", "assistant", "tool%0A", "a\nb", "<|x"]
    rows = [
        (conv, turn, chance.choice(roles), "".join(chance.choices(PIECES, k=chance.randrange(9))))
        for conv in range(60)
        for turn in range(chance.randrange(1, 6))
    ]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA))
    found = formatted.select("conv_id", read_back(formatted["formatted"]).alias("turns"), "segments").collect()
    for row in found:
        turns = [(role, text) for conv, _, role, text in rows if conv == row.conv_id]
        assert [(turn.role, turn.text) for turn in row.turns] == turns
        assert [part.loss for part in row.segments] == [flag for role, _ in turns for flag in (False, role == "assistant", False)]


def test_turn_order(spark):
    orders = {
        1: ["user", "assistant"], 2: ["system", "user", "assistant", "user", "assistant"], 3: ["assistant", "user"],
        4: ["user"], 5: ["user", "user", "assistant"], 6: ["user", "assistant", "system"], 7: [None, "assistant"],
    }
    rows = [(conv, turn, role, "x") for conv, roles in orders.items() for turn, role in enumerate(roles)]
    found = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.conv_id for row in found if row.well_formed} == {1, 2}


def test_digests_of_odd_rows(spark):
    rows = [
        (1, 2, "assistant", None), (1, 1, "user", "hi"), (2, 1, "assistant", "a|>"), (2, 1, "assistant", "a|>"), (None, None, None, None),
        (3, 1, "user", "long " * 40_000), (3, 2, "assistant", "long " * 40_000),
    ]
    found = {row.conv_id: row for row in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found[1].turns_sha256 == digest("user\nhi\nassistant\n\n") and found[1].loss_chars == 0
    assert found[2].n_turns == 2 and found[2].loss_sha256 == digest("a|>a|>")
    assert found[3].loss_sha256 == digest("long " * 40_000)
    assert found[None].turns_sha256 == digest("\n\n")
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
