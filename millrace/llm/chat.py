"""Chat formatting: turn order, control marks and loss flags from one template.

The template is data: control strings, the roles that are trained on, and a
finite-state machine over roles. Formatting uses built-in functions only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which are trained on, and which may follow which.

    A turn is written as ``turn_start role \\n text turn_end \\n``. ``moves`` maps
    a state and a role to the next state; a conversation is well-formed if its
    roles lead from ``first_state`` to one of ``last_states``. All control
    strings begin with ``<|``, which cannot occur in an escaped text.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    first_state: str = "start"
    last_states: tuple[str, ...] = ("answered",)
    moves: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "instructed",
            ("start", "user"): "asked",
            ("instructed", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )


def escape(text: Column) -> Column:
    r"""Put one more backslash into every ``<|``, ``<\|``, ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """(conv_id, well_formed, segments, formatted), one row per conversation.

    ``turns`` has conv_id, turn, role and text. ``segments`` lists the formatted
    text in order as (text, loss); loss is true for the texts of trained roles
    and false for all control strings and other texts. ``formatted`` is all
    segments joined. ``well_formed`` tells whether the roles keep to the
    template's state machine; conversations that do not are formatted as well.

    Null texts and roles count as empty. Rows are ordered by turn, then role and
    text; repeated rows are all kept. Rows with a null conv_id form one
    conversation.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    moves = F.create_map(
        *(part for (state, role), after in template.moves.items() for part in (F.array(F.lit(state), F.lit(role)), F.lit(after)))
    )
    last_state = F.aggregate(
        "turns",
        F.lit(template.first_state),
        lambda state, row: F.coalesce(F.try_element_at(moves, F.array(state, row["role"])), F.lit("broken")),
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda row: F.array(
                segment(F.concat(F.lit(template.turn_start), _escape_role(row["role"]), F.lit("\n")), F.lit(False)),
                segment(escape(row["text"]), row["role"].isin(*template.trained_roles)),
                segment(F.lit(template.turn_end + "\n"), F.lit(False)),
            ),
        )
    )
    return gathered.select(
        "conv_id", last_state.isin(*template.last_states).alias("well_formed"), segments.alias("segments")
    ).withColumn("formatted", F.array_join("segments.text", ""))


def read_back(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    marked = F.split(formatted, "\\Q" + template.turn_start + "\\E")
    tail = len(template.turn_end) + 1

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        first = F.length(role) + 2
        return F.struct(
            _unescape_role(role).alias("role"),
            unescape(F.substring(part, first, F.length(part) - first + 1 - tail)).alias("text"),
        )

    return F.transform(F.slice(marked, F.lit(2), F.greatest(F.size(marked) - 1, F.lit(0))), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What a reader of the formatted conversations gets back, as lengths and digests.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` and ``loss_chars`` all text under the loss flags.
    """
    formatted = format_conversations(turns, template).select(
        "conv_id",
        "well_formed",
        F.length("formatted").alias("formatted_chars"),
        read_back(F.col("formatted"), template).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda part: part["loss"]), lambda part: unescape(part["text"])), ""
        ).alias("loss"),
    )
    lines = F.transform("turns", lambda row: F.concat(row["role"], F.lit("\n"), row["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
        "well_formed",
    )
