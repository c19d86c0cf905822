"""Conversations as one training text each, with the parts that training learns from.

A template names the control strings around each turn's role and text. All of
them begin with ``<|``. Inside roles and texts, a backslash goes into each ``<|``,
and one more into each ``<\\|``, ``<\\\\|`` and so on, which can be undone and leaves
no control string. A finite-state machine over the roles checks the order of the
turns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"
    #: Roles whose texts are learned from.
    learned: tuple[str, ...] = ("assistant",)
    #: Which role may follow which; "" stands for the start.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def __post_init__(self):
        if not all(mark.startswith("<|") for mark in (self.turn, self.text, self.end)):
            raise ValueError("control strings must begin with <|")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, in_order, segments``.

    ``segments`` is an array of (text, learned); joined, the texts are the
    formatted conversation. ``in_order`` tells whether the roles follow the
    template's order. Conversations out of order are formatted all the same.

    Rows stand in the order of ``turn``, null first, ties in the order of role and
    text; repeated rows are repeated turns. Null roles and texts count as empty.
    Rows without a conversation id are one conversation.
    """
    said = F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    grouped = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    steps = F.array(*[F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after])
    state = F.aggregate(
        "turns",
        F.lit(""),
        lambda last, t: F.when(F.array_contains(steps, F.concat(last, F.lit("\n"), t["role"])), t["role"]).otherwise("\n"),
    )

    def segment(value: Column, learned: Column | None = None) -> Column:
        return F.struct(value.alias("text"), (F.lit(False) if learned is None else learned).alias("learned"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.turn), escaped(t["role"]), F.lit(template.text))),
                segment(escaped(t["text"]), t["role"].isin(*template.learned)),
                segment(F.lit(template.end)),
            ),
        )
    )
    return grouped.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), (state != "\n").alias("in_order"), segments.alias("segments")
    )


def formatted_text(segments: Column | str) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column | str) -> Column:
    """All texts under the loss mask, as they were said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column | str, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) turns of a formatted conversation."""
    quoted = {name: r"\Q" + getattr(template, name) + r"\E" for name in ("turn", "text", "end")}
    parts = F.filter(F.split(formatted, quoted["turn"]), lambda part: part != "")

    def turn(part: Column) -> Column:
        return F.transform(
            F.array(F.split(part, quoted["text"])),
            lambda halves: F.struct(
                unescaped(halves[0]).alias("role"),
                unescaped(F.regexp_replace(halves[1], quoted["end"] + r"\z", "")).alias("text"),
            ),
        )[0]

    return F.transform(parts, turn)
