"""Chat formatting: turns become one training text with a loss flag on every segment.

A :class:`ChatTemplate` states the control strings, the roles whose text is
learned, and the allowed order of roles as a finite-state machine. Control
strings all start with ``<|``. Inside roles and texts every ``<|`` gets a
backslash after its ``<``, so no text can forge a turn, and
:func:`read_turns` restores roles and texts exactly.

Everything is built from SQL functions, one row per conversation.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _chat_order() -> dict[str, dict[str, str]]:
    return {
        "start": {"system": "system", "user": "user"},
        "system": {"user": "user"},
        "user": {"assistant": "assistant"},
        "assistant": {"user": "user"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings around a turn, learned roles, and the role order.

    ``order`` maps a state and a role to the next state; a conversation is
    well ordered when every step exists and the last state is in ``final``.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    order: Mapping[str, Mapping[str, str]] = field(default_factory=_chat_order)
    final: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = (self.turn, self.text, self.end)
        if len(set(controls)) < 3 or not all(c.startswith("<|") and "<" not in c[1:] for c in controls):
            raise ValueError("the three control strings must differ, start with '<|' and hold no further '<'")
        if any(a != b and b.startswith(a) for a in controls for b in controls):
            raise ValueError("no control string may begin another")


def escape(text: Column) -> Column:
    """Put a backslash after the ``<`` of each ``<|``, and one more where backslashes already stand between."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _well_ordered(roles: Column, template: ChatTemplate) -> Column:
    steps = [F.lit(x) for s, by in template.order.items() for r, to in by.items() for x in (f"{s}\n{r}", to)]
    last = F.aggregate(
        roles,
        F.lit("start"),
        lambda state, role: F.coalesce(F.try_element_at(F.create_map(*steps), F.concat(state, F.lit("\n"), role)), F.lit("invalid")),
    )
    return last.isin(*template.final)


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, loss) in order, ``formatted`` (all of them joined), ``well_ordered``.

    Expects ``conv_id, turn, role, text``; further columns are ignored. Rows
    are taken by ``turn`` (a null turn first), equal turns by role and text;
    repeated rows stay. A null role or text counts as empty. Rows without a
    ``conv_id`` form one conversation. Conversations out of order are
    formatted too and only flagged. No rows in, no rows out.
    """
    template = template or ChatTemplate()
    said = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(
        F.transform(
            "said",
            lambda t: F.array(
                segment(F.concat(F.lit(template.turn), escape(t["role"]), F.lit(template.text)), F.lit(False)),
                segment(escape(t["text"]), t["role"].isin(*template.loss_roles)),
                segment(F.lit(template.end), F.lit(False)),
            ),
        )
    )
    return rows.select(
        "conv_id",
        segments.alias("segments"),
        _well_ordered(F.col("said.role"), template).alias("well_ordered"),
    ).withColumn("formatted", F.concat_ws("", F.col("segments.text")))


def _literal(text: str) -> str:
    return r"\Q" + text + r"\E"


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns of a formatted text, as an array of (role, text) without escapes."""
    template = template or ChatTemplate()
    pieces = F.split(formatted, _literal(template.turn))
    parts = F.slice(pieces, F.lit(2), F.size(pieces))

    def turn(part: Column) -> Column:
        fields = F.split(part, _literal(template.text) + "|" + _literal(template.end))
        return F.struct(unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text"))

    return F.transform(parts, turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, without escapes."""
    return F.concat_ws("", F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and report, read back from the result, its turns and its learned text as digests."""
    out = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return out.withColumn("learned", learned_text(F.col("segments"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "well_ordered",
    )
