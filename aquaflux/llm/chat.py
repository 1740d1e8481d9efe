"""Chat formatting by a declarative template, with a loss mask.

A conversation becomes a list of text segments, each with a flag that says
whether a model is trained on it. A finite-state machine over the roles checks
the order of turns. Everything is SQL functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around each turn, the roles trained on, and the turns that may follow each other.

    Markers start with ``<|`` and end with ``|>``. ``order`` maps a state (the
    last role, or 'start') to the roles that may come next; a conversation may
    end after a role in ``ends``.
    """

    open: str = "<|im_start|>"
    after_role: str = "\n"
    close: str = "<|im_end|>"
    after_turn: str = "\n"
    trained: Sequence[str] = ("assistant",)
    order: Mapping[str, Sequence[str]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: Sequence[str] = ("assistant",)


CHATML = ChatTemplate()
_LINE_BREAK = "<|nl|>"  # stands for a line break inside a role


def escape(text: Column) -> Column:
    """Break up every ``<|`` in a text with a backslash, adding one to those that have some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Format conversations given as rows (``conv_id``, ``turn``, ``role``, ``text``).

    Returns per conversation ``conv_id``, ``n_turns``, ``valid`` (whether the
    order of roles and the last role are allowed), ``segments`` (text, loss) and
    ``formatted``, the segments' texts joined. Turns are ordered by ``turn``
    (nulls first), ties by role and text, repeated rows all count; null role
    or text is empty. Rows with a null conv_id form one conversation. A
    conversation is one training example, so its turns are gathered in one row.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select("conv_id", F.struct(F.col("turn"), text("role").alias("role"), text("text").alias("text")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    moves = [f"{a}>{b}" for a, following in template.order.items() for b in following]
    step = lambda state, t: F.when(F.concat(state, F.lit(">"), t["role"]).isin(moves), t["role"]).otherwise(F.lit("?"))
    last = F.aggregate("turns", F.lit("start"), step)

    def segments(t: Column) -> Column:
        role = F.replace(escape(t["role"]), F.lit("\n"), F.lit(_LINE_BREAK))
        part = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
        return F.array(part(F.concat(F.lit(template.open), role, F.lit(template.after_role)), F.lit(False)),
                       part(escape(t["text"]), t["role"].isin(list(template.trained))),
                       part(F.lit(template.close + template.after_turn), F.lit(False)))

    made = grouped.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                          last.isin(list(template.ends)).alias("valid"),
                          F.flatten(F.transform("turns", segments)).alias("segments"))
    return made.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parse_formatted(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    pieces = F.filter(F.split(formatted, _literal(template.open)), lambda piece, i: i > 0)

    def turn(piece: Column) -> Column:
        at = F.instr(piece, F.lit(template.after_role))
        role = F.substring(piece, F.lit(1), at - 1)
        end = F.char_length(piece) - at - len(template.after_role) + 1 - len(template.close + template.after_turn)
        text = F.substring(piece, at + len(template.after_role), end)
        return F.struct(unescape(F.replace(role, F.lit(_LINE_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def _literal(text: str) -> str:
    return "\\Q" + text + "\\E"


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")
