"""Format conversations as training texts, with a loss flag for every segment.

A template states how turns are marked, which roles are learned from, and as a
finite-state machine over roles which orders of turns are allowed.  Each turn
becomes three segments: its opening mark, its text and its closing mark.  Only
the text of a learned role carries the loss flag.

A text may hold the template's own marks.  There a backslash goes in after the
mark's first character (``<s>`` becomes ``<\\s>``), and one more if backslashes
already stand there, so reading back restores every text exactly.

Defined results: rows are ordered by turn (NULL first), ties by role and text, and
repeated rows are turns of their own.  NULL texts and roles count as empty.  Roles
without marks in the template are written by name.  A conversation that breaks the
order of turns is formatted all the same, with ``in_order`` false.  An empty table
gives an empty result.  Other columns are left out.  A conversation is one row of
the result, so it has to fit into one.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.tables import plain_text


@dataclass(frozen=True)
class Marks:
    """What stands before and after the text of a turn, and whether the text is learned."""

    opening: str
    closing: str
    learned: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Marks per role, and the roles that may follow each state.

    A state is the role of the turn before, or ``start``; ``ends`` holds the
    states in which a conversation may stop.
    """

    roles: Mapping[str, Marks]
    follows: Mapping[str, tuple[str, ...]]
    ends: tuple[str, ...]
    #: Marks before the name of any other role, between name and text, and after the text.
    named: tuple[str, str, str] = ("<role>", "<text>", "</text>")
    marks: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        marks = (*(m for role in self.roles.values() for m in (role.opening, role.closing)), *self.named)
        firsts = {mark[:1] for mark in marks}
        if len(set(marks)) < len(marks) or any(len(mark) < 2 or "\\" in mark for mark in marks):
            raise ValueError("marks must differ, have two characters or more and hold no backslash")
        if any(first in mark[1:] for first in firsts for mark in marks):
            raise ValueError("a mark may hold no character that marks begin with, except as its first")
        if any(a != b and b.startswith(a) for a in marks for b in marks):
            raise ValueError("no mark may begin with another one")
        object.__setattr__(self, "marks", marks)

    def _rests(self, pattern: str) -> str:
        """``pattern`` for each first character, before backslashes and the rest of a mark."""
        rests: dict[str, list[str]] = {}
        for mark in self.marks:
            rests.setdefault(re.escape(mark[0]), []).append(re.escape(mark[1:]))
        return "|".join(f"{pattern.format(first)}(?=\\\\*(?:{'|'.join(ends)}))" for first, ends in rests.items())

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._rests("{}"), "$0\\\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._rests("(?<={})\\\\"), "")


#: Instructions in brackets, answers between sentence marks; answers are learned.
INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Marks("<SYS>", "</SYS>"),
        "user": Marks("[INST]", "[/INST]"),
        "assistant": Marks("<s>", "</s>", learned=True),
    },
    follows={"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    ends=("assistant",),
)


def _in_order(turns: Column, template: ChatTemplate) -> Column:
    """Whether the state machine accepts the roles of these turns."""
    steps = F.create_map(*[F.lit(x) for state, roles in template.follows.items() for role in roles for x in (f"{state} {role}", role)])
    state = F.aggregate(turns, F.lit("start"), lambda state, turn: F.coalesce(steps[F.concat_ws(" ", state, turn["role"])], F.lit("")))
    return state.isin(*template.ends)


def _segments(turns: Column, template: ChatTemplate) -> Column:
    """Opening mark, text and closing mark of every turn, each with its loss flag."""
    marks = F.create_map(
        *[
            part
            for role, m in template.roles.items()
            for part in (F.lit(role), F.struct(F.lit(m.opening).alias("opening"), F.lit(m.closing).alias("closing"), F.lit(m.learned).alias("learned")))
        ]
    )
    before, between, after = template.named

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(turn: Column) -> Column:
        known = marks[turn["role"]]
        opening = F.coalesce(known["opening"], F.concat(F.lit(before), template.escape(turn["role"]), F.lit(between)))
        return F.array(
            segment(opening, F.lit(False)),
            segment(template.escape(turn["text"]), F.coalesce(known["learned"], F.lit(False))),
            segment(F.coalesce(known["closing"], F.lit(after)), F.lit(False)),
        )

    return F.flatten(F.transform(turns, written))


def format_conversations(
    rows: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``in_order``, ``segments`` (text and loss flag) and ``formatted``."""
    one = F.struct(F.col(turn).alias("turn"), plain_text(F.col(role)).alias("role"), plain_text(F.col(text)).alias("text"))
    turns = rows.groupBy(F.col(key).alias("conv_id")).agg(F.sort_array(F.collect_list(one)).alias("turns"))
    return turns.select(
        "conv_id", _in_order(F.col("turns"), template).alias("in_order"), _segments(F.col("turns"), template).alias("segments")
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """The turns (role and text) that a formatted conversation holds."""
    before, between, after = template.named
    closings = [m.closing for m in template.roles.values()] + [after]
    written = F.split(formatted, "|".join(map(re.escape, closings)))

    def turn(part: Column) -> Column:
        name = F.substring_index(part, between, 1)
        read = F.struct(
            template.unescape(F.substr(name, F.lit(len(before) + 1))).alias("role"),
            F.substr(part, F.length(name) + len(between) + 1).alias("text"),
        )
        for role, m in template.roles.items():
            own = F.struct(F.lit(role).alias("role"), F.substr(part, F.lit(len(m.opening) + 1)).alias("text"))
            read = F.when(part.startswith(m.opening), own).otherwise(read)
        return F.struct(read["role"].alias("role"), template.unescape(read["text"]).alias("text"))

    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), turn)


def chat_report(rows: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """Format every conversation, read the result back, and report sizes and digests of what it holds."""
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    found = format_conversations(rows, template=template).select(
        "conv_id", "in_order", read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(learned, "").alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "in_order",
    )
