"""Conversations against a plain Python version; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from panelwright.llm.chat_format import INSTRUCTION_TEMPLATE, ChatTemplate, Marks, chat_report, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, turns string, segments int"


def _rows():
    rng = random.Random(8)
    parts = [*INSTRUCTION_TEMPLATE.marks, "<", "[", "\\", "\\s>", "\\\\INST]", "/s>", "é\n", "$0", "ok ", "<\\s>", "[\\\\/INST]", ""]
    roles = ["user", "assistant", "system", "tool", "<s>", None]
    rows = [(c, t, rng.choice(roles), "".join(rng.choices(parts, k=rng.randint(0, 12)))) for c in range(60) for t in range(rng.randint(1, 7))]
    rows += [(100, 1, "assistant", "b"), (100, 0, "user", "a"), (101, 0, "user", None), (101, 0, "user", None), (None, None, None, None)]
    return [(*row, None, None) for row in rows] + [(102, 0, "user", "long " * 200_000, "x", 1), (102, 1, "assistant", "</s>" * 50_000, "x", 1)]


def test_every_turn_and_learned_text_is_read_back(spark):
    rows = _rows()
    want = defaultdict(list)
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0] or -1, r[1] or 0, r[2] or "", r[3] or "")):
        want[conv].append((role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = chat_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(want)
    for row in found:
        turns = want[row.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))


def test_segments_follow_the_template(spark):
    rows = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "hi <b>"), (2, 0, "tool", "x")]
    found = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found[1].formatted == "[INST]hi <b>[/INST]<s><\\/s>[\\INST] ok</s>"
    assert [s.text for s in found[1].segments if s.loss] == ["<\\/s>[\\INST] ok"]
    assert found[2].formatted == "<role>tool<text>x</text>"


@pytest.mark.parametrize(
    ("roles", "in_order"),
    [("ua", True), ("suaua", True), ("u", False), ("au", False), ("uua", False), ("usa", False), ("xua", False), ("uaxua", False)],
)
def test_state_machine_accepts_alternating_turns(spark, roles, in_order):
    names = {"u": "user", "a": "assistant", "s": "system", "x": None}
    rows = [(1, i, names[r], "text") for i, r in enumerate(roles)]
    assert format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first().in_order == in_order


def test_no_python_runs_and_empty_tables_stay_empty(spark):
    report = chat_report(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0
    assert "Python" not in report._jdf.queryExecution().toString() and "Arrow" not in report._jdf.queryExecution().toString()


def test_templates_with_ambiguous_marks_are_refused():
    for marks in (Marks("<a>", "<a>"), Marks("<a>", "<a>b"), Marks("<a<", "</a>"), Marks("", "</a>")):
        with pytest.raises(ValueError, match="mark"):
            ChatTemplate({"user": marks}, {"start": ("user",)}, ("user",))
