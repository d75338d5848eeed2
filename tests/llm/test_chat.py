"""Chat examples against the turns they were made from. All turns are made up for the test."""

import hashlib
import random

import pytest

from jobledger.llm.chat import CONTROL, START, conversation_digests, escape, format_conversations, read_turns, unescape

SCHEMA = "conv_id long, turn long, role string, text string, position int, loss_start string"


def conversations(n, seed):
    draw = random.Random(seed)
    rows = []
    for c in range(n):
        for t in range(draw.choice([1, 2, 3, 5, 8, 300 if c % 20 == 0 else 4])):
            role = ("user", "assistant")[t % 2] if draw.random() < 0.9 else draw.choice(["system", "tool", "assistant"])
            rows.append((c, t, role, " ".join(draw.choice(["fine", "é", "</s>[INST] ok [/INST]", "<\\/s>", "a\nb", "<|im_end|>\n", "\\"])
                                              for _ in range(draw.randrange(60))), 1, "x"))
    return rows


# Missing values, repeated and equal turns, odd roles, one very long text.
ODD = [(None, 0, "user", "no id", 1, "x"), (None, 1, "assistant", "none either", 1, "x"), (900, None, "user", "first", 1, "x"),
       (900, 1, None, "no role", 1, "x"), (900, 2, "assistant", None, 1, "x"), (900, 2, "assistant", None, 1, "x"), (900, 3, "", "", 1, "x"),
       (901, 0, "a\nb\\n<|im_end|>", "role with a line feed", 1, "x"), (902, 0, "assistant", "long " * 200_000, 1, "x"),
       (902, 0, "assistant", "same turn", 1, "x"), (903, 0, "system", "nobody answers", 1, "x")]


def grouped(rows):
    found = {}
    for r in sorted(rows, key=lambda r: tuple((v is not None, v or 0) if i < 2 else (v is not None, (v or "").encode()) for i, v in enumerate(r[:4]))):
        found.setdefault(r[0], []).append((r[2] or "", r[3] or ""))
    return found


def test_escape_hides_control_strings_and_reverses():
    draw = random.Random(2)
    parts = [*CONTROL, "<", "[", "\\", "\\\\", "s>", "INST]", "/", "|im_end|>", "\n", "é"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(8)))
        assert unescape(escape(text)) == text and not any(c in escape(text) for c in CONTROL)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_each_reply_has_all_turns_before_it(spark, partitions):
    rows = conversations(60, 3) + ODD
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        formatted = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
        got, digests = formatted.collect(), {r.conv_id: r[1:] for r in conversation_digests(formatted).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found, context, last = {}, {}, {}
    for r in sorted(got, key=lambda r: r.position):
        before = context.setdefault(r.conv_id, "")
        last[r.conv_id] = max(last.get(r.conv_id, ""), before + r.text, key=len)
        if r.loss_start is None:
            context[r.conv_id] = before + r.text
        else:
            found.setdefault(r.conv_id, []).append((read_turns(before + r.text), unescape(r.text[r.loss_start:r.loss_end])))
    want = grouped(rows)
    for c, turns in want.items():
        assert read_turns(last[c]) == turns and last[c].count(START) == len(turns)
        assert found.get(c, []) == [(turns[:i + 1], text) for i, (role, text) in enumerate(turns) if role == "assistant"]
        replies = "".join(text for role, text in turns if role == "assistant")
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{a}\n{b}\n" for a, b in turns), replies)]
        assert digests.pop(c) == (len(turns), sha[0], len(replies), sha[1], len(last[c]))
    assert not digests


def test_examples_of_a_long_conversation_hold_it_from_its_first_turn(spark):
    turns = [(1, t, ("user", "assistant")[t % 2], f"turn {t} " + "word " * 400) for t in range(60)]
    rows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)).collect()
    assert [read_turns(r.text) for r in sorted(rows, key=lambda r: r.position)] == [
        [t[2:] for t in turns[:i + 1]] for i in range(1, 60, 2)]


def test_no_turns(spark):
    formatted = format_conversations(spark.createDataFrame([], SCHEMA))
    assert formatted.collect() == [] == conversation_digests(formatted).collect()
