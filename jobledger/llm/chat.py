"""Conversations as training examples: one for every assistant turn, with all
turns before it as context and only that reply to be learned.

A turn is written as ``<|im_start|>role``, a line feed, its text and ``<|im_end|>``
with a line feed. Control strings of this and other templates that occur
inside a text get a backslash after their first character, which ``unescape``
takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
"""Strings that tokenizers may read as marks instead of text."""

START, END = "<|im_start|>", "<|im_end|>\n"

_INSIDE = re.compile("([<\\[])(\\\\*)(" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")")

FORMATTED = "conv_id long, position long, known_turns long, text string, loss_start long, loss_end long"
_ROWS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("known_turns", pa.int64()), ("text", pa.string()),
                   ("loss_start", pa.int64()), ("loss_end", pa.int64())])


def escape(text: str) -> str:
    return _INSIDE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _INSIDE.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _turn(role: str, text: str) -> tuple[str, str]:
    """A turn's opening and its text, both escaped; line feeds in a role are written as \\n."""
    return f"{START}{escape(role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n", escape(text)


def _read_turn(turn: str) -> tuple[str, str]:
    role, body = turn[len(START):].split("\n", 1)
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(body)


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted text."""
    return [_read_turn(turn) for turn in text.split(END)[:-1]]


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format whole conversations whose turns come in order."""
    position = TaskContext.get().partitionId() << 33
    none = object()
    conversation, context, size, known, rows, held = none, [], 0, 0, [], 0

    def add(start: int | None = None, end: int | None = None) -> None:
        """Write the conversation so far, and remember how much of it that was."""
        nonlocal position, known, held
        text = "".join(context)
        rows.append((conversation, position, known, text, start, end))
        position, known, held = position + 1, len(context), held + len(text)

    def batch() -> pa.RecordBatch:
        nonlocal rows, held
        out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ROWS)], schema=_ROWS)
        rows, held = [], 0
        return out

    for b in batches:
        for i, role, text in zip(*(b.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if i != conversation:
                if known < len(context):
                    add()
                conversation, context, size, known = i, [], 0, 0
            head, body = _turn(role or "", text or "")
            context.append(f"{head}{body}{END}")
            size += len(context[-1])
            if role == "assistant":
                add(size - len(body) - len(END), size - len(END))
            if held > 1 << 20:
                yield batch()
    if known < len(context):
        add()
    if rows:
        yield batch()


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training examples from ``turns`` (conv_id, turn, role, text).

    Returns (conv_id, position, known_turns, text, loss_start, loss_end). Each
    turn with the role ``assistant`` has an example: a row whose ``text`` holds the
    conversation from its first turn to that reply, which alone stands between the
    character offsets ``loss_start`` and ``loss_end``. Turns that no reply follows
    are in one more row without these offsets, again after all turns before them.
    ``known_turns`` counts the turns at a text's start that an earlier row has too.

    Turns stand by ``turn``, the missing ones first, and then by role and text;
    repeated rows are turns of their own. A null role or text is empty, and rows
    without a conv_id are one conversation. No turns, no rows. As every example
    has its whole context, a conversation takes room by its length times its replies.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return (rows.repartitionByRange(F.col("conv_id").asc_nulls_first())
            .sortWithinPartitions(*(F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")))
            .select("conv_id", "role", "text").mapInArrow(_write, FORMATTED))


_PARTS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("n_turns", pa.int64()), ("loss_chars", pa.int64()),
                    ("formatted_chars", pa.int64()), ("turns", pa.binary()), ("loss", pa.binary()), ("whole", pa.bool_())])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _by_conversation(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[tuple[bool, tuple]]:
    """The rows of sorted batches, each with whether it begins another conversation."""
    before = None
    for b in batches:
        for row in zip(*(b.column(c).to_pylist() for c in columns)):
            yield before is None or before[0] != row[0], row
            before = row[:1]


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns and replies of each conversation: their digests if it is short
    and lies whole in this partition, else their bytes piece by piece."""
    first, now, rows = True, None, []

    def close(whole: bool) -> None:
        turns, loss = b"".join(now[5]), b"".join(now[6])
        if whole:
            turns, loss = hashlib.sha256(turns).digest(), hashlib.sha256(loss).digest()
        rows.append((*now[:5], turns, loss, whole))

    for new, (conversation, position, known, text, start, end) in _by_conversation(
            batches, ("conv_id", "position", "known_turns", "text", "loss_start", "loss_end")):
        long = now is not None and sum(map(len, now[5])) > 1 << 18
        if now is None or new or long:
            if now is not None:
                close(whole=new and not first)
                first = not new  # what follows is a further piece of the same conversation
            now = [conversation, position, 0, 0, 0, [], []]
            if len(rows) >= 1000 or long:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PARTS)], schema=_PARTS)
                rows = []
        turns = text.split(END)[known:-1]
        now[2] += len(turns)
        now[4] += sum(len(t) + len(END) for t in turns)
        now[5] += ["{}\n{}\n".format(*_read_turn(t)).encode() for t in turns]
        if start is not None:
            reply = unescape(text[start:end])
            now[3] += len(reply)
            now[6].append(reply.encode())
    if now is not None:
        close(whole=False)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PARTS)], schema=_PARTS)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its pieces in order."""
    now, rows = None, []

    def close() -> None:
        turns, loss = (d if isinstance(d, bytes) else d.digest() for d in now[4:])
        rows.append((now[0], now[1], turns.hex(), now[2], loss.hex(), now[3]))

    for new, (conversation, n, chars, formatted, turns, loss, whole) in _by_conversation(
            batches, ("conv_id", "n_turns", "loss_chars", "formatted_chars", "turns", "loss", "whole")):
        if new:
            if now is not None:
                close()
            now = [conversation, 0, 0, 0, *((turns, loss) if whole else (hashlib.sha256(), hashlib.sha256()))]
        now[1:4] = now[1] + n, now[2] + chars, now[3] + formatted
        if not whole:
            now[4].update(turns)
            now[5].update(loss)
        if len(rows) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _DIGESTS)], schema=_DIGESTS)
            rows = []
    if now is not None:
        close()
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _DIGESTS)], schema=_DIGESTS)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the rows of ``format_conversations`` hold, to compare it with the source.

    Returns per conversation (conv_id, n_turns, turns_sha256, loss_chars,
    loss_sha256, formatted_chars): the digest of role, line feed, text and line
    feed of every turn, and that of all replies to be learned, both read from
    the formatted texts and without escapes. ``formatted_chars`` is the length
    of the formatted conversation, each turn counted once. ``formatted`` must come
    as the function returned it, or sorted by conv_id and position.

    A digest needs its bytes in order, so the pieces of a conversation that
    spans partitions pass through one task, a piece at a time.
    """
    return (formatted.mapInArrow(_read_back, "conv_id long, position long, n_turns long, loss_chars long, formatted_chars long, "
                                             "turns binary, loss binary, whole boolean")
            .repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInArrow(_joined, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                 "formatted_chars long"))
