"""Conversations as training text that can be read back turn by turn.

Every turn stands between control strings that name its role. A text may hold
the same strings, so each marked turn is parsed again and compared with its
source. If they differ, the control strings in its content are broken up with
a backslash and the turn is parsed once more. Texts without conflicts stay as
they are. As the grammar closes every turn by itself, turns that can be read
back alone can be read back in any order.

A conversation's rows pass one task as a sorted stream: no more than a piece of
its text is held at a time, however long it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.streams import in_batches, records

# What stands before and after a turn's text. Other roles are spelled out before it.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER_ROLE = ("[ROLE]", "[/ROLE]", "</s>")
OPENED_BY = {before: (role, after) for role, (before, after) in MARKS.items()}
CONTROL = re.compile(r"(\[/?(?:INST|ROLE)\]|<</?SYS>>|</?s>)")
# Places behind the first character of a control string, also of one that backslashes break up.
INSIDE = re.compile(r"(?<=\[)(?=\\*/?(?:INST|ROLE)\])|(?<=<)(?=\\*(?:</?SYS>|/?s)>)")
BACKSLASH = re.compile(r"(?<=\[)\\(?=\\*/?(?:INST|ROLE)\])|(?<=<)\\(?=\\*(?:</?SYS>|/?s)>)")
PIECE = 1_000_000  # characters from which a conversation goes on in another row

FORMATTED = pa.schema([("conv_id", pa.int64()), ("piece", pa.int32()), ("formatted", pa.string()),
                       ("loss_starts", pa.list_(pa.int64())), ("loss_ends", pa.list_(pa.int64()))])
READ_BACK = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                       ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


class Turn(NamedTuple):
    role: str
    text: str
    start: int  # of the text as written, in the formatted text
    end: int


def escaped(text: str) -> str:
    """``text`` with one more backslash in everything that looks like a control string."""
    return INSIDE.sub(r"\\", text)


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return BACKSLASH.sub("", text)


def parse(formatted: str) -> list[Turn] | None:
    """The turns of a formatted text, or None if it does not follow the grammar."""
    parts = iter(CONTROL.split(formatted))
    turns, at = [], 0
    for between in parts:
        before = next(parts, None)
        if between:
            return None
        if before is None:
            break
        text, after = next(parts), next(parts, None)
        at += len(before)
        role, expected = OPENED_BY.get(before, (None, None))
        if (before, after) == OTHER_ROLE[:2]:
            at += len(text) + len(after)
            role, expected = unescaped(text), OTHER_ROLE[2]
            text, after = next(parts), next(parts, None)
        if after is None or after != expected:
            return None
        turns.append(Turn(role, unescaped(text), at, at + len(text)))
        at += len(text) + len(after)
    return turns


def marked(role: str, text: str) -> str:
    before, after = MARKS.get(role) or (f"{OTHER_ROLE[0]}{role}{OTHER_ROLE[1]}", OTHER_ROLE[2])
    return before + text + after


def format_turn(role: str, text: str) -> tuple[str, Turn]:
    """A turn as marked text that parses to the same role and text, and where its text lies."""
    written = role, text
    while True:
        formatted = marked(*written)
        turns = parse(formatted)
        if turns and len(turns) == 1 and turns[0][:2] == (role, text):
            return formatted, turns[0]
        if written != (role, text):
            raise ValueError(f"turn can't be read back: {formatted[:200]!r}")
        written = escaped(role), escaped(text)


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Formats the sorted turns of whole conversations."""
    def rows() -> Iterator[tuple]:
        for conv_id, turns in groupby(records(batches), itemgetter(0)):
            piece, texts, size, starts, ends = 0, [], 0, [], []
            for _, role, text in turns:
                if size > PIECE:
                    yield conv_id, piece, "".join(texts), starts, ends
                    piece, texts, size, starts, ends = piece + 1, [], 0, [], []
                formatted, turn = format_turn(role, text)
                if role == "assistant":
                    starts.append(size + turn.start)
                    ends.append(size + turn.end)
                texts.append(formatted)
                size += len(formatted)
            yield conv_id, piece, "".join(texts), starts, ends

    return in_batches(rows(), FORMATTED)


def format_conversations(rows: DataFrame) -> DataFrame:
    """Training text of each conversation in ``rows`` (conv_id, turn, role, text).

    Returns conv_id, piece, formatted, and the loss mask: loss_starts and
    loss_ends, in characters of ``formatted``, of the assistant's texts. Almost
    every conversation is one piece; very long ones go on in further ones, each
    of whole turns. Turns are taken in order of ``turn``, nulls first, ties by
    role and text; repeated rows are repeated turns. A null role or text is an
    empty one. Rows without a conv_id make up one conversation. An empty table
    gives an empty result; other columns are not used.
    """
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return turns.select("conv_id", "role", "text").mapInArrow(
        pieces, "conv_id bigint, piece int, formatted string, loss_starts array<bigint>, loss_ends array<bigint>")


def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads formatted conversations back and sums up what they say."""
    def rows() -> Iterator[tuple]:
        for conv_id, parts in groupby(records(batches), itemgetter(0)):
            said, learned = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = size = 0
            for _, _, formatted, starts, ends in parts:
                size += len(formatted)
                for turn in parse(formatted):
                    n_turns += 1
                    said.update(f"{turn.role}\n{turn.text}\n".encode())
                for start, end in zip(starts, ends, strict=True):
                    text = unescaped(formatted[start:end])
                    loss_chars += len(text)
                    learned.update(text.encode())
            yield conv_id, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), size

    return in_batches(rows(), READ_BACK)


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation: n_turns, loss_chars, formatted_chars and digests of its turns and of the text under the mask.

    Takes the result of ``format_conversations`` as it is, where the pieces of a
    conversation follow each other; so nothing is sorted again.
    """
    return formatted.mapInArrow(digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                         "loss_sha256 string, formatted_chars bigint")
