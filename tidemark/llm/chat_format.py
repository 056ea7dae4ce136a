"""Conversations as one marked-up text, checked by parsing it back.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break.  A deterministic parser, which lets ``<|`` stand nowhere else, reads every
rendered turn back.  If it does not get the very role and text that went in, control
strings inside them are escaped with a backslash, which the parser takes off again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import as_text, map_arrow

START, END = "<|im_start|>", "<|im_end|>"
#: The opening of a control string, or an escaped one; one more backslash tells them apart.
CONTROL, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
#: The role that a model learns to write.
LEARNED = "assistant"


def escape(text: str) -> str:
    return CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of marked-up text; raises ValueError if it isn't turns from end to end."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        end = formatted.find("<|", line)
        header = formatted[at + len(START) : line]
        if line < 0 or not formatted.startswith(START, at) or "<|" in header or not formatted.startswith(f"{END}\n", end):
            raise ValueError(f"no turn starts at character {at}")
        turns.append((_unescape_role(header), unescape(formatted[line + 1 : end])))
        at = end + len(END) + 1
    return turns


def render_turn(role: str, text: str) -> str:
    """The turn as marked-up text, escaped as far as the parser needs it."""
    for header, body in ((role, text), (role, escape(text)), (_escape_role(role), escape(text))):
        formatted = f"{START}{header}\n{body}{END}\n"
        try:
            if parse_turns(formatted) == [(role, text)]:
                return formatted
        except ValueError:
            continue
    raise ValueError("the turn can't be told from its markup")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Every turn in marked-up form: conv_id, turn, formatted, loss_start and loss_end.

    The turns of a conversation, joined in order, are its training text.  The loss mask
    covers characters ``loss_start`` to before ``loss_end`` of a turn: the text of
    assistant turns, nothing of others.  A NULL role or text counts as empty.  Takes the
    columns conv_id, turn, role and text; one row per row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, starts, ends = [], [], []
            for role, text in zip(as_text(batch.column("role")), as_text(batch.column("text")), strict=True):
                turn = render_turn(role, text)
                start = turn.index("\n") + 1
                formatted.append(turn)
                starts.append(start if role == LEARNED else 0)
                ends.append(len(turn) - len(END) - 1 if role == LEARNED else 0)
            columns = {"formatted": formatted, "loss_start": pa.array(starts, pa.int64()), "loss_end": pa.array(ends, pa.int64())}
            yield pa.record_batch({"conv_id": batch.column("conv_id"), "turn": batch.column("turn")} | columns)

    schema = "conv_id long, turn long, formatted string, loss_start long, loss_end long"
    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"]
    return map_arrow(conversations.select(*columns), run, schema)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """What formatted turns hold, read back: one row per conversation.

    Columns: conv_id, n_turns, turns_sha256 (of role, line break, text and line break of
    each turn), loss_chars and loss_sha256 (of the unescaped text under the loss mask) and
    formatted_chars.  Turns go by number, equal numbers by their formatted text, NULL
    numbers first; rows without a conv_id form one conversation.  Rows are hashed as they stream
    by, so a conversation of any length needs no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current: list | None = None

        def finished(rows: list[list]) -> pa.RecordBatch:
            rows = [[c, n, turns.hexdigest(), m, loss.hexdigest(), k] for c, n, turns, m, loss, k in rows]
            return pa.record_batch([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], names)

        for batch in batches:
            done = []
            for conv_id, formatted, start, end in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if current is None or current[0] != conv_id:
                    done += [current] if current else []
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse_turns(formatted):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                learned = unescape(formatted[start:end])
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(formatted)
            if done:
                yield finished(done)
        if current:
            yield finished([current])

    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_arrow(rows.select("conv_id", "formatted", "loss_start", "loss_end"), run, schema)
