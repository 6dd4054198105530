r"""Conversations as training text, with a loss mask, proven by reading them back.

A turn is ``### role: text``, a line feed, ``</turn>`` and a line feed. A parser for exactly
this grammar reads every rendered turn. Where it does not recover the source, because
the text holds ``### `` or ``</turn>`` itself, these strings get a backslash, until it does.
The parser takes one backslash away again, so that no text is changed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.arrays import slices

_CONTROL = re.compile(r"### |</turn>")
_ESCAPED = re.compile(r"\\(### |</turn>)")
_OPEN = re.compile(r"(?<!\\)(?:### |</turn>)")
_TURN = re.compile(r"### ([^:\n]*): (.*)\n</turn>\n", re.S)
_ROLE = {"\\": "\\\\", ":": "\\c", "\n": "\\n"}
_ROLE_BACK = {written: char for char, written in _ROLE.items()}

#: The role whose texts bear loss.
LEARNED = "assistant"


def escaped(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse(turn: str) -> tuple[str, str, int, int] | None:
    """Role and text of a turn, and where its text stands; None if it breaks the grammar."""
    found = _TURN.fullmatch(turn)
    if not found or _OPEN.search(found[2]):
        return None
    role = re.sub(r"\\[\\cn]", lambda m: _ROLE_BACK[m[0]], found[1])
    return role, unescaped(found[2]), *found.span(2)


def parse_conversation(formatted: str) -> list[tuple[str, str]] | None:
    """Role and text of every turn of a whole conversation; None if it breaks the grammar.

    No text holds the end of a turn unescaped, so that it tells the turns apart.
    """
    turns = [parse(turn) for turn in re.split(r"(?<=\n</turn>\n)", formatted) if turn]
    return None if None in turns else [turn[:2] for turn in turns]


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn that reads back as it was, and where its text stands in it."""
    marked, content = "".join(_ROLE.get(c, c) for c in role), text
    while (back := parse(turn := f"### {marked}: {content}\n</turn>\n")) is None or back[:2] != (role, text):
        content = escaped(content)
    return turn, back[2], back[3]


def format_turns(turns: DataFrame) -> DataFrame:
    """Every row of ``conv_id, turn, role, text`` as a piece of training text.

    Returns ``conv_id, turn, formatted, loss_from, loss_to``; other columns are left out.
    The pieces of a conversation, joined in the order of ``turn`` and then ``formatted``, are its text.
    Characters from ``loss_from`` up to ``loss_to`` bear loss; without any, both are 0.
    A null role or text is empty. Repeated rows are turns of their own.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            roles = [role or "" for role in batch.column("role").to_pylist()]
            found = [render(role, text or "") for role, text in zip(roles, batch.column("text").to_pylist(), strict=True)]
            spans = [span if role == LEARNED else (0, 0) for role, (_, *span) in zip(roles, found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[0] for x in spans], pa.int64()), pa.array([x[1] for x in spans], pa.int64())],
                ["conv_id", "turn", "formatted", "loss_from", "loss_to"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.mapInArrow(formatted, "conv_id long, turn long, formatted string, loss_from long, loss_to long")


def digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says when it is read back.

    Returns ``conv_id, n_turns, turns_sha256`` (of role and text, each with a line feed),
    ``loss_chars, loss_sha256`` (of the text that bears loss) and ``formatted_chars``. The
    turns stream through the digests in order, so that a conversation of any length
    takes no more memory than a batch. Rows with a null ``conv_id`` are one conversation.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, state = False, None
        for batch in batches:
            done = []
            for conv, formatted, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_from", "loss_to")), strict=True):
                if not open_ or conv != state[0]:
                    if open_:
                        done.append(state)
                    open_, state = True, [conv, 0, sha256(), 0, sha256(), 0]
                role, text, *_ = parse(formatted)
                learned = unescaped(formatted[start:end])
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(formatted)
            yield _digest_rows(done)
        yield _digest_rows([state] if open_ else [])

    order = ["conv_id", "turn", "formatted"]
    return formatted.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(read, ", ".join(f"{n} {k}" for n, k in _DIGESTS))


_DIGESTS = (("conv_id", "long"), ("n_turns", "long"), ("turns_sha256", "string"), ("loss_chars", "long"), ("loss_sha256", "string"),
            ("formatted_chars", "long"))


def _digest_rows(states: list[list]) -> pa.RecordBatch:
    rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in state] for state in states]
    columns = zip(*rows, strict=True) if rows else [()] * len(_DIGESTS)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.string() if kind == "string" else pa.int64()) for c, (_, kind) in zip(columns, _DIGESTS, strict=True)],
        [name for name, _ in _DIGESTS])
