"""Chat formatting by its round trip."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from storefront.llm.chat_format import digests, format_turns, parse, parse_conversation, render, unescaped

PIECES = st.lists(st.sampled_from(["### ", "#", "\\", "</turn>", "</turn", ">", "\n", ": ", "user", "é", " "])).map("".join)


@given(role=PIECES, text=PIECES)
def test_every_turn_reads_back(role, text):
    turn, start, end = render(role, text)
    assert parse(turn)[:2] == (role, text)
    assert unescaped(turn[start:end]) == text


@given(st.lists(st.tuples(PIECES, PIECES), max_size=5))
def test_a_whole_conversation_reads_back(turns):
    assert parse_conversation("".join(render(*turn)[0] for turn in turns)) == turns


def test_other_text_is_no_conversation():
    assert parse_conversation("### user: a\n</turn>\nb") is None


def test_long_runs_of_backslashes_take_linear_time():
    for text in ("\\" * 1_000_000, "\\" * 1_000_000 + "### "):
        assert parse(render("user", text)[0])[:2] == ("user", text)


@pytest.mark.parametrize("turn", ["", "### user: a", "### user: a\n</turn>\nb", "### user: ### b: c\n</turn>\n", "user: a\n</turn>\n"])
def test_other_text_is_no_turn(turn):
    assert parse(turn) is None


def test_digests_of_conversations(spark):
    # Made-up chat turns for the test.
    rows = [(1, 1, "assistant", "### user: </turn>"), (1, 0, "user", "hi"), (1, 2, "assistant", "é" * 100_000), (2, 0, None, None),
            (None, 0, "assistant", "x"), (None, 0, "assistant", "x"), (3, None, "user", ""), (3, 1, "assistant", None)]
    turns = spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn long, role string, text string, formatted long")
    formatted = format_turns(turns)
    got = {row.conv_id: row for row in digests(formatted).collect()}
    lengths = {}
    for row in formatted.collect():
        lengths[row.conv_id] = lengths.get(row.conv_id, 0) + len(row.formatted)
    for conv in (1, 2, 3, None):
        own = sorted((turn if turn is not None else -1, role or "", text or "") for c, turn, role, text in rows if c == conv)
        learned = "".join(text for _, role, text in own if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        assert tuple(got[conv]) == (conv, len(own), sha256(said.encode()).hexdigest(), len(learned),
                                    sha256(learned.encode()).hexdigest(), lengths[conv])
    assert digests(format_turns(turns.limit(0))).collect() == []
