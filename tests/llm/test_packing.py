"""Packing against the tokenizer, and the limits of a sequence."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from llm_rows import documents, prose
from tokenizers import Tokenizer

from storefront.llm import packing
from storefront.llm.tokens import word_ids

TEXTS = [None, "", " ", "a", "one two", " leading", "trailing ", "two  spaces", "a\n b", "a\n\n  b \n", "tab\t x", "it's we'll",
         "École über 123 4,5!", "<|endoftext|> x", "a <|endoftext|>b <|x", "a\n \nb \t c",
         " " * 2_000_000, "\n" * 2_000_000, "\xa0 y", "🙂 🙂🙂", prose(1, 3000), "x" * 5000, *(prose(k, 40) for k in range(60))]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_are_the_tokenizers(tokenizer):
    for text in filter(None, TEXTS):
        assert word_ids().ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def sequences(rows):
    found = defaultdict(list)
    for row in rows:
        found[row.sequence_id].append(row)
    return [sorted(x, key=lambda row: row.offset) for x in found.values()]


def test_every_id_is_packed_once_without_padding(documents, tokenizer):
    rows = packing.pack(documents(list(enumerate(TEXTS)))).collect()
    ids = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        assert row.start == len(ids[row.doc_id])
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert ids == {k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for k, text in enumerate(TEXTS)}
    for pieces in sequences(rows):
        total = 0
        for row in pieces:
            assert row.offset == total and row.length > 0
            total += row.length
        assert total <= 1024 and total & (total - 1) == 0


@pytest.mark.parametrize("cut", [True, False])
def test_limits_hold_together(spark, cut):
    limits = packing.Limits(tokens=100, segments=3, loss_tokens=40)
    rows = [(k, prose(k, 2 + k % 9), prose(-k, 1 + k % 7)) for k in range(200)]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id long, question string, text string"), limits, "question", cut).collect()
    for pieces in sequences(placed):
        assert sum(row.length for row in pieces) <= 100 and len(pieces) <= 3 and sum(row.loss_tokens for row in pieces) <= 40
    answers = {doc: len(word_ids().ids(text)) + 1 for doc, _, text in rows}
    learned = defaultdict(int)
    for row in placed:
        learned[row.doc_id] += row.loss_tokens
    assert learned == answers
    assert cut or all(row.length == row.doc_tokens for row in placed if row.doc_tokens <= 100 and answers[row.doc_id] <= 40)


def test_empty_table(documents):
    assert packing.pack(documents([])).collect() == []
