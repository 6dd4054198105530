"""Token files against the tokenizer, and random access to their sequences."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from llm_rows import documents, prose
from tokenizers import Tokenizer

from storefront.llm import token_files
from storefront.session import new_run_dir

TEXTS = [None, "", "one two", "a\n \n b", "<|endoftext|> x", prose(1, 30_000), "same", "same", *(prose(k, 40) for k in range(60))]


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


@pytest.mark.parametrize("length", [16, 1024])
def test_documents_read_back(spark, documents, ids, length):
    rows = [(900 - k, text) for k, text in enumerate(TEXTS)] + [(None, "no id"), (900, "one id, two texts")]
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(documents(rows).repartition(5), path, length)
    found = sorted(token_files.read_documents(spark, path).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    start = 0
    for row in found:
        assert row.start == start
        assert (row.n_tokens, row.ids_crc32) in {(len(ids(t)), zlib.crc32(ids(t))) for i, t in rows if i == row.doc_id}
        start += row.n_tokens


def test_sequences_are_views_of_the_file(spark, documents, ids):
    path = new_run_dir(spark, "tokens")
    index = token_files.write_token_files(documents(list(enumerate(TEXTS))).coalesce(1), path, 64).orderBy("first_id").collect()
    whole = []
    for row in index:
        sequences = token_files.Sequences(f"{path}/{row.file}")
        total = sum(len(batch) for batch in sequences.batches())
        assert total == -(-row.tokens // 64)
        for k in reversed(range(total)):
            values, mask = sequences[k]
            assert len(values) == len(mask) == 64 and not values.flags.owndata
            assert mask.sum() == min(64, row.tokens - 64 * k)
        whole += [sequences[k][0][sequences[k][1]] for k in range(total)]
    assert np.array_equal(np.concatenate(whole), np.concatenate([ids(text) for text in TEXTS]))


def test_no_documents(spark, documents):
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(documents([]), path)
    assert token_files.read_documents(spark, path).count() == 0
