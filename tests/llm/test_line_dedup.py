"""Line dedup against a plain version, and the perfect hash behind it."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import rows_of
from llm_rows import documents

from storefront.llm import line_dedup

LONG = "This line is boilerplate that many documents hold."


def plain(rows, min_chars=40, min_docs=5):
    """Every document's text, lines and dropped lines by the definition."""
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").translate({c: c + 32 for c in range(65, 91)})
    held = {}
    for place, (_, text) in enumerate(rows):
        for k in {key(line) for line in (text or "").split("\n")}:
            held.setdefault(k, []).append(place)
    out = []
    for doc, text in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            k = key(line)
            ids = [rows[p][0] for p in held[k]]
            keeper = max((i for i in ids if i is not None), default=None)
            if len(k) < min_chars or len(ids) < min_docs or doc == keeper:
                kept.append(line)
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_shared_lines_stay_in_the_last_document_only(documents):
    rows = [(i, f"own {i}\n {LONG.upper()}\t\n{LONG}\nÉ{'é' * 38}\nend") for i in range(6)]
    rows += [(7, None), (8, ""), (9, "\n\n"), (10, LONG + "x"), (11, "short"), (12, "é" * 39), (None, LONG), (3, LONG), (3, LONG)]
    assert rows_of(line_dedup.drop_repeated_lines(documents(rows))) == plain(rows)


def test_a_large_index_takes_several_passes(documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 3)
    monkeypatch.setattr(line_dedup, "SHARDS_PER_PASS", 2)
    rows = [(i, "\n".join(f"line number {(i + k) % 30} of the text that documents share" for k in range(12))) for i in range(30)]
    assert rows_of(line_dedup.drop_repeated_lines(documents(rows))) == plain(rows)


def test_other_columns_are_carried(documents):
    out = line_dedup.drop_repeated_lines(documents([(1, "a")]), carry=["kept", "n_chars"])
    assert out.select("doc_id", "carried.kept").collect() == [(1, 1)]


def test_empty_table(documents):
    assert line_dedup.drop_repeated_lines(documents([])).collect() == []


@pytest.mark.parametrize("count", [0, 1, 1000])
def test_perfect_hash_gives_each_key_its_own_slot(count):
    values = np.random.default_rng(1).integers(0, 2**63, (2, 2 * count), dtype=np.uint64)
    keys, prints = values[:, :count]
    shard = line_dedup.Shard.build(keys, prints, np.arange(5, 5 + count, dtype=np.int32), np.arange(count))
    assert sorted(shard.slots(keys)) == list(range(count))
    docs, keepers = shard.find(keys, prints)
    assert (docs == np.arange(5, 5 + count)).all() and (keepers == np.arange(count)).all()
    assert not shard.find(*values[:, count:])[0].any()
