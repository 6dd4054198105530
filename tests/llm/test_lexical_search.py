"""Ranked search against scoring every document with Python's integers."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from llm_rows import documents, prose

from storefront.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, count):
    docs = [(doc_id, Counter(found)) for doc_id, text in docs if (found := terms(text))]
    total, df = sum(sum(x.values()) for _, x in docs), Counter(term for _, x in docs for term in x)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, held in docs:
            m = 75 + 25 * sum(held.values()) * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * m))
                        for t in terms(text) if t in held)
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0))
        found += [(item_id, rank, doc_id if known else None, -score) for rank, (score, known, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return found


@pytest.mark.parametrize("per_pass, chunk", [(500_000, 16_384), (60, 16)])
def test_ranks_equal_plain_scoring(spark, documents, monkeypatch, per_pass, chunk):
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", per_pass)
    docs = [(k, prose(k % 250, 1 + k % 90, 120)) for k in range(400)]
    docs += [(400, None), (401, ""), (402, "..."), (None, "Straße ÄB-ab ab"), (403, "STRASSE äb ab\x00ab"), (7, "ab twice"), (404, "ab " * 30_000)]
    items = [(k, prose(900 + k, 12, 120)) for k in range(20)] + [(20, "AB ab Straße"), (21, None), (22, "nowhere"), (23, "ab"), (23, "ab")]
    table = spark.createDataFrame([(i, text, 1, 2) for i, text in items], "item_id long, text string, doc_id int, score int")
    monkeypatch.setattr(lexical_search, "CHUNK", chunk)
    found = lexical_search.search(documents(docs).repartition(7), table).collect()
    assert sorted(map(tuple, found)) == sorted(expected(docs, items[:-1], 20), key=lambda row: row[:2])


def test_no_documents_or_no_items(spark, documents):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(documents([]), items).collect() == []
    assert lexical_search.search(documents([(1, "a")]), items.limit(0)).collect() == []
