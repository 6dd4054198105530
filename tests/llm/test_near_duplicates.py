"""Near-duplicate components against all pairs."""

from __future__ import annotations

import random

import pytest
from conftest import rows_of
from llm_rows import documents, prose

from storefront.llm import near_duplicates
from storefront.llm.components import connected_components


def plain(rows, size):
    """Components by comparing all pairs of documents."""
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min(doc for (doc, _), h in zip(rows, group) if h == g) for g in group}
    return sorted(((doc, len(s), low[g], doc == low[g]) for (doc, _), s, g in zip(rows, sets, group)), key=repr)


def edited(text, edits, seed):
    words, draw = text.split(), random.Random(seed)
    for k in draw.sample(range(len(words)), edits):
        words[k] = f"new{draw.random()}"
    return " ".join(words)


@pytest.mark.parametrize("size", [2, 5])
def test_components_match_all_pairs(documents, size):
    rows = []
    for base in range(12):
        text = prose(base, 120)
        rows += [(100 * base + k, edited(text, k * 2 // size, 100 * base + k)) for k in range(14)]
        rows += [(100 * base + 50 + k, text) for k in range(3)]
    rows += [(5000, None), (5001, ""), (5002, " \t\n"), (5003, "one"), (5004, "ONE"), (5005, "one two"), (5006, "É"), (5007, "é"), (5008, "word " * 5000)]
    assert rows_of(near_duplicates.near_duplicates(documents(rows), shingle=size)) == plain(rows, size)


def test_an_original_holds_thousands_of_edited_copies_together(documents):
    # Each copy reaches 80 % with the original, hardly any two copies do with each other.
    rows = [(k, prose(1000 + k, 100)) for k in range(300)] + [(9000, prose(7, 120))]
    rows += [(10_000 + k, edited(prose(7, 120), 5, k)) for k in range(2000)]
    found = near_duplicates.near_duplicates(documents(rows), shingle=2).collect()
    assert {row.component_id for row in found if row.doc_id >= 9000} == {9000}
    assert all(row.kept for row in found if row.doc_id < 9000)


def test_repeated_and_null_ids_and_empty_tables(documents):
    found = rows_of(near_duplicates.near_duplicates(documents([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "x y z")]), shingle=2))
    assert found == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 2, None, True)], key=repr)
    assert near_duplicates.near_duplicates(documents([])).collect() == []


def test_components_of_a_path_a_star_and_a_ring(spark):
    path = [(k, k + 1) for k in range(40)]
    star = [(100, k) for k in range(101, 160)]
    ring = [(k, k + 1) for k in range(200, 220)] + [(220, 200), (205, 205)]
    draw = random.Random(2)
    edges = [draw.choice([(a, b), (b, a)]) for a, b in path + star + ring]
    want = [(k, low) for low, high in ((0, 40), (100, 159), (200, 220)) for k in range(low, high + 1)]
    assert rows_of(connected_components(spark.createDataFrame(edges, "a long, b long"))) == sorted(want, key=repr)
