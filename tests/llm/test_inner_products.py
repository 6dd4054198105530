"""Exact search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefront.llm import inner_products

SCHEMA = "vec_id long, embedding array<float>, score long"


def plain(rows, queries, top):
    """All products, best first, ties to the smaller id."""
    kept = [(i, np.floor(256 * np.array(v, np.float32).astype(float))) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i in sorted(queries):
        query = next((v for k, v in kept if k == i), None)
        if query is not None:
            scored = sorted((-int(v @ query), k) for k, v in kept if k != i and len(v) == len(query))
            out += [(i, rank + 1, k, -score) for rank, (score, k) in enumerate(scored[:top])]
    return out


def search(spark, rows, queries, top=5):
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA).select("vec_id", "score", inner_products.quantized(F.col("embedding")).alias("vector"))
    found = inner_products.largest_products(table, table.where(F.col("vec_id").isin(queries)), top).collect()
    return sorted(tuple(row) for row in found)


@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_search_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(inner_products, "BLOCK", 50)
    monkeypatch.setattr(inner_products, "QUERIES", 7)
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(600, 12)) * np.exp(spread * draw.normal(size=(600, 1))) * np.linspace(2, 0.1, 12)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(1000 + k, rows[k % 3][1]) for k in range(20)]
    queries = [*range(0, 600, 20), 1000]
    assert search(spark, rows, queries) == plain(rows, queries, 5)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, []), (8, [0.0, 0.0]), (9, [1.0]),
            (10, [-1.0, -1.0])]
    assert search(spark, rows, [1, 3, 4, 7, 9]) == plain(rows, [1, 3, 4, 7, 9], 5)
    assert search(spark, [], [1]) == []
