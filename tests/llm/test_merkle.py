"""Proofs against a plain tree built level by level."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from storefront.llm import merkle

LEAVES = "source string, doc_id long, leaf string, claimed string, tree int, position int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and each leaf's runs on its way up with its place in them."""
    paths, level, of = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for k, at in enumerate(of):
            paths[k].append((at % 16, level[at - at % 16 : at - at % 16 + 16]))
        level, of = [digest("".join(level[k : k + 16])) for k in range(0, len(level), 16)], [at // 16 for at in of]
    return level[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    sources = {}
    for source, doc_id, leaf, claimed in rows:
        sources.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf, claimed))
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([leaf for _, _, leaf, _ in sorted(sources[name])]) for name in names}
    root, tops = tree([trees[name][0] for name in names])
    found = []
    for name, top in zip(names, tops, strict=True):
        subroot, paths = trees[name]
        for (known, doc_id, leaf, claimed), path in zip(sorted(sources[name]), paths, strict=True):
            folded = claimed
            for at, run in path + top:
                folded = digest("".join([*run[:at], folded, *run[at + 1 :]]))
            siblings = digest("".join(x for at, run in path + top for k, x in enumerate(run) if k != at))
            found.append((doc_id if known else None, leaf, subroot, root, siblings, folded, folded == root))
    return found


@pytest.mark.parametrize("levels", [1, 3])
@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [700, 16, 300, 2], [5000, *[3] * 20]])
def test_proofs_equal_a_plain_tree(spark, sizes, levels):
    draw, rows = random.Random(3), []
    for k, size in enumerate(sizes):
        for i in range(size):
            leaf = digest(f"{k} {i // 2 if i % 7 == 0 else i}")
            doc_id = None if i % 50 == 49 else i // 3
            rows.append((f"s{k}" if k else None, doc_id, leaf, digest("other") if leaf[0] in "012" else leaf))
    draw.shuffle(rows)
    found = merkle.prove_rows(spark.createDataFrame([(*row, 1, 2) for row in rows], LEAVES), levels).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(rows), key=repr)


def test_row_hash_and_no_rows(spark):
    row = spark.createDataFrame([(7, "é:", None)], "a long, b string, c string").select(merkle.row_hash("a", "b", "c")).first()[0]
    assert row == digest("1:73:é:-")
    assert merkle.prove_rows(spark.createDataFrame([], LEAVES)).collect() == []
