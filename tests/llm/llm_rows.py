"""Made-up rows for the tests of the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

# Spark's Python workers import the library from here.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, vocabulary: int = 2000) -> str:
    """The same words for the same seed."""
    draw = random.Random(seed)
    letters = str.maketrans("0123456789", "aeiounrstl")
    return " ".join(f"w{draw.randrange(vocabulary)}".translate(letters) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a table like ``documents`` of (id, text) pairs, with columns named like results."""

    def make(rows):
        table = spark.createDataFrame([(i, text, None, None, None) for i, text in rows], DOCS)
        return table.selectExpr("*", "1 as kept", "2 as component_id", "3 as key", "4 as size", "5 as shard", "6 as item_id")

    return make
