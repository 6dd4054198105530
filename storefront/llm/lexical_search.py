"""Exact ranked search for short texts over an index stratified by document length.

A document's score adds up an impact for each query term, which depends on the term's
count in the document and on the document's length normaliser ``m``. Documents with equal
``m`` form a stratum, so that an impact is computed once for each count that occurs in it.
The largest impacts of a stratum bound what any of its documents can score for a query:
strata are visited from the highest bound down, until none can reach the best found.

The corpus is read once for each block of queries. Tasks keep a document's counts of the
block's terms; these are sorted by ``m``, and every task ranks what it holds for all queries of
the block. Only its best documents for each query leave a task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.llm.arrays import slices, texts_as_bytes
from storefront.llm.staging import saved

#: Distinct terms of the queries that are ranked together; tasks receive them whole.
TERMS_PER_PASS = 500_000
#: Documents of a task that are ranked at a time.
CHUNK = 16_384

#: Letters, digits and all bytes beyond ASCII as they are, ``A``-``Z`` in lower case, all others as spaces.
_AS_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The runs of letters, digits and characters beyond ASCII, with ``A``-``Z`` lower-cased."""
    return (text or b"").translate(_AS_TERMS).split()


class Queries:
    """A block of queries as counts of numbered terms."""

    def __init__(self):
        self.ids, self.numbers, self.counts = [], {}, []

    def add(self, item_id: int | None, text: bytes | None) -> None:
        if found := Counter(terms(text)):
            self.ids.append(item_id)
            self.counts.append((np.array([self.numbers.setdefault(term, len(self.numbers)) for term in found]),
                                np.array(list(found.values()), np.int64)))


def _blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of bounded size."""
    block = Queries()
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).distinct()
    for item_id, text in rows.toLocalIterator():
        block.add(item_id, text)
        if len(block.numbers) >= TERMS_PER_PASS:
            yield block
            block = Queries()
    if block.ids:
        yield block


def _term_counts(docs: DataFrame, numbers) -> DataFrame:
    """Per document with a term: how many it has, and which of the numbered ones how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_as_bytes(batch), strict=True):
                if words := terms(text):
                    found = Counter(filter(known.__contains__, words))
                    rows.append((doc_id, len(words), np.fromiter(map(known.__getitem__, found), np.int32, len(found)).tobytes(),
                                 np.fromiter(found.values(), np.int32, len(found)).tobytes()))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["doc_id", "n", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms binary, tfs binary")


def _document_frequencies(counts: DataFrame, size: int) -> np.ndarray:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "docs"])

    found = np.zeros(size, np.int64)
    for term, docs in counts.select("terms").mapInArrow(add, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        found[term] = docs
    return found


class Stratum:
    """Documents with one normaliser: postings by term and count, with their impacts."""

    def __init__(self, m: int, ids: np.ndarray, terms: np.ndarray, tfs: np.ndarray, docs: np.ndarray, weights: np.ndarray):
        order = np.lexsort((tfs, terms))
        terms, tfs, self.docs, self.ids = terms[order], tfs[order], docs[order], ids
        counts, which = np.unique(tfs, return_inverse=True)
        self.impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * m))[which]
        self.terms, starts = np.unique(terms, return_index=True)
        self.starts = np.append(starts, len(terms))
        # A term's postings ascend by count, so that its last has the largest impact.
        self.largest = self.impacts[self.starts[1:] - 1]

    def bound(self, terms: np.ndarray, counts: np.ndarray) -> int:
        at, held = self._find(terms)
        return int((self.largest[at] * counts)[held].sum())

    def _find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.terms):
            return np.zeros(len(terms), np.int64), np.zeros(len(terms), bool)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return at, self.terms[at] == terms

    def scores(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.ids), np.int64)
        at, held = self._find(terms)
        for k, count in zip(at[held].tolist(), counts[held].tolist()):
            run = slice(self.starts[k], self.starts[k + 1])
            total[self.docs[run]] += count * self.impacts[run]
        return total


def _strata(batch: pa.RecordBatch, weights: np.ndarray) -> list[Stratum]:
    """The strata of documents that are sorted by their normaliser."""
    m, ids = batch.column("m").to_numpy(), batch.column("doc_id").to_numpy()
    sizes = np.array([len(x) // 4 for x in batch.column("terms").to_pylist()])
    terms, tfs = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.int32) for name in ("terms", "tfs"))
    ends, found = np.cumsum(sizes), []
    edges = [0, *(np.flatnonzero(np.diff(m)) + 1).tolist(), len(m)]
    for a, b in zip(edges, edges[1:]):
        part = slice(ends[a] - sizes[a], ends[b - 1])
        found.append(Stratum(int(m[a]), ids[a:b], terms[part], tfs[part].astype(np.int64), np.repeat(np.arange(b - a), sizes[a:b]), weights))
    return found


def _rank(strata: list[Stratum], queries: Queries, best: list[tuple[np.ndarray, np.ndarray]], count: int) -> None:
    """Update each query's ``count`` best scores and ids with the documents of some strata."""
    for k, (terms, counts) in enumerate(queries.counts):
        bounds = [stratum.bound(terms, counts) for stratum in strata]
        scores, ids = best[k]
        for at in np.argsort(bounds)[::-1]:
            least = int(scores[-1]) if len(scores) == count else 1
            if bounds[at] < least:
                break
            new = strata[at].scores(terms, counts)
            close = np.flatnonzero(new >= least)
            scores, ids = np.concatenate([scores, new[close]]), np.concatenate([ids, strata[at].ids[close]])
            order = np.lexsort((ids, -scores))[:count]
            scores, ids = scores[order], ids[order]
        best[k] = scores, ids


def search(docs: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` highest-scoring documents for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are left out.
    With N documents that have a term, L terms in all of them, n in one and tf of one term in it, which
    df documents hold: ``w = floor(1000 ln((2N + 2) / (2df + 1)))``, ``m = 75 + 25nN div L``, and each
    term of the item, repeats included, adds ``w * (10**9 tf div (1000 tf + 12m))``.

    Returns ``item_id, rank`` (from 1), ``doc_id, score``, equal scores by ascending ``doc_id``, null ids first.
    Documents without a term in common with an item aren't listed. Rows that repeat a ``doc_id`` are
    documents of their own; equal items count once, different ones with one id are ranked together.
    """
    found = [_search(docs, block, count) for block in _blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return whole.withColumn("rank", rank).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, block: Queries, count: int) -> DataFrame:
    send = docs.sparkSession.sparkContext.broadcast
    counts = saved(_term_counts(docs, send(block.numbers)))
    n_docs, n_terms = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    df = _document_frequencies(counts, len(block.numbers)).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df], np.int64)
    block.numbers = {}
    held = send((block, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = held.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        for batch in slices(batches, CHUNK):
            _rank(_strata(batch, weights), queries, best, count)
        items = [item for item, (scores, _) in zip(queries.ids, best, strict=True) for _ in scores]
        empty = [np.zeros(0, np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(np.concatenate([ids for _, ids in best] or empty)),
                                          pa.array(np.concatenate([scores for scores, _ in best] or empty))], ["item_id", "doc_id", "score"])

    m = F.expr(f"75 + (25 * n * {n_docs}L) div {n_terms}L")
    # A null id is the smallest there is while documents are compared.
    least = F.lit(-(2**63))
    strata = (counts.where("length(terms) > 0").select(m.alias("m"), F.coalesce("doc_id", least).alias("doc_id"), "terms", "tfs")
              .repartitionByRange("m", "doc_id").sortWithinPartitions("m", "doc_id"))
    return strata.mapInArrow(rank, "item_id long, doc_id long, score long").withColumn("doc_id", F.nullif("doc_id", least))


def search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's benchmark items, each with the 20 documents that rank highest for it."""
    return search(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
