"""Near-duplicate documents through a forest of sorted MinHash signatures.

A document is the set of its word shingles. Documents with equal sets collapse to
one representative first. Each representative gets a signature of one byte per
hash function. The forest holds the signatures in several orders, each starting at
another byte; neighbours in an order share the longest prefixes there are in their
region, long ones where documents are dense and short ones elsewhere. Each
document is paired with the few before it in every order, so that the number of
candidates follows the number of documents, whatever the size of a group. The
orders are range-partitioned, which splits even a group of near copies that holds
a large part of all rows.

Where more documents share a prefix than are paired with each other, the region has a
centre: an original is close to all its edited copies, which may be far from each other, and so
has by far the most promising partners. Every document of a dense region is also paired with
its centres.

Candidates whose signatures agree enough are confirmed on the full sets. The most
promising partners of every document come first; later candidates are confirmed only
where they would join components that are still apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from storefront.llm.arrays import mix, slices, texts_as_bytes, windows, word_hashes
from storefront.llm.bits import bit_filter, may_hold
from storefront.llm.components import connected_components
from storefront.llm.staging import saved

#: Bytes of a signature, orders in the forest, and predecessors paired in each order.
SIGNATURE = 96
ORDERS = 24
NEIGHBOURS = 6
#: Standard errors that a signature's agreement may fall below the threshold.
SLACK = 4.0
#: Centres of a dense region that all its documents are paired with.
CENTRES = 3

_SEEDS = mix(np.arange(1, 2 * SIGNATURE + 1, dtype=np.uint64)).astype(np.uint32)
_XOR, _TIMES = _SEEDS[:SIGNATURE, None], _SEEDS[SIGNATURE:, None] | np.uint32(1)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles, ``A``-``Z`` lower-cased."""
    return np.unique(windows(word_hashes((text or b"").lower().split()), size))


def signature(shingles: np.ndarray) -> bytes:
    low = np.full(SIGNATURE, 2**32 - 1, np.uint32)
    values = shingles.astype(np.uint32)
    for k in range(0, len(values), 4096):
        low = np.minimum(low, ((values[k : k + 4096] ^ _XOR) * _TIMES).min(axis=1))
    return ((low * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text, size) for text in texts_as_bytes(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([signature(s) if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "content", "signature"])

    return sketch


def _binary(rows: np.ndarray) -> pa.Array:
    """A matrix of bytes as a column of binaries of equal length."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _prefixes(signatures: np.ndarray) -> np.ndarray:
    """The first eight bytes of each signature in every order, as one integer each."""
    step, wrapped = SIGNATURE // ORDERS, np.concatenate([signatures, signatures[:, :8]], axis=1)
    turned = np.stack([wrapped[:, turn * step : turn * step + 8] for turn in range(ORDERS)], axis=1)
    return np.ascontiguousarray(turned).view(">i8")[:, :, 0].astype(np.int64)


def _region(turn: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    """One number for an order and the first four bytes in it."""
    return (turn.astype(np.int64) << 32) | (prefix >> 32 & 0xFFFFFFFF)


def _least(threshold: float) -> float:
    """How many half bytes of two signatures agree at least, at a similarity of ``threshold``."""
    share = threshold + (1 - threshold) / 16
    return SIGNATURE * (share - SLACK * (share * (1 - share) / SIGNATURE) ** 0.5)


def candidate_pairs(signatures: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a < b`` that are close in some order, with the number of agreeing half bytes.

    ``signatures`` has distinct ids ``doc_id`` and a ``signature``. Two documents that
    a partition's edge parts in one order still meet in the others.
    """
    least = _least(threshold)

    def in_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = _matrix(batch.column("signature"), SIGNATURE)
            halves = (rows[:, ::2] & 15) | (rows[:, 1::2] << 4)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("doc_id").to_numpy(), ORDERS)), pa.array(np.tile(np.arange(ORDERS, dtype=np.int8), len(rows))),
                 pa.array(_prefixes(rows).ravel()), _binary(np.repeat(halves, ORDERS, axis=0))], ["doc_id", "turn", "prefix", "halves"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, regions, rows = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, SIGNATURE), np.uint8)
        for batch in batches:
            halves, fresh = _matrix(batch.column("halves"), SIGNATURE // 2), len(ids)
            ids = np.concatenate([ids, batch.column("doc_id").to_numpy()])
            regions = np.concatenate([regions, _region(batch.column("turn").to_numpy(), batch.column("prefix").to_numpy())])
            rows = np.concatenate([rows, np.concatenate([halves & 15, halves >> 4], axis=1)])
            for back in range(1, NEIGHBOURS + 1):
                at = np.arange(max(fresh, back), len(ids))
                agree = (rows[at] == rows[at - back]).sum(axis=1)
                # Orders follow each other in a partition, so a document can come next to itself.
                close = (agree >= least) & (ids[at] != ids[at - back])
                yield _pairs(ids[at[close]], ids[at[close] - back], agree[close])
            # A region with more documents than are paired here is told by a row without partner.
            at = np.arange(max(fresh, NEIGHBOURS), len(ids))
            dense = np.unique(regions[at[regions[at] == regions[at - NEIGHBOURS]]])
            yield pa.RecordBatch.from_arrays([pa.array(dense), pa.nulls(len(dense), pa.int64()), pa.array(np.full(len(dense), -1, np.int32))], _PAIR)
            ids, regions, rows = ids[-NEIGHBOURS:], regions[-NEIGHBOURS:], rows[-NEIGHBOURS:]

    ordered = (signatures.select("doc_id", "signature").mapInArrow(in_orders, "doc_id long, turn byte, prefix long, halves binary")
               .repartitionByRange("turn", "prefix", "doc_id").sortWithinPartitions("turn", "prefix", "doc_id"))
    found = saved(ordered.mapInArrow(neighbours, "a long, b long, agree int").groupBy("a", "b").agg(F.max("agree").alias("agree")))
    pairs = found.where("b is not null")
    return pairs.unionByName(_with_centres(signatures, pairs, found.where("b is null").select(F.col("a").alias("region")), threshold)).distinct()


_PAIR = ["a", "b", "agree"]


def _pairs(a: np.ndarray, b: np.ndarray, agree: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(agree.astype(np.int32))], _PAIR)


def _with_centres(signatures: DataFrame, pairs: DataFrame, dense: DataFrame, threshold: float) -> DataFrame:
    """Pairs of the documents in dense regions with the centres of their regions."""
    least, send = _least(threshold), signatures.sparkSession.sparkContext.broadcast
    wanted = send(bit_filter(dense, "region"))

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prefixes = _prefixes(_matrix(batch.column("signature"), SIGNATURE))
            numbers = _region(np.tile(np.arange(ORDERS), len(prefixes)), prefixes.ravel())
            held = np.flatnonzero(may_hold(wanted.value, numbers))
            yield pa.RecordBatch.from_arrays([pa.array(numbers[held]), batch.column("doc_id").take(pa.array(held // ORDERS))], ["region", "doc_id"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x, y = (_matrix(batch.column(name), SIGNATURE) & 15 for name in ("x", "y"))
            agree = (x == y).sum(axis=1)
            close = agree >= least
            yield _pairs(batch.column("doc_id").to_numpy()[close], batch.column("centre").to_numpy()[close], agree[close])

    members = saved(signatures.select("doc_id", "signature").mapInArrow(regions, "region long, doc_id long").join(dense, "region", "left_semi"))
    # An original agrees with its neighbours far better than copies of it do with theirs.
    surplus = F.floor(F.col("agree") - SIGNATURE * (threshold + (1 - threshold) / 16) + SIGNATURE**0.5 / 2)
    closeness = (pairs.select(F.explode(F.array("a", "b")).alias("doc_id"), surplus.alias("surplus")).where("surplus > 0")
                 .groupBy("doc_id").agg(F.sum("surplus").alias("closeness")))
    rank = F.row_number().over(Window.partitionBy("region").orderBy(F.desc("closeness"), "doc_id"))
    centres = members.join(closeness, "doc_id").withColumn("rank", rank).where(F.col("rank") <= CENTRES)
    met = (members.join(centres.select("region", F.col("doc_id").alias("centre")), "region").where("doc_id != centre")
           .select("doc_id", "centre").distinct())
    x = signatures.select("doc_id", F.col("signature").alias("x"))
    y = signatures.select(F.col("doc_id").alias("centre"), F.col("signature").alias("y"))
    return met.join(y, "centre").join(x, "doc_id").mapInArrow(compared, "a long, b long, agree int")


def _packed(shingles: np.ndarray) -> np.ndarray:
    """The leading 40 bits of sorted hashes: their first bytes, which compress well, then the others."""
    return np.concatenate([(shingles >> np.uint64(56)).astype(np.uint8), (shingles >> np.uint64(24)).astype("<u4").view(np.uint8)])


def _unpacked(data: bytes) -> np.ndarray:
    count = len(data) // 5
    return np.frombuffer(data, np.uint8, count).astype(np.uint64) << np.uint64(32) | np.frombuffer(data, "<u4", count, count)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have at least ``percent`` per cent of their union in common."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keep = []
            for x, y in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist(), strict=True):
                both = len(np.intersect1d(_unpacked(x), _unpacked(y), assume_unique=True))
                keep.append(100 * both >= percent * ((len(x) + len(y)) // 5 - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").mapInArrow(confirm, "a long, b long")


def _best(pairs: DataFrame, count: int) -> DataFrame:
    """For each document, the pairs with its ``count`` most promising partners."""
    ends = F.explode(F.array(F.col("a"), F.col("b"))).alias("end")
    rank = F.row_number().over(Window.partitionBy("end").orderBy(F.desc("agree"), "a", "b"))
    return pairs.select("*", ends).withColumn("rank", rank).where(F.col("rank") <= count).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document the size of its shingle set and the smallest id it is linked with.

    Two documents are linked when their sets of ``shingle``-word runs have at least
    ``percent`` per cent of their union in common. ``docs`` needs ``doc_id`` (integer) and
    ``text``; other columns are left out. Returns one row per row of ``docs``:
    ``doc_id, n_shingles, component_id, kept``, where ``kept`` marks the document that
    names its component. A document with fewer words than a shingle is one shingle; one
    without words has an empty set and no links. Where rows repeat an id with different texts,
    links of either text may count for both. A row with a null id belongs to the
    component of its equals, if any.
    """
    source = docs.select(F.col("doc_id").cast("long"), "text")
    rows = saved(source.mapInArrow(_sketch(shingle), "doc_id long, n_shingles long, content binary, signature binary"))
    groups = (rows.where("content is not null and doc_id is not null").groupBy("content")
              .agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")))
    groups = saved(groups)
    pairs = saved(candidate_pairs(groups.select(F.col("first_id").alias("doc_id"), "signature"), percent / 100))
    sets = saved(_sets_of(source, pairs, shingle))
    links = saved(_confirmed(_best(pairs, 2), sets, percent))
    joined = saved(connected_components(links))
    more = saved(_confirmed(_across(pairs, joined), sets, percent))
    heads = (groups.join(joined, F.col("first_id") == F.col("node"), "left")
             .select("content", F.coalesce("component", "first_id").alias("component_id")))
    if not more.isEmpty():
        # The later links join whole components, which are few.
        between = _across(more, joined).select(F.col("a_in").alias("a"), F.col("b_in").alias("b"))
        wider = saved(connected_components(between))
        heads = (heads.join(wider, F.col("component_id") == F.col("node"), "left")
                 .select("content", F.coalesce("component", "component_id").alias("component_id")))
    return (rows.join(heads, "content", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _across(pairs: DataFrame, joined: DataFrame) -> DataFrame:
    """Pairs whose documents are in different components so far, with these as ``a_in`` and ``b_in``."""
    of = lambda end: joined.select(F.col("node").alias(end), F.col("component").alias(f"{end}_in"))
    return (pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
            .withColumns({"a_in": F.coalesce("a_in", "a"), "b_in": F.coalesce("b_in", "b")}).where("a_in != b_in"))


def _sets_of(source: DataFrame, pairs: DataFrame, shingle: int) -> DataFrame:
    """The full shingle sets of the documents that stand in a pair, and of a few others."""
    return full_shingles(source, pairs, lambda text: _packed(shingle_set(text, shingle)))


def full_shingles(source: DataFrame, pairs: DataFrame, shingles: Callable[[bytes | None], np.ndarray]) -> DataFrame:
    """``doc_id`` and ``shingles`` for the ids in the columns ``a`` and ``b`` of ``pairs``.

    A filter of fixed size picks the rows while they are read, so that no text is shuffled.
    It lets a few more pass, which find no pair to join.
    """
    wanted = source.sparkSession.sparkContext.broadcast(bit_filter(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            part = batch.filter(pa.array(may_hold(wanted.value, batch.column("doc_id").to_numpy())))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([shingles(text).tobytes() for text in texts_as_bytes(part)], pa.binary())],
                ["doc_id", "shingles"])

    return source.where("doc_id is not null").mapInArrow(found, "doc_id long, shingles binary")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Components of the folder's documents that share four fifths of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=2)
