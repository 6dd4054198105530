"""Removal of lines that many documents share.

Lines are compared by a key: white space stripped at both ends, ``A``-``Z``
lower-cased. A long enough key held by at least ``min_docs`` documents is
boilerplate: every document but the one with the largest id loses those lines.

One aggregation counts the documents of each key. The frequent keys then go into
a minimal perfect hash, built in shards by the executors: a key's slot indexes
arrays of fingerprints, document counts and keepers, about 25 bytes a key.
Documents probe these arrays while they are read, so that neither their lines nor
their texts take part in a join. Shards are broadcast in groups of bounded size;
a larger index takes more passes over the documents, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh3_128_digest

from storefront.llm.arrays import mix, slices, texts_as_bytes
from storefront.llm.staging import saved

#: Keys in a shard, on average, and shards in one broadcast (about 40 MB).
KEYS_PER_SHARD = 100_000
SHARDS_PER_PASS = 16

_SHARD_SCHEMA = "shard int, sizes binary, words binary, ranks binary, fingerprints binary, counts binary, keepers binary"


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(keys + np.uint64((level + 1) * 0xA24BAED4963EE407 % 2**64)) % np.uint64(size)


@dataclass
class Shard:
    """A minimal perfect hash over 64-bit keys, and the arrays that it indexes.

    Each level is a bit array. A key that shares its bit with no other key of the
    level lives there; the others go on to the next level. A key's slot is the
    number of set bits before its own.
    """

    sizes: np.ndarray
    words: np.ndarray
    ranks: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def build(cls, keys, fingerprints, counts, keepers) -> Shard:
        sizes, words, rest, level = [], [], keys, 0
        while len(rest):
            size = 64 * (2 * len(rest) // 64 + 1)
            slot = _slots(rest, level, size).astype(np.int64)
            single = np.bincount(slot, minlength=size) == 1
            words.append(np.packbits(single, bitorder="little").view(np.uint64))
            sizes.append(size)
            rest, level = rest[~single[slot]], level + 1
        words = np.concatenate(words) if words else np.zeros(0, np.uint64)
        ranks = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
        shard = cls(np.array(sizes, np.int64), words, ranks, fingerprints, counts, keepers)
        order = np.argsort(shard.slots(keys))
        shard.fingerprints, shard.counts, shard.keepers = fingerprints[order], counts[order], keepers[order]
        return shard

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for keys outside the set any slot or -1."""
        found, start = np.full(len(keys), -1, np.int64), 0
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            bit = _slots(keys[left], level, size)
            word = start + (bit >> np.uint64(6)).astype(np.int64)
            below = (np.uint64(1) << (bit & np.uint64(63))) - np.uint64(1)
            here = (self.words[word] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
            found[left[here]] = (self.ranks[word] + np.bitwise_count(self.words[word] & below))[here]
            left, start = left[~here], start + int(size) // 64
        return found

    def find(self, keys: np.ndarray, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document count and keeper of each key; a count of 0 for keys outside the set."""
        slot = self.slots(keys)
        known = slot >= 0
        known[known] = self.fingerprints[slot[known]] == fingerprints[known]
        slot = np.where(known, slot, 0)
        return np.where(known, self.counts[slot], 0), np.where(known, self.keepers[slot], -1)

    def as_row(self) -> list[bytes]:
        return [getattr(self, name).tobytes() for name in self.__dataclass_fields__]

    @classmethod
    def from_row(cls, row) -> Shard:
        kinds = (np.int64, np.uint64, np.int64, np.uint64, np.int32, np.int64)
        return cls(*(np.frombuffer(row[name], kind) for name, kind in zip(cls.__dataclass_fields__, kinds, strict=True)))


def _long_keys(text: bytes | None, min_chars: int) -> tuple[list[int], np.ndarray]:
    """Numbers of the lines with a long key, and a 128-bit hash of each key as two columns."""
    numbers, digests = [], []
    for number, line in enumerate((text or b"").split(b"\n")):
        if len(line) >= min_chars and len(key := line.strip().lower()) >= min_chars:
            if len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars:
                numbers.append(number)
                digests.append(xxh3_128_digest(key))
    return numbers, np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def frequent_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Hashes of the long keys that at least ``min_docs`` documents hold, with count and largest id."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("doc_id").to_pylist()
            hashes = [np.unique(_long_keys(text, min_chars)[1], axis=0) for text in texts_as_bytes(batch)]
            repeats = np.repeat(np.arange(len(ids)), [len(x) for x in hashes])
            pairs = np.concatenate([np.zeros((0, 2), np.uint64), *hashes]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), batch.column("doc_id").take(pa.array(repeats))],
                ["key", "fingerprint", "doc_id"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lines, "key long, fingerprint long, doc_id long")
    return (found.groupBy("key", "fingerprint").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
            .where(F.col("docs") >= min_docs))


def _build_shards(frequent: DataFrame, shards: int) -> DataFrame:
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        shard = Shard.build(rows["key"].to_numpy().view(np.uint64), rows["fingerprint"].to_numpy().view(np.uint64),
                            rows["docs"].clip(upper=2**31 - 1).to_numpy(np.int32), rows["keeper"].fillna(-1).to_numpy(np.int64))
        return pd.DataFrame([[rows["shard"].iloc[0], *shard.as_row()]], columns=[x.split()[0] for x in _SHARD_SCHEMA.split(", ")])

    sharded = frequent.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))
    return sharded.groupBy("shard").applyInPandas(build, _SHARD_SCHEMA)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, carry: list[str] | None = None) -> DataFrame:
    """Documents without the lines that many documents share.

    ``docs`` needs ``doc_id`` (integer) and ``text``. Returns ``doc_id``, ``text``,
    ``n_lines`` (before dropping) and ``n_dropped``; columns named in ``carry`` come back
    inside the struct ``carried``, so that their names can't clash, others are left out.
    A null or empty text is one empty line and comes back as an empty text.
    Each row counts as a document, so that rows repeating a ``doc_id`` count each
    time, and all rows with the largest id keep the line. Rows with a null id
    count as well but keep a line only if no row with an id holds it.
    """
    spark = docs.sparkSession
    frequent = saved(frequent_lines(docs, min_chars, min_docs))
    shards = max(1, -(-frequent.count() // KEYS_PER_SHARD))
    index = _build_shards(frequent, shards)
    if shards > SHARDS_PER_PASS:
        index = saved(index)
    carried = [F.struct(*(F.col(f"`{name}`") for name in carry)).alias("carried")] if carry else []
    marked = docs.select(F.col("doc_id").cast("long"), "text", F.array().cast("array<int>").alias("dropped"), *carried)
    for first in range(0, shards, SHARDS_PER_PASS):
        last = first + SHARDS_PER_PASS >= shards
        rows = index.where(F.col("shard").between(first, first + SHARDS_PER_PASS - 1)).collect()
        held = spark.sparkContext.broadcast({row["shard"]: Shard.from_row(row) for row in rows})
        marked = _probe(marked, held, shards, min_chars, last)
        if not last:
            marked = saved(marked)
    return marked


def _probe(marked: DataFrame, held, shards: int, min_chars: int, last: bool) -> DataFrame:
    """Add the lines found in the broadcast shards to ``dropped``; in the last pass, drop them."""

    def found(ids: list, texts: list) -> list[list[int]]:
        lines = [_long_keys(text, min_chars) for text in texts]
        owner = np.repeat(np.arange(len(ids)), [len(numbers) for numbers, _ in lines])
        number = np.array([n for numbers, _ in lines for n in numbers], np.int64)
        hashes = np.concatenate([np.zeros((0, 2), np.uint64), *(pair for _, pair in lines)])
        own = np.array([-1 if i is None else i for i in ids], np.int64)[owner]
        shard = hashes[:, 0].view(np.int64) % shards
        drop = np.zeros(len(number), bool)
        for k, part in held.value.items():
            at = np.flatnonzero(shard == k)
            count, keeper = part.find(hashes[at, 0], hashes[at, 1])
            drop[at] = (count > 0) & (keeper != own[at])
        result = [[] for _ in ids]
        for i in np.flatnonzero(drop):
            result[owner[i]].append(int(number[i]))
        return result

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, texts = batch.column("doc_id").to_pylist(), texts_as_bytes(batch)
            dropped = [a + b for a, b in zip(batch.column("dropped").to_pylist(), found(ids, texts), strict=True)]
            if not last:
                yield batch.set_column(2, "dropped", pa.array(dropped, pa.list_(pa.int32())))
                continue
            kept, counts = [], []
            for text, gone in zip(texts, dropped, strict=True):
                lines = (text or b"").split(b"\n")
                out = set(gone)
                kept.append(b"\n".join(x for k, x in enumerate(lines) if k not in out) if out else text or b"")
                counts.append(len(lines))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                 pa.array([len(x) for x in dropped], pa.int64()), *batch.columns[3:]],
                ["doc_id", "text", "n_lines", "n_dropped", *batch.schema.names[3:]])

    if not last:
        return marked.mapInArrow(probe, marked.schema)
    schema = StructType([*marked.schema.fields[:2], StructField("n_lines", LongType()), StructField("n_dropped", LongType()),
                         *marked.schema.fields[3:]])
    return marked.mapInArrow(probe, schema)


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder, how many lines it had and lost, and a digest of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
