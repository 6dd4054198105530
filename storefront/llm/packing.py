"""Packing of tokenized examples into training sequences of fixed length.

Each example is a vector: its tokens, one segment, and the tokens that bear loss. A
sequence has a limit on all three. Sequences are filled one after the other; the next
example is the one that fits and has the largest dot product with the room left, so
that an example goes where the limits it strains are still open. Where nothing fits,
an example is cut to fill the sequence.

Every task packs what it reads, with a pool of bounded size. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm.tokens import word_ids

#: Id that ends every example.
END = 0
#: Examples to choose from while sequences are filled.
POOL = 1024


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


@dataclass
class Example:
    """What is left of an example: ids from ``start`` on, loss from ``loss_from`` on."""

    doc_id: int | None
    ids: np.ndarray
    loss_from: int
    start: int = 0

    def loss(self, length: int) -> int:
        return max(0, self.start + length - max(self.start, self.loss_from))

    def fitting(self, room: np.ndarray) -> int:
        """How many of the next ids have room."""
        by_loss = max(self.start, self.loss_from) + int(room[2]) - self.start
        return min(len(self.ids) - self.start, int(room[0]), by_loss) if room[1] >= 1 else 0


@dataclass
class Packer:
    """Turns a stream of examples into rows of placed pieces."""

    limits: Limits
    cut: bool
    first_sequence: int = 0
    pool: list[Example] = field(default_factory=list)
    rows: list[tuple] = field(default_factory=list)
    sequences: int = 0

    def __post_init__(self):
        self.full = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)

    def add(self, example: Example) -> None:
        while (take := example.fitting(self.full)) < len(example.ids) - example.start:
            self._place([(example, take)])
        self.pool.append(example)
        if len(self.pool) >= POOL:
            self.fill(POOL // 2)

    def fill(self, leave: int) -> None:
        """Fill sequences until the pool is down to ``leave`` examples."""
        need = np.array([[len(x.ids) - x.start, 1, x.loss(len(x.ids) - x.start)] for x in self.pool], float)
        waiting = np.ones(len(self.pool), bool)
        while waiting.sum() > leave:
            room, pieces = self.full.copy(), []
            while waiting.any():
                score = need @ (room / self.full**2)
                fits = waiting & (need <= room).all(axis=1)
                k = int(np.where(fits if fits.any() else waiting, score, -1).argmax())
                example = self.pool[k]
                take = int(need[k, 0]) if fits[k] else example.fitting(room) if self.cut else 0
                if take < 1:
                    break
                room -= (take, 1, example.loss(take))
                pieces.append((example, take))
                waiting[k] = not fits[k]
                if waiting[k]:
                    # The rest of a cut example waits for another sequence.
                    rest = len(example.ids) - example.start - take
                    need[k] = rest, 1, example.loss(take + rest) - example.loss(take)
                    break
            last = leave == 0 and not waiting.any()
            self._place(pieces, in_powers=last and self.cut)
        self.pool = [x for x, wait in zip(self.pool, waiting, strict=True) if wait]

    def _place(self, pieces: list[tuple[Example, int]], in_powers: bool = False) -> None:
        """Write pieces to a new sequence, or to several whose lengths are powers of two."""
        total = sum(take for _, take in pieces)
        size = 1 << total.bit_length() - 1 if in_powers else total
        offset = 0
        for example, take in pieces:
            while take:
                part = min(take, size - offset)
                ids = example.ids[example.start : example.start + part]
                self.rows.append((example.doc_id, example.start, part, ids.tobytes(), example.loss(part), len(example.ids),
                                  self.first_sequence + self.sequences, offset))
                example.start, take, offset = example.start + part, take - part, offset + part
                if offset == size:
                    total, offset = total - size, 0
                    size = 1 << max(0, total.bit_length() - 1)
                    self.sequences += 1

    def taken(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4)
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], NAMES)


NAMES = ["doc_id", "start", "length", "ids", "loss_tokens", "doc_tokens", "sequence_id", "offset"]


def pack(docs: DataFrame, limits: Limits = Limits(), prompt: str | None = None, cut: bool = True,
         vocabulary: str | None = None) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``) into sequences within ``limits``.

    An example is its prompt's ids, its text's ids and ``END``; only what follows the
    prompt bears loss. ``prompt`` names that column, for instruction data. With
    ``cut=False`` an example is cut only if it exceeds the limits by itself. With
    ``cut=True`` the few sequences that end a task have a power of two as their length,
    so that they need no padding either.

    Returns a row for each piece: ``start`` and ``length`` in its example of
    ``doc_tokens`` ids, the ``ids`` as little-endian 32-bit integers, how many bear loss,
    and the piece's ``offset`` in sequence ``sequence_id``. A null text or prompt is
    empty; such a document is the single id ``END``. Equal rows are packed each.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(vocabulary)
        packer = Packer(limits, cut, first_sequence=TaskContext.get().partitionId() << 40)
        for batch in batches:
            for k in range(0, len(batch), POOL):
                for doc_id, before, text in zip(*(c.to_pylist() for c in batch.slice(k, POOL).columns), strict=True):
                    before = encoder.ids(before or "")
                    packer.add(Example(doc_id, np.concatenate([before, encoder.ids(text or ""), [END]]).astype("<u4"), len(before)))
                yield packer.taken()
        packer.fill(0)
        yield packer.taken()

    before = F.col(prompt) if prompt else F.lit(None).cast("string")
    return docs.select(F.col("doc_id").cast("long"), before.alias("before"), F.col("text").alias("text")).mapInArrow(
        place, "doc_id long, start long, length long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long")


def pack_job(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents in sequences of 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "loss_tokens")
