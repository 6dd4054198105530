"""Token ids in Arrow files of equal-length sequences.

A file holds whole documents in order, their ids cut into sequences of one length. Each
record batch has the columns ``ids`` and ``mask`` as fixed-size lists, so that sequence ``k``
of a file lies at a known place and is read from a memory map without a copy. The mask is
false for the padding that ends a file. ``doc_ids`` and ``doc_ends`` say which documents end in
a sequence, and where.

Each task writes one file with a name of its own. The table ``index`` beside the files
lists those that count, in the order of their documents; what a lost task left behind is
not in it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import ipc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm.arrays import slices
from storefront.llm.tokens import word_ids
from storefront.session import new_run_dir

#: Id that ends every document.
END = 0
#: Sequences in a record batch.
BATCH = 256


class SequenceWriter:
    """Cuts a stream of documents into record batches of equal-length sequences."""

    def __init__(self, sink, length: int, kind: np.dtype):
        self.length, self.kind = length, kind
        item = pa.from_numpy_dtype(kind)
        self.schema = pa.schema([("ids", pa.list_(item, length)), ("mask", pa.list_(pa.bool_(), length)),
                                 ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int32()))])
        self.file = ipc.new_file(sink, self.schema)
        self.parts, self.waiting, self.docs, self.ends = [], 0, [], []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.parts.append(ids.astype(self.kind))
        self.waiting += len(ids)
        self.tokens += len(ids)
        self.docs.append(doc_id)
        self.ends.append(self.waiting - 1)
        if self.waiting >= BATCH * self.length:
            ids = np.concatenate(self.parts)
            for start in range(0, len(ids) - BATCH * self.length + 1, BATCH * self.length):
                self._write(ids[start : start + BATCH * self.length])
            self.parts = [ids[len(ids) - self.waiting :]]

    def _write(self, ids: np.ndarray) -> None:
        """One batch; only the last of a file may be short, which is padded."""
        count = -(-len(ids) // self.length)
        padded = np.zeros(count * self.length, self.kind)
        padded[: len(ids)] = ids
        done = np.searchsorted(self.ends, len(ids))
        ends = np.array(self.ends[:done], np.int64)
        offsets = pa.array(np.searchsorted(ends, np.arange(count + 1) * self.length).astype(np.int32))
        self.file.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
             pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), self.length),
             pa.ListArray.from_arrays(offsets, pa.array(self.docs[:done], pa.int64())),
             pa.ListArray.from_arrays(offsets, pa.array((ends % self.length).astype(np.int32)))], schema=self.schema))
        self.docs, self.ends = self.docs[done:], [end - len(ids) for end in self.ends[done:]]
        self.waiting -= len(ids)

    def close(self) -> None:
        if self.waiting:
            self._write(np.concatenate(self.parts))
        self.file.close()


class Sequences:
    """Random access to the sequences of one file; local files are memory-mapped."""

    def __init__(self, path: str):
        files, name = FileSystem.from_uri(path)
        self.reader = ipc.open_file(pa.memory_map(name) if isinstance(files, LocalFileSystem) else files.open_input_file(name))

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self.reader.get_batch, range(self.reader.num_record_batches))

    def __getitem__(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``k``; the ids are a view of the file."""
        batch = self.reader.get_batch(k // BATCH)
        ids, mask = (batch.column(name)[k % BATCH].values for name in ("ids", "mask"))
        return ids.to_numpy(zero_copy_only=True), mask.to_numpy(zero_copy_only=False)


def write_token_files(docs: DataFrame, path: str, length: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into files in the new folder ``path``; returns its index.

    Documents stand in ascending order of ``doc_id``, null ids first and repeated ids in the order of the
    table. Each ends with ``END``; a null text is empty. A table without rows gives no file.
    Ids take two bytes where the vocabulary allows it. ``path`` must be visible to all machines.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, first = word_ids(vocabulary), None, None
        files, folder = FileSystem.from_uri(path)
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if writer is None:
                    files.create_dir(folder)
                    sink, first = files.open_output_stream(f"{folder}/{name}"), batch.slice(0, 1)
                    writer = SequenceWriter(sink, length, np.dtype(np.uint16 if encoder.size <= 1 << 16 else np.uint32))
                writer.add(doc_id, np.append(encoder.ids(text or ""), np.uint32(END)))
        if writer:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([writer.tokens]), *first.select(["doc_id", "place"]).columns],
                                             ["file", "tokens", "first_id", "first_place"])

    ordered = (docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("place"), "text")
               .repartitionByRange("doc_id", "place").sortWithinPartitions("doc_id", "place"))
    index = ordered.mapInArrow(write, "file string, tokens long, first_id long, first_place long")
    index.write.parquet(f"{path}/index")
    return docs.sparkSession.read.parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the files in ``path`` hold of each document.

    Returns ``doc_id``, ``start`` (the number of ids before it), ``n_tokens`` and ``ids_crc32``
    (of its ids as little-endian 32-bit integers). The driver sees one short row for each file.
    """
    index = spark.read.parquet(f"{path}/index").orderBy("first_id", "first_place").collect()
    starts = accumulate((row.tokens for row in index), initial=0)
    places = [(f"{path}/{row.file}", start) for row, start in zip(index, starts)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                yield from _documents(Sequences(name), start)

    one_file_each = spark.sparkContext.parallelize(places, max(1, len(places)))
    return spark.createDataFrame(one_file_each, "file string, start long").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(sequences: Sequences, start: int) -> Iterator[pa.RecordBatch]:
    """The documents of a file, batch by batch; a document may run over several."""
    size = crc = 0
    for batch in sequences.batches():
        ids, rows = batch.column("ids").flatten().to_numpy(zero_copy_only=True).astype("<u4"), []
        ends, length = batch.column("doc_ends"), batch.schema.field("ids").type.list_size
        sequence = np.repeat(np.arange(len(batch)), ends.value_lengths().to_numpy())
        at = 0
        for doc_id, end in zip(batch.column("doc_ids").flatten().to_pylist(), (sequence * length + ends.flatten().to_numpy() + 1).tolist(), strict=True):
            size += end - at
            rows.append((doc_id, start, size, zlib.crc32(ids[at:end], crc)))
            start, size, crc, at = start + size, 0, 0, end
        size, crc = size + len(ids) - at, zlib.crc32(ids[at:], crc)
        columns = zip(*rows, strict=True) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the folder's documents as files of 1024-token sequences and read every document back."""
    path = new_run_dir(spark, "tokens")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_documents(spark, path)
