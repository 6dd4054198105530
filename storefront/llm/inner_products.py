"""Exact search for the largest inner products.

Vectors are sorted by length and cut into blocks, the longest first. All queries meet
the first block, which gives each a score that its answers must reach. Later blocks whose
longest vector can't reach it (Cauchy-Schwarz) are left out. In the others, both sides are rotated
to the data's principal axes, where a few leading coordinates hold most of a product:
their partial sum plus the product of the remaining lengths bounds the score, and only
vectors whose bound suffices are scored in full.

Queries come in blocks as well, and every pair of blocks is a unit of work of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.llm.staging import saved

#: Vectors in a block of candidates and of queries, and vectors that the rotation is fitted on.
BLOCK, QUERIES, SAMPLE = 4096, 512, 2000
#: Groups that the blocks are dealt to, at least, and vectors in one at most; each query block is sent to every group.
LANES, LANE = 64, 1 << 20

_BLOCK = "size int, block long, lane int, longest double, ids binary, vectors binary"
_HIT = "query_id long, vec_id long, score long"


def quantized(embedding: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x); null if the vector or a component is null or not finite."""
    numbers = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    whole = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole & (F.size(embedding) > 0), numbers)


def _blocks(length: int, lanes: int):
    """Rows ``vec_id, vector, norm`` as blocks of at most ``length`` vectors of the same size."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            ids, norms, vectors = batch.column("vec_id").to_numpy(), batch.column("norm").to_numpy(), batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                for k in range(0, len(at), length):
                    rows = at[k : k + length]
                    values = vectors.take(pa.array(rows)).flatten().to_numpy()
                    block = (part << 32) + number
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(size)], pa.int32()), pa.array([block]), pa.array([(part + number) % lanes], pa.int32()),
                         pa.array([norms[rows].max()]), pa.array([ids[rows].tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary())],
                        [x.split()[0] for x in _BLOCK.split(", ")])
                    number += 1

    return blocks


def _axes(vectors: DataFrame, count: int) -> dict[int, np.ndarray]:
    """Principal axes of a bounded sample, for each vector size in it."""
    by_size: dict[int, list] = {}
    share = min(1.0, SAMPLE / max(1, count))
    for row in vectors.select("vector").sample(share, seed=1).limit(2 * SAMPLE).collect():
        by_size.setdefault(len(row["vector"]), []).append(row["vector"])
    found = {size: np.array(rows) for size, rows in by_size.items()}
    return {size: np.linalg.svd(rows.T @ rows)[0] for size, rows in found.items()}


def _scored(top: int, axes: dict[int, np.ndarray]):
    """The best candidates of one block for each query of one block."""

    def score(table: pa.Table) -> pa.Table:
        hits = [np.zeros((0, 3), np.int64)]
        for row in table.to_pylist():
            ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
            vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
            queries, least = np.frombuffer(row["queries"]).reshape(len(query_ids), -1), np.frombuffer(row["least"])
            turn = axes.get(vectors.shape[1], np.eye(vectors.shape[1]))
            turned, asked, lead = vectors @ turn, queries @ turn, max(1, vectors.shape[1] // 2)
            bound = asked[:, :lead] @ turned[:, :lead].T
            bound += np.outer(np.linalg.norm(asked[:, lead:], axis=1), np.linalg.norm(turned[:, lead:], axis=1))
            bound += 1e-9 * np.abs(bound) + 1e-3
            for k, query in enumerate(query_ids):
                at = np.flatnonzero((bound[k] >= least[k]) & (ids != query))
                products = vectors[at] @ queries[k]
                best = np.lexsort((ids[at], -products))[:top]
                hits.append(np.stack([np.full(len(best), query), ids[at][best], products[best].astype(np.int64)], axis=1))
        found = np.concatenate(hits)
        return pa.table({"query_id": found[:, 0], "vec_id": found[:, 1], "score": found[:, 2]})

    return score


def _best(hits: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _with_least(queries: DataFrame) -> DataFrame:
    """Blocks of queries with the score that each answer must reach."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                for k in range(0, len(at), QUERIES):
                    part = batch.take(pa.array(at[k : k + QUERIES]))
                    least, norms = part.column("least").to_numpy(), part.column("norm").to_numpy()
                    # The shortest vector that may still score enough for one of the queries.
                    reach = np.where(least <= 0, 0, least / np.maximum(norms, 1e-300)).min()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(size)], pa.int32()), pa.array([int(part.column("vec_id")[0].as_py())]), pa.array([reach]),
                         *(pa.array([x.tobytes()], pa.binary()) for x in
                           (part.column("vec_id").to_numpy(), least, part.column("vector").flatten().to_numpy()))],
                        ["size", "query_block", "reach", "query_ids", "least", "queries"])

    return queries.mapInArrow(gather, "size int, query_block long, reach double, query_ids binary, least binary, queries binary")


def largest_products(vectors: DataFrame, queries: DataFrame, top: int = 5) -> DataFrame:
    """For each query the ``top`` vectors with the largest inner products, ties to the smaller id.

    Both have ``vec_id`` (integer) and ``vector``, an array of whole numbers as doubles; a
    product must stay below 2^53. Null vectors and ids take no part, and vectors only meet those of their own size.
    A query never finds its own id. Of queries that repeat an id one is asked; vectors that repeat
    one are found each. Returns ``query_id, rank`` (from 1), ``vec_id, score``; fewer rows
    where there are fewer vectors, none for empty tables.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).alias("norm")
    pick = lambda df: df.where("vec_id is not null and vector is not null").select(F.col("vec_id").cast("long"), "vector", norm)
    candidates, asked = pick(vectors), saved(pick(queries).dropDuplicates(["vec_id"]))
    count = candidates.count()
    axes, lanes = _axes(candidates, count), max(LANES, count // LANE)
    ordered = candidates.repartitionByRange(F.desc("norm"), "vec_id").sortWithinPartitions(F.desc("norm"), "vec_id")
    blocks = saved(ordered.mapInArrow(_blocks(BLOCK, lanes), _BLOCK))

    def search(part: DataFrame, least: DataFrame) -> DataFrame:
        pairs = part.join(least, ["lane", "size"]).where("longest * (1 + 1e-9) >= reach")
        return pairs.groupBy("lane", "size", "block", "query_block").applyInArrow(_scored(top, axes), _HIT)

    def everywhere(rows: DataFrame, lanes: int) -> DataFrame:
        return rows.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))

    # The first block has the longest vectors, one for each size of vector. Its copies share the query blocks.
    head = blocks.groupBy("size").agg(F.min("block").alias("block"))
    copies = min(lanes, -(-asked.count() // QUERIES)) or 1
    opening = _with_least(asked.withColumn("least", F.lit(float("-inf")))).withColumn("lane", F.pmod(F.xxhash64("query_block"), F.lit(copies)).cast("int"))
    first = saved(_best(search(everywhere(blocks.join(head, ["size", "block"]).drop("lane"), copies), opening), top))
    reached = first.where(F.col("rank") == top).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    bounded = asked.join(reached, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    rest = search(blocks.join(head, ["size", "block"], "left_anti"), everywhere(_with_least(bounded), lanes))
    return _best(first.drop("rank").unionByName(rest), top).select("query_id", "rank", "vec_id", "score")


def largest_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by the product of their quantized components."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"))
