"""Connected components of an undirected graph that lives in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.staging import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge: ``node, component``.

    ``edges`` has two long columns ``a`` and ``b``. Every round links each node's
    larger neighbours, then its smaller ones, to the smallest node around it, which
    ends in stars after a number of rounds logarithmic in the component's size.
    A node with very many edges is aggregated with a partial step, and its edges meet
    the aggregate in a join that adaptive execution can split.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node != to").distinct()
    links, state = saved(links), None
    while True:
        links = saved(_to_smallest(_to_smallest(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    ends = links.groupBy("node").agg(F.min("to").alias("component"))
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return ends.unionByName(roots)


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to the smallest of them and itself."""
    if larger:
        around = links.select("node", "to").unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    else:
        around = links
    smallest = around.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
    moved = around.join(smallest, "node")
    if larger:
        moved = moved.where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
    else:
        moved = (moved.select(F.col("to").alias("node"), F.col("low").alias("to"))
                 .unionByName(smallest.select("node", F.col("low").alias("to"))))
    return moved.where("node != to").distinct()
