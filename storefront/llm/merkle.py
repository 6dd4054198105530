"""A Merkle tree over a dataset, with a proof for every row, built by a butterfly exchange.

Each source has a tree over its rows, and one more tree covers the sources' roots. A
tree's leaves are numbered and cut into aligned blocks. Every block hashes its own
subtree. Then blocks exchange roots in rounds: in round ``r``, the blocks that differ
only in digit ``r`` of their number (to the base of the fanout) send each other the roots they
have reached, and all of them hash the common parent. After the last round every block
holds the whole path from its subtree to the root, so that no pass leads back down.

What is exchanged is a few hashes a block. Rows are shuffled as hashes, never with their text.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storefront.llm.staging import saved

FANOUT = 16
#: Levels that a block hashes by itself; it holds up to FANOUT ** LEVELS leaves.
LEVELS = 3

_PATH = "array<struct<at int, members array<string>>>"


def row_hash(*columns: str | Column) -> Column:
    """Hash of a row: each value as its length in bytes, ``:`` and its text, or ``-`` if null."""
    text = [(F.col(f"`{x}`") if isinstance(x, str) else x).cast("string") for x in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in text)), 256)


def _hash(members: list[str]) -> str:
    return sha256("".join(members).encode()).hexdigest()


def _numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """Give each leaf its ``position`` in its tree by ``order``, and the tree's ``size``.

    Leaves are sorted across tasks, and each task's runs are counted, so that a
    tree of any size is numbered without being gathered in one task.
    """
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = saved(ordered.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)))
    runs = ordered.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("run"))
    tree = Window.partitionBy("tree")
    before = F.sum("run").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("run").over(tree).alias("size"))
    return ordered.join(runs, ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _levels(leaves: list[str], size: int, levels: int) -> list[list[str]]:
    """The nodes of a block level by level; a tree ends where one node remains of ``size``."""
    found = [leaves]
    while size > 1 and len(found) <= levels:
        found.append([_hash(found[-1][k : k + FANOUT]) for k in range(0, len(found[-1]), FANOUT)])
        size = -(-size // FANOUT)
    return found


def _block_roots(leaves: DataFrame, levels: int) -> DataFrame:
    def root(rows: pd.DataFrame) -> pd.DataFrame:
        rows, first = rows.sort_values("position"), rows.iloc[0]
        blocks = -(-int(first["size"]) // FANOUT**levels)
        return pd.DataFrame([(first["tree"], first["block"], blocks, _levels(rows["leaf"].tolist(), int(first["size"]), levels)[-1][0])])

    blocks = leaves.select("tree", "block", "position", "size", "leaf").groupBy("tree", "block")
    return blocks.applyInPandas(root, "tree string, block long, blocks long, node string")


def _exchange(nodes: DataFrame, reach: int) -> DataFrame:
    """One round among blocks whose subtrees hold ``reach`` blocks each.

    Block ``b`` sends its node to its counterpart in each sibling subtree. The last subtree of a
    tree may hold fewer blocks; these then also serve the counterparts that are missing.
    """
    own, low = F.expr(f"block div {reach}"), F.expr(f"block % {reach}")
    to = F.explode(F.expr(f"""
        flatten(transform(sequence(0L, {FANOUT - 1}L), digit -> transform(
            sequence(low, {reach - 1}L, least({reach}L, blocks - own * {reach})),
            counterpart -> ((own div {FANOUT}) * {FANOUT} + digit) * {reach} + counterpart)))"""))
    sent = (nodes.withColumns({"own": own, "low": low}).select("*", to.alias("to")).where("to < blocks")
            .select("tree", F.col("to").alias("block"), "blocks", F.struct((F.col("own") % FANOUT).cast("int").alias("digit"), "node").alias("sent"),
                    F.when(F.col("to") == F.col("block"), F.col("path")).alias("path")))
    met = sent.groupBy("tree", "block", "blocks").agg(F.array_sort(F.collect_list("sent")).alias("sent"), F.first("path", ignorenulls=True).alias("path"))
    members = F.col("sent.node")
    step = F.struct(F.expr(f"cast(block div {reach} % {FANOUT} as int)").alias("at"), members.alias("members"))
    return met.select("tree", "block", "blocks", F.sha2(F.array_join(members, ""), 256).alias("node"), F.concat("path", F.array(step)).alias("path"))


def _paths(roots: DataFrame) -> DataFrame:
    """Each block's way up to its tree's root: ``tree, block, node`` (the root) and ``path``."""
    nodes = roots.withColumn("path", F.array().cast(_PATH))
    most, reach = roots.agg(F.max("blocks")).first()[0] or 0, 1
    single = nodes.where("blocks = 1")
    nodes = nodes.where("blocks > 1")
    done = [single]
    while reach < most:
        nodes = saved(_exchange(nodes, reach))
        reach *= FANOUT
        done.append(nodes.where(F.col("blocks") <= reach))
        nodes = nodes.where(F.col("blocks") > reach)
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found.select("tree", "block", "node", "path")


def _folded(node: str, path: list[tuple[int, list[str]]]) -> str:
    for at, members in path:
        node = _hash([*members[:at], node, *members[at + 1 :]])
    return node


def _in_blocks(leaves: DataFrame, levels: int, *order: str) -> DataFrame:
    return saved(_numbered(leaves, *order).withColumn("block", F.expr(f"position div {FANOUT**levels}")))


def _proven(leaves: DataFrame, paths: DataFrame, levels: int, schema: str, row) -> DataFrame:
    """``row(leaf, path)`` for every leaf, where ``path`` leads from it to the root."""
    names = StructType.fromDDL(schema).names

    def prove(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("position"), above.iloc[0]
        nodes, found = _levels(rows["leaf"].tolist(), int(rows["size"].iloc[0]), levels), []
        upper = [(int(step["at"]), list(step["members"])) for step in above["path"]]
        for k, leaf in enumerate(rows.itertuples(index=False)):
            path = []
            for level in nodes[:-1]:
                start = k - k % FANOUT
                path.append((k - start, level[start : start + FANOUT]))
                k //= FANOUT
            found.append(row(leaf, path + upper, above))
        return pd.DataFrame(found, columns=names)

    return leaves.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInPandas(prove, schema)


def prove_rows(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the trees over ``leaves`` and check every row's claim against them.

    ``leaves`` has ``source`` (text), ``doc_id`` (integer), ``leaf`` (see ``row_hash``) and ``claimed``, the
    hash of the row as it is found now. Leaves stand by source, then ``doc_id``, then ``leaf``, nulls first.
    A run of up to 16 nodes has the hash of their concatenation as its parent, until one is left.

    Returns ``doc_id, leaf, subroot`` (of the source), ``root, proof_sha256`` (hash of all siblings on
    the way up), ``folded_root`` (from the claim and the siblings) and ``verified``, whether that is the root.
    A table without rows gives none. Repeated rows are leaves of their own.
    """
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = _in_blocks(leaves.select(named.alias("tree"), F.col("doc_id").cast("long"), "leaf", "claimed"), levels, "doc_id", "leaf")
    paths = saved(_paths(_block_roots(leaves, levels)))

    # The sources' roots are the leaves of the last tree, in the order of their names.
    tops = paths.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("node").alias("leaf"))
    tops = _in_blocks(tops, levels, "name")
    last = _proven(tops, saved(_paths(_block_roots(tops, levels))), levels, f"tree string, subroot string, root string, last {_PATH}",
                   lambda leaf, path, above: (leaf.name, leaf.leaf, above["node"], [{"at": at, "members": m} for at, m in path]))
    whole = saved(paths.join(last, "tree").select("tree", "block", "subroot", "root", F.concat("path", "last").alias("path")))

    def checked(leaf, path, above):
        siblings = [node for at, members in path for k, node in enumerate(members) if k != at]
        folded = _folded(leaf.claimed, path)
        return leaf.doc_id, leaf.leaf, above["subroot"], above["root"], _hash(siblings), folded, folded == above["root"]

    return _proven(leaves, whole, levels, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean", checked)
