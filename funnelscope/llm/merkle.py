"""Merkle manifest: one root digest for a dataset, and a proof for every row.

Rows are leaves of one binary tree per group, and the groups' roots are leaves of a tree
above them.  The leaves of a tree are cut into superblocks of neighbours.  First
every superblock sends up its root alone; the few roots form the upper trees, which are
treated the same way.  Then each superblock's leaves meet the outer nodes they need, from
its root to the dataset's, in one cogrouped step that finishes the reduction within the
block, joins each row's proof and folds it.

However many rows a group has, a task holds one superblock; only digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.llm.sharding import number_rows
from funnelscope.session import checkpointed
from funnelscope.sources.tables import table_path

#: Levels of the tree within a superblock, which so holds 4,096 leaves.
LEVELS = 12
#: Groups whose table is sent to every executor; more are joined by a shuffle.
SMALL_TABLE_ROWS = 100_000


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of a row: per field its length in bytes, a colon and its value, or ``-`` for null."""
    values = [F.col(f).cast("string") if isinstance(f, str) else f.cast("string") for f in fields]
    coded = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*coded), 256)


def _digest(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], total: int, height: int) -> list[list[str]]:
    """The nodes of a superblock, then each level above them, up to its root.

    ``total`` counts the leaves of the whole tree: its root may lie below the block's full ``height``.
    """
    levels = [nodes]
    for _ in range(min(height, (total - 1).bit_length())):
        below = levels[-1]
        levels.append([_digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def _path(levels: list[list[str]], at: int) -> list[str]:
    """What a node is joined with, level by level: ``<`` or ``>`` for the side and a digest, or nothing."""
    path = []
    for level in levels[:-1]:
        other = at ^ 1
        path.append(("<" if other < at else ">") + level[other] if other < len(level) else "")
        at >>= 1
    return path


def _fold(node: str, path: list[str]) -> str:
    """The root that follows from a node and its path."""
    for step in path:
        node = _digest(step[1:], node) if step[:1] == "<" else _digest(node, step[1:])
    return node


def _block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """The root of every superblock, as a node of the next tree: ``tree, place, total, node``."""

    def reduce_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows, total = rows.sort_values("place"), int(rows.total.iloc[0])
        return pd.DataFrame(
            {
                "tree": rows.tree[:1],
                "place": rows.place[:1] // 2**height,
                "total": -(-total // 2**height),
                "node": _levels(rows.node.tolist(), total, height)[-1],
            }
        )

    small = nodes.select("tree", "place", "total", "node")
    schema = "tree bigint, place bigint, total bigint, node string"
    return checkpointed(small.groupBy("tree", F.shiftright("place", height)).applyInPandas(reduce_block, schema))


def _paths(nodes: DataFrame, tallest: int, height: int) -> DataFrame:
    """``tree, place, path, top``: the path of every node to the root of its tree, and that root.

    ``tallest`` is the number of leaves of the largest tree.
    """
    if tallest <= 1:
        return nodes.select("tree", "place", F.array().cast("array<string>").alias("path"), F.col("node").alias("top"))

    def join_paths(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        levels, above = _levels(rows.node.tolist(), int(rows.total.iloc[0]), height), list(outer.path[0])
        paths = [_path(levels, at) + above for at in range(len(rows))]
        return pd.DataFrame({"tree": rows.tree, "place": rows.place, "path": paths, "top": outer.top[0]})

    outer = _paths(_block_roots(nodes, height), -(-tallest // 2**height), height)
    return (
        nodes.groupBy("tree", F.shiftright("place", height))
        .cogroup(outer.groupBy("tree", "place"))
        .applyInPandas(join_paths, "tree bigint, place bigint, path array<string>, top string")
    )


def _place_leaves(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Rows with ``tree``, ``place`` and ``total``, the number of trees and the largest tree's leaves."""
    # equal rows take any order; their number in the written table tells them apart for the sort
    hashed = checkpointed(rows).withColumn("tie", F.monotonically_increasing_id())
    numbered, _ = number_rows(hashed, ["grp", "key", "node", "tie"], "row")
    sizes = checkpointed(numbered.groupBy("grp").agg(F.min("row").alias("start"), F.count("*").alias("total")))
    groups, trees = number_rows(sizes, ["grp"], "tree")
    tallest = sizes.agg(F.max("total")).first()[0] or 0
    groups = groups.withColumnRenamed("grp", "of")
    joined = numbered.join(F.broadcast(groups) if trees <= SMALL_TABLE_ROWS else groups, F.col("grp").eqNullSafe(F.col("of")))
    return joined.select("key", "node", "claimed", "tree", (F.col("row") - F.col("start")).alias("place"), "total"), trees, tallest


def prove(
    rows: DataFrame, key: str, group: str, leaf: Column, claimed: Column | None = None, height: int = LEVELS
) -> DataFrame:
    """Manifest of a table: every row's leaf, roots and proof, and whether its claimed leaf holds.

    Leaves of a group are ordered by ``key``, groups by their value; nulls come first, and
    rows with equal keys are ordered by their leaf.  On each level two neighbours are hashed
    together, and a last one without a neighbour is hashed alone, until one node is left.
    ``proof_sha256`` is the digest of a row's siblings from the leaf up.  ``folded_root`` is
    what ``claimed`` (by default the leaf itself) leads to with these siblings; ``verified``
    tells whether that is the root.  ``height`` is the number of tree levels that one
    superblock holds; it changes no result.  Every row is returned, repeated ones included; an
    empty table has no rows and no root.
    """
    leaves, trees, tallest = _place_leaves(
        rows.select(
            F.col(key).alias("key"),
            F.col(group).alias("grp"),
            leaf.alias("node"),
            (leaf if claimed is None else claimed).alias("claimed"),
        )
    )
    outer = _paths(_block_roots(leaves, height), -(-tallest // 2**height), height)
    roots = outer.where("place = 0").select(
        F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(trees).cast("bigint").alias("total"), F.col("top").alias("node")
    )
    upper = _paths(checkpointed(roots), trees, height).select(F.col("place").alias("tree"), F.col("path").alias("rest"), F.col("top").alias("root"))
    outer = outer.join(upper, "tree").select("tree", "place", F.concat("path", "rest").alias("path"), "top", "root")

    def finish(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        levels, above, root = _levels(rows.node.tolist(), int(rows.total.iloc[0]), height), list(outer.path[0]), outer.root[0]
        paths = [_path(levels, at) + above for at in range(len(rows))]
        folded = [_fold(node, path) for node, path in zip(rows.claimed, paths)]
        return pd.DataFrame(
            {
                key: rows.key,
                "leaf": rows.node,
                "subroot": outer.top[0],
                "root": root,
                "proof_sha256": [_digest(*(step[1:] for step in path)) for path in paths],
                "folded_root": folded,
                "verified": [f == root for f in folded],
            }
        )

    schema = (
        f"`{key}` {rows.schema[key].dataType.simpleString()}, leaf string, subroot string, root string, "
        "proof_sha256 string, folded_root string, verified boolean"
    )
    return (
        leaves.groupBy("tree", F.shiftright("place", height))
        .cogroup(outer.groupBy("tree", "place"))
        .applyInPandas(finish, schema)
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of ``documents`` by language, with a seventh of the rows claimed to be one character longer."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    return prove(
        docs,
        "doc_id",
        "lang",
        leaf_digest("doc_id", "source", "lang", "n_chars", "text"),
        leaf_digest("doc_id", "source", "lang", n_chars, "text"),
    )
