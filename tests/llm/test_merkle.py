"""Merkle manifest against trees built in plain Python."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from funnelscope.llm import merkle


def digest(*nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """Root of a list of nodes, and each node's siblings as (comes first, digest) or None."""
    steps, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            other = at ^ 1
            steps[i].append((other < at, nodes[other]) if other < len(nodes) else None)
            place[i] = at // 2
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], steps


def manifest(rows):
    groups = defaultdict(list)
    for key, group, value in rows:
        groups[group].append((key is not None, key or 0, digest(field(key), field(value)), digest(field(key), field("no"))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([leaf for _, _, leaf, _ in sorted(groups[g])]) for g in order]
    root, above = climb([r for r, _ in trees])
    found = []
    for group, (subroot, steps), rest in zip(order, trees, above):
        for (known, key, leaf, other), own in zip(sorted(groups[group]), steps):
            node = other if known and key % 3 == 0 else leaf
            for step in own + rest:
                node = digest(node) if step is None else digest(*(step[1], node) if step[0] else (node, step[1]))
            proof = digest(*(s[1] for s in own + rest if s))
            found.append((key if known else None, leaf, subroot, root, proof, node, node == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("height", [1, 2, 12])
def test_proofs_equal_trees_built_at_once(spark, height):
    sizes = {"a": 1, "b": 2, "é": 37, "Z": 16, "": 5, None: 7}
    rows = [(100 * g + i, name, f"text {i}") for g, (name, n) in enumerate(sizes.items()) for i in range(n)]
    # null keys and values, a repeated key and rows that are repeated whole
    rows += [(None, "a", None), (None, "a", "x"), (200, "é", "other"), *[(201, "é", "text 1")] * 9]
    df = spark.createDataFrame(rows, "key int, grp string, root string").repartition(5)
    claimed = F.when(F.col("key") % 3 == 0, F.lit("no")).otherwise(F.col("root"))
    got = merkle.prove(df, "key", "grp", merkle.leaf_digest("key", "root"), merkle.leaf_digest("key", claimed), height)
    assert sorted(map(tuple, got.collect()), key=str) == manifest(rows)


def test_small_tables(spark):
    df = spark.createDataFrame([(1, None, "a")], "key int, grp string, value string")
    row = merkle.prove(df, "key", "grp", merkle.leaf_digest("key", "value")).first()
    leaf = digest("1:1", "1:a")
    assert tuple(row) == (1, leaf, leaf, leaf, digest(), leaf, True)
    assert merkle.prove(df.limit(0), "key", "grp", merkle.leaf_digest("key", "value")).count() == 0
