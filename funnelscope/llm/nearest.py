"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Each of ``TABLES`` hash tables cuts ``FUNCTIONS`` random projections of the unit vectors
into slots of one width; the slots name a bucket.  A query visits its own bucket and
the perturbed ones around it in the order of their estimated success, which falls with
the squared distance from the query's projections to the bucket's slots.  What the tables
find is merged and ranked by exact cosine.  Queries for which this gives too few neighbours,
such as outliers far from one tight cluster, are compared with every stored vector.

Equal vectors are stored once with their smallest ids, so copies make no bucket hot.  The
stored vectors and the queries of a bucket are split into blocks, and every pair of blocks is
a group of its own.  A task returns only its best neighbours per query, never candidate pairs.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.session import checkpointed
from funnelscope.sources.tables import table_path

TABLES = 4
FUNCTIONS = 3
SLOT = 1.0
PROBES = 24
#: Slots on either side of zero; unit vectors hardly ever project further, and then use the last.
SIDE = 5
#: Distinct vectors, stored or asked for, from which on buckets are split into more blocks.
BLOCK_ROWS = 100_000
QUERY_EVERY = 50
FOUND = "query bigint, key bigint, score double"


def projections(vectors: np.ndarray, table: int) -> np.ndarray:
    """A table's projections of unit vectors, in slot widths."""
    random = np.random.default_rng([table, vectors.shape[1]])
    directions = random.standard_normal((vectors.shape[1], FUNCTIONS))
    return vectors @ directions / SLOT + random.random(FUNCTIONS)


def own_buckets(projected: np.ndarray) -> np.ndarray:
    """The bucket number of each row of projections."""
    slots = np.clip(np.floor(projected).astype(int) + SIDE, 0, 2 * SIDE - 1)
    return np.ravel_multi_index(slots.T, (2 * SIDE,) * FUNCTIONS)


def probed_buckets(projected: np.ndarray, probes: int = PROBES) -> np.ndarray:
    """The buckets each row visits, most promising first."""
    low = np.arange(2 * SIDE) - SIDE
    away = np.maximum(np.maximum(low - projected[..., None], projected[..., None] - low - 1), 0) ** 2
    choices = np.array(list(product(range(2 * SIDE), repeat=FUNCTIONS)))
    score = sum(away[:, f, choices[:, f]] for f in range(FUNCTIONS))
    return np.argsort(score, axis=1, kind="stable")[:, :probes]


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    largest = np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / largest / np.linalg.norm(stacked / largest, axis=1, keepdims=True)


def _file(probing: bool):
    """Rows of ``key``, ``size``, ``vector`` under every bucket that they are stored in or probe."""

    def run(parts):
        for part in parts:
            for _, rows in part.groupby("size"):
                unit = _unit(rows.vector)
                for table in range(TABLES):
                    projected = projections(unit, table)
                    found = probed_buckets(projected) if probing else own_buckets(projected)[:, None]
                    filed = rows.loc[rows.index.repeat(found.shape[1])]
                    yield filed.assign(place=table * (2 * SIDE) ** FUNCTIONS + found.ravel())

    return run


def _best_in_bucket(wanted: int):
    """The ``wanted`` nearest stored vectors of every query in one block of a bucket.

    A vector whose only id is the query's own is no neighbour.
    """

    def run(stored: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = {"query": [], "key": [], "score": []}
        if len(stored) and len(queries):
            stored = stored.sort_values("key")
            vectors, keys, single = _unit(stored.vector), stored.key.to_numpy(), stored.copies.to_numpy() == 1
            for query, vector in zip(queries["query"], _unit(queries.vector)):
                score = np.einsum("ij,j->i", vectors, vector)
                score[single & (keys == query)] = -np.inf
                least = np.partition(score, -wanted)[-wanted] if len(score) > wanted else -np.inf
                near = np.flatnonzero((score >= least) & (score > -np.inf))
                near = near[np.argsort(-score[near], kind="stable")][:wanted]
                out["query"] += [query] * len(near)
                out["key"] += keys[near].tolist()
                out["score"] += score[near].tolist()
        return pd.DataFrame(out).astype({"query": "int64", "key": "int64", "score": "float64"})

    return run


def usable(vector: str) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _ranked(asking: DataFrame, found: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """The ``k`` best ids for every ``query_id`` of ``asking``, from the vectors found for its ``query``."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    merged = found.groupBy("query", "key").agg(F.max("score").alias("score"))
    best = merged.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)
    named = best.join(stored.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("vec_id"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asking.join(named, "query")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _gridded(stored: DataFrame, queries: DataFrame, stored_blocks: int, query_blocks: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``block`` and ``part``, so that each query meets each stored vector once."""

    def own(column: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))

    return (
        stored.select("*", own("key", stored_blocks).alias("block"), every(query_blocks).alias("part")),
        queries.select("*", every(stored_blocks).alias("block"), own("query", query_blocks).alias("part")),
    )


def _search_all(queries: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of all stored vectors of the same length for every row of ``queries``."""
    comparable = stored.join(queries.select("size").distinct(), "size", "left_semi")
    tasks = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept, asked = _gridded(
        comparable.select("key", "size", "vector", "copies"),
        queries.select("query_id", "size", "vector").toDF("query", "size", "vector"),  # columns apart from those of stored
        max(tasks, 1 + stored.count() // BLOCK_ROWS),
        1 + queries.count() // BLOCK_ROWS,
    )
    cell = ["size", "block", "part"]
    found = kept.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(_best_in_bucket(k + 1), FOUND)
    return _ranked(queries.select("query_id", F.col("query_id").alias("query")).distinct(), found, stored, k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of every query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A query has fewer only if there are no more to compare it with.  ``vectors`` has ``vec_id``
    and ``embedding``.  Rows without an id and vectors that are null, zero or not finite take no
    part; vectors of different lengths are never compared.  Rows that repeat an id count once per
    different vector.  Ties go to the smaller id.
    """
    good = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    good = good.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).distinct()
    copies = Window.partitionBy("vector").orderBy("vec_id")
    stored = checkpointed(
        good.withColumn("_n", F.row_number().over(copies))
        .where(F.col("_n") <= k + 1)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("key"), F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .withColumn("size", F.size("vector"))
        .withColumn("copies", F.size("ids"))
    )
    queries = good.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    queries = checkpointed(queries.join(stored.select("vector", "key", "size"), "vector"))
    asked = queries.select("key", "size", "vector").distinct()
    filed = "key bigint, size int, vector array<double>, place int"
    index, probes = _gridded(
        stored.select("key", "size", "vector", "copies").mapInPandas(_file(False), filed + ", copies int"),
        asked.mapInPandas(_file(True), filed).withColumnRenamed("key", "query"),
        1 + stored.count() // BLOCK_ROWS,
        1 + queries.count() // BLOCK_ROWS,
    )
    bucket = ["size", "place", "block", "part"]
    found = index.groupBy(*bucket).cogroup(probes.groupBy(*bucket)).applyInPandas(_best_in_bucket(k + 1), FOUND)
    near = checkpointed(_ranked(queries.select("query_id", F.col("key").alias("query")), found, stored, k))
    short = checkpointed(queries.join(near.where(F.col("rank") == k).select("query_id"), "query_id", "left_anti"))
    if short.isEmpty():
        return near
    enough = near.join(short.select("query_id").distinct(), "query_id", "left_anti")
    return enough.unionByName(_search_all(short, stored, k))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest(vectors, F.col("vec_id") % QUERY_EVERY == 0)
