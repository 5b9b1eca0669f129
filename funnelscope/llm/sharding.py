"""Reproducible shuffle of a table into shards.

Rows are numbered 0 to n-1 in key order.  A Feistel network permutes the numbers:
each round mixes one half of the bits into the other with a keyed hash, so the
network is a bijection on a power-of-four domain, and a number that leaves 0..n-1
walks on through it until it is back inside.  Shard and slot follow from the
permuted number alone, so any row's place can be computed without the table, and
``row_at`` finds the row number that belongs to a place.

Only keys, sizes and checksums are sorted, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelscope.session import checkpointed
from funnelscope.sources.tables import table_path

ROUNDS = 6
SEED = 20_240_917


def _half_bits(n: int) -> int:
    """Bits of each half of the smallest even-sized domain that holds n numbers."""
    return max(1, (max(n - 1, 1).bit_length() + 1) // 2)


def _mix(half: np.ndarray, key: int, bits: int) -> np.ndarray:
    """A keyed pseudo-random function from half a number to half a number."""
    x = (half + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(32))) & np.uint64((1 << bits) - 1)


def permute(numbers: np.ndarray, n: int, seed: int = SEED, inverse: bool = False) -> np.ndarray:
    """Place of each row number in a shuffle of 0..n-1, or the other way round."""
    bits = _half_bits(n)
    shift, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    keys = [(seed * 0x632BE5AB + r * 0x85EBCA6B) % 2**63 for r in range(ROUNDS)]
    out = np.asarray(numbers, np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ _mix(left, key, bits), left
            else:
                left, right = right, left ^ _mix(right, key, bits)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def row_at(shard: int, slot: int, n: int, shards: int, seed: int = SEED) -> int:
    """Row number at a shard's slot."""
    return int(permute(np.array([slot * shards + shard]), n, seed, inverse=True)[0])


def number_rows(df: DataFrame, order: list[str | Column], name: str = "row_number") -> tuple[DataFrame, int]:
    """``df`` with gapless row numbers from 0 in the given order, and the row count.

    The sorted rows are checkpointed, so that positions within partitions and the
    partitions' sizes come from one sort.  Only one count per partition reaches the driver.
    """
    position = F.monotonically_increasing_id()
    rows = checkpointed(df.orderBy(*order).withColumns({"_part": F.shiftright(position, 33), "_at": position.bitwiseAND((1 << 33) - 1)}))
    sizes = sorted(tuple(r) for r in rows.groupBy("_part").count().collect())
    starts, total = [], 0
    for part, size in sizes:
        starts.append((part, total))
        total += size
    offsets = rows.sparkSession.createDataFrame(starts, "_part bigint, _start bigint")
    numbered = rows.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_start") + F.col("_at"))
    return numbered.drop("_part", "_at", "_start"), total


def assign_shards(df: DataFrame, order: list[str | Column], shards: int = 8, seed: int = SEED) -> DataFrame:
    """``df`` with ``shard`` and ``slot`` of a reproducible shuffle.

    Shard sizes differ by one row at most and slots run from 0 without gaps.  Rows
    that are equal in ``order`` are interchangeable; nulls sort first.  Columns of ``df``
    called ``shard`` or ``slot`` are replaced.
    """
    numbered, total = number_rows(df.drop("shard", "slot"), order, "_row")
    schema = T.StructType(
        [f for f in numbered.schema if f.name != "_row"]
        + [T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = permute(batch.column("_row").to_numpy(), total, seed)
            kept = [c for c in batch.schema.names if c != "_row"]
            columns = [*map(batch.column, kept), pa.array((place % shards).astype(np.int32)), pa.array(place // shards)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "shard", "slot"])

    return numbered.mapInArrow(run, schema)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
