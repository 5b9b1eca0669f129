"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, bit by bit, the majority over the hashes of a text's word
shingles.  Two fingerprints that differ in at most ``d`` bits agree in at least
``8 - d`` of their eight bytes.  The inverted index therefore files every distinct
fingerprint under its byte values by position; pairs that meet are kept if they
share that many positional bytes, and then verified bit by bit.

Single positional bytes would be shared by 1/256 of all fingerprints.  Any
``8 - d`` of eight positions hold ``(8 - d + 1) // 2`` positions of the first or of
the second four, so a posting key joins that many bytes of one half: no pair is
missed, and the posting lists are shorter by orders of magnitude.

Exact copies meet in one fingerprint before the index, and results name one
component per document instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from funnelscope.llm.columns import free_name, row_identity, without_rows
from funnelscope.llm.components import components
from funnelscope.session import checkpointed
from funnelscope.sources.tables import table_path

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Shingle hashes whose bits are unpacked at once.
BLOCK = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a whole text, 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    chosen = docs.select("doc_id", "text")
    return chosen.mapInArrow(run, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, fp bigint")


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of distinct fingerprints (``fp``) that differ in at most ``max_bits`` bits."""
    shared = 8 - max_bits
    if shared < 1:
        raise ValueError("max_bits must be below 8")
    width = (shared + 1) // 2
    byte = {p: F.shiftrightunsigned("fp", 8 * p).bitwiseAND(255) for p in range(8)}
    keys = F.array(
        *(
            F.concat_ws(",", F.lit(str(places)), *(byte[p].cast("string") for p in places))
            for half in ((0, 1, 2, 3), (4, 5, 6, 7))
            for places in combinations(half, width)
        )
    )
    postings = distinct.select("fp", F.explode(keys).alias("key")).select("fp", F.xxhash64("key").alias("key"))
    a, b = postings.alias("a"), postings.alias("b")
    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    tally = sum(
        (F.shiftrightunsigned(differ, 8 * p).bitwiseAND(255) == 0).cast("int") for p in range(8)
    )
    near = (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") < F.col("b.fp"))
    return (
        a.join(b, near & (tally >= shared) & (F.bit_count(differ) <= max_bits))
        .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits.  Null and empty texts share the fingerprint 0; a
    component whose ids are all null has a null id.
    """
    marked = checkpointed(fingerprints(docs, shingle_words))
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = checkpointed(components(links(distinct, max_bits)))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id"
    )


def keep_first_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row per component, that of the smallest ``doc_id``.

    Rows without an id come last, and of rows that share an id but not the text only the
    copies go.
    """
    groups = near_duplicates(docs.select(row_identity().alias("doc_id"), "text"), shingle_words, max_bits)
    kept = without_rows(docs, groups.where("doc_id != component_id"))
    text_hash = free_name(docs, "text_hash")
    return kept.withColumn(text_hash, F.xxhash64("text")).dropDuplicates(["doc_id", text_hash]).select(*docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
