"""Find benchmark passages in training documents, with DataFrame operations only.

Benchmark items become hashed word n-grams, few enough to be broadcast as a hash
set; every window of every document is looked up in it.  A window's main hash finds
the entry and a second, independent hash verifies it.  A benchmark too large for
``BROADCAST_WINDOWS`` is joined by a shuffle instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.llm.columns import row_identity, without_rows
from funnelscope.sources.tables import table_path

WINDOW_WORDS = 10
#: About 50 bytes each: 100 MB in every executor at most.
BROADCAST_WINDOWS = 2_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: All ASCII characters but digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_list(text: str) -> Column:
    """Words of a column: digits, letters and all non-ASCII characters, with A-Z in lower case."""
    ascii_only = ~F.col(text).rlike(r"[^\x00-\x7F]")
    # lower() is faster, but changes letters beyond A-Z too
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), GAP), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _windows(words: Column, length: int) -> Column:
    """Position, length and two hashes of every run of ``length`` words."""

    def window(at: Column) -> Column:
        run = F.slice(words, at, F.lit(length))
        return F.struct(
            at.alias("at"), F.lit(length).alias("n"), F.xxhash64(run).alias("h"), F.hash(run).alias("check")
        )

    starts = F.sequence(F.lit(1), F.size(words) - (length - 1))
    return F.when(F.size(words) >= length, F.transform(starts, window)).otherwise(F.array().cast(WINDOWS))


WINDOWS = "array<struct<at:int,n:int,h:bigint,check:int>>"


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows (``n``, ``h``, ``check``) of the items, with the ids of their items.

    An item with fewer words than a window is one window; one without words has none.
    """
    sizes = range(1, window_words + 1)

    def of_item(words: Column) -> Column:
        short = [F.when(F.size(words) == n, _windows(words, n)) for n in sizes[:-1]]
        return F.coalesce(*short, _windows(words, window_words))

    found = benchmark.select("item_id", F.explode(_once(word_list("text"), of_item)).alias("w"))
    return found.groupBy("w.n", "w.h", "w.check").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("items")
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``items``.

    ``n_hit`` counts words inside any occurrence of a benchmark window; ``items`` are
    the ids of the items with such windows, in string order.  Rows are told apart by
    their place in the input, so repeated and null ids keep a row each.  A null text
    has no words.
    """
    known = benchmark_windows(benchmark, window_words).persist()
    lengths = [r.n for r in known.select("n").distinct().collect()] or [window_words]
    if known.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)

    def of_document(words: Column) -> Column:
        windows = [_windows(words, n) for n in sorted(lengths)]
        every = windows[0] if len(windows) == 1 else F.concat(*windows)
        return F.struct(F.size(words).alias("n_words"), every.alias("windows"))

    counted = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), _once(word_list("text"), of_document).alias("d")
    )
    looked_up = counted.select("doc_id", "row", "d.n_words", F.explode_outer("d.windows").alias("w")).select(
        "doc_id", "row", "n_words", "w.*"
    )
    # the first window stays without a hit too, so that no document is lost
    hits = looked_up.join(known, ["n", "h", "check"], "left").where("items is not null or at is null or at = 1")
    covered = F.when(F.col("items").isNotNull(), F.sequence("at", F.col("at") + F.col("n") - 1))
    return (
        hits.groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").cast("long").alias("n_words"),
            F.size(F.array_distinct(F.flatten(F.collect_list(covered)))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .drop("row")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without those that hold a benchmark window; each row is judged by its own text."""
    found = contamination(docs.select(row_identity().alias("doc_id"), "text"), benchmark, window_words)
    return without_rows(docs, found.where("n_hit > 0"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words, words hit and the items found."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
