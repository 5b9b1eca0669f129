"""Remove passages that occur more than once in a corpus, byte by byte.

A byte goes if a string of ``WIDTH`` bytes over it also starts anywhere else, in the
same text or another.  Sorting a suffix for every byte would move each text 200 times,
so the suffix array is sparse:

1. Every string of ``WIDTH`` bytes has an anchor, its ``GRAM``-byte run with the
   smallest hash, and of equal ones the first.  Equal strings have equal anchors at equal
   distances, so only suffixes at anchors whose run occurs again can matter.
2. Those suffixes, with the bytes before them, are range-partitioned by their leading
   bytes between sampled splitters.  Suffixes that begin with the same run always share
   a bucket, so none has to be compared across a boundary.
3. Each bucket is put in suffix order by multikey quicksort, eight bytes at a time, and the
   bytes before the anchors in an order of their own.  How many bytes neighbours share in
   both orders tells which strings of ``WIDTH`` bytes around the anchors are equal.

Contexts that a task meets more than once are settled there: their spans are known to
repeat, and one of them goes on, so periodic texts and common passages stay small.

Texts are identified by hash and length; copies of a text are handled as one text that
is known to repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.sources.tables import table_path

WIDTH = 200
GRAM = 64
#: Bytes around an anchor's run that a string of WIDTH bytes can take in.
REACH = WIDTH - GRAM
#: Bytes before and after an anchor that its strings of WIDTH bytes can hold.
CONTEXT = WIDTH + REACH
BLOCK = 1 << 16
#: Suffixes compared at once; a larger group of equal leading bytes is taken whole.
BUCKET_ROWS = 20_000

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n - 1, base % 2**64, np.uint64)]).cumprod(dtype=np.uint64)


_UP = _powers(_BASE, BLOCK + 2 * WIDTH)
_DOWN = _powers(pow(_BASE, -1, 2**64), BLOCK + 2 * WIDTH)


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        x = pick(x[:-reach], x[reach:])
        reach *= 2
    return pick(x[: len(x) - width + reach], x[width - reach :]) if width > reach else x


def anchors(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and hashes of the anchor runs of a text's bytes, block by block."""
    seen = np.empty(0, np.int64)
    for start in range(0, len(data) - WIDTH + 1, BLOCK):
        part = _VALUES[data[start : start + BLOCK + WIDTH - 1]]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(part * _UP[: len(part)], dtype=np.uint64)])
        runs = (sums[GRAM:] - sums[:-GRAM]) * _DOWN[: len(part) - GRAM + 1]
        runs ^= runs >> np.uint64(32)
        runs *= np.uint64(0xD6E8FEB86659FD93)
        smallest = _slide(runs, REACH + 1, np.minimum)
        # the largest minimum of the strings around a run is its own hash where it is an anchor
        edge = np.zeros(REACH, np.uint64)
        best = _slide(np.concatenate([edge, smallest, edge]), REACH + 1, np.maximum)
        found = np.flatnonzero(best == runs)
        new = found[~np.isin(found + start, seen)]
        yield new + start, runs[new]
        seen = found[found >= BLOCK] + start  # the next block can find these again


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unions of overlapping or touching spans, in order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[first], reach[np.concatenate([first[1:], [True]])]


def _run_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor hashes of every text and how often each occurs, counted per block."""
    for batch in batches:
        found = []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
            for _, runs in anchors(_bytes(text.as_py())):
                runs, times = np.unique(runs, return_counts=True)
                found.append((np.full(len(runs), key, np.int64), runs.view(np.int64), times))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["key", "run", "times"])


SUFFIX = "key bigint, at bigint, low bigint, high bigint, lead binary, around binary, start bigint, stop bigint"


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of bytes as an Arrow column."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _suffix_rows(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    kinds = dict(c.split() for c in SUFFIX.split(", "))
    empty = {name: pa.nulls(rows, pa.int64() if kind == "bigint" else pa.binary()) for name, kind in kinds.items()}
    return pa.RecordBatch.from_pydict(empty | columns)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, np.ndarray, bool]]:
    """Key, text and repeated runs of every different text, and whether it has copies."""
    held, copied = None, False
    for batch in batches:
        for key, text, runs in zip(*(batch.column(c) for c in ("key", "text", "runs"))):
            if held and held[0] == key.as_py():
                copied = True
                continue
            if held:
                yield *held, copied
            held, copied = (key.as_py(), text.as_py(), runs.values.to_numpy().view(np.uint64)), False
    if held:
        yield *held, copied


def _settled(key: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, sure: np.ndarray, around: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Spans of the contexts that occur more than once here, and the suffixes to compare further.

    A context is what the strings of an anchor hold; the bytes outside are blanked.
    """
    place = np.arange(CONTEXT)
    around[(place < REACH - high[:, None]) | (place >= REACH + WIDTH - low[:, None])] = 0
    context = np.column_stack([around, low.astype(np.uint8), high.astype(np.uint8)])
    # in periodic texts neighbours are equal: only the first of them is sorted
    new = np.concatenate([[True], (context[1:] != context[:-1]).any(axis=1)])
    first = np.flatnonzero(new)
    _, chosen, which = np.unique(context[first].view(f"V{context.shape[1]}").ravel(), return_index=True, return_inverse=True)
    group = which[np.cumsum(new) - 1]
    sure = sure | (np.bincount(group)[group] > 1)
    if sure.any():
        # texts lie far apart on one line, so their spans merge together
        text = np.cumsum(np.concatenate([[False], key[1:] != key[:-1]])) << 40
        start, stop = merge_spans((text + at - high)[sure], (text + at - low)[sure] + WIDTH)
        names = key[np.searchsorted(text, start >> 40 << 40)]
        spread = _binary(names.view(np.uint8).reshape(-1, 8))
        start, stop = start & (1 << 40) - 1, stop & (1 << 40) - 1
        yield _suffix_rows(len(names), key=pa.array(names), lead=spread, start=pa.array(start), stop=pa.array(stop))
    sent = np.sort(first[chosen])
    numbers = {name: pa.array(x[sent]) for name, x in (("key", key), ("at", at), ("low", low), ("high", high))}
    yield _suffix_rows(len(sent), **numbers, lead=_binary(around[sent, REACH : REACH + 16]), around=_binary(around[sent]))


def _since_equal(at: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """How far before each anchor the last one with an equal run lies."""
    order = np.lexsort((at, runs))
    since = np.full(len(at), WIDTH)
    again = np.flatnonzero(runs[order[1:]] == runs[order[:-1]])
    since[order[again + 1]] = at[order[again + 1]] - at[order[again]]
    return since


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes at the anchors that repeat, with the bytes around them, and spans known to repeat."""
    held, rows = [], 0
    for key, text, repeated, copied in _texts(batches):
        data = _bytes(text)
        edge = np.zeros(REACH, np.uint8)
        windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, data, edge]), CONTEXT)
        for at, runs in anchors(data):
            low = np.maximum(0, at + WIDTH - len(data))
            # strings that also hold the equal run before belong to that one
            high = np.minimum(np.minimum(REACH, at), _since_equal(at, runs) - 1)
            wanted = np.isin(runs, repeated) & (low <= high)
            at, low, high = at[wanted], low[wanted], high[wanted]
            held.append((np.full(len(at), key, np.int64), at, low, high, np.full(len(at), copied), windows[at]))
            rows += len(at)
            if rows >= BLOCK:
                yield from _settled(*map(np.concatenate, zip(*held)))
                held, rows = [], 0
    if rows:
        yield from _settled(*map(np.concatenate, zip(*held)))


def multikey_order(rows: np.ndarray) -> np.ndarray:
    """The order of equally long rows of bytes, by multikey quicksort on eight bytes at a time.

    Each step sorts by one word only, and only rows that are still tied go on to the next.
    """
    words = np.ascontiguousarray(rows).view(">u8")
    place, tied = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for column in range(words.shape[1]):
        if not len(tied):
            break
        word = words[tied, column].astype(np.uint64)
        order = np.lexsort((word, place[tied]))
        tied, word = tied[order], word[order]
        old, index = place[tied], np.arange(len(tied))
        moved = np.concatenate([[True], old[1:] != old[:-1]])
        new = moved | np.concatenate([[True], word[1:] != word[:-1]])
        place[tied] = old + np.maximum.accumulate(index * new) - np.maximum.accumulate(index * moved)
        tied = tied[~(new & np.concatenate([new[1:], [True]]))]
    return np.argsort(place, kind="stable")


def shared_bytes(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the one before it in ``order``; 0 for the first."""
    shared = np.zeros(len(order), np.int64)
    for at in range(1, len(order), BLOCK):
        here = order[at : at + BLOCK]
        differ = rows[here] != rows[order[at - 1 : at - 1 + len(here)]]
        shared[at : at + BLOCK] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return shared


def repeated_reach(around: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest distance before each anchor at which a repeated string starts.

    ``around`` has a row of bytes per anchor; distances outside ``low`` to ``high`` leave the
    text.  Anchors without a repeated string get a largest distance of -1.

    A string that starts ``d`` bytes before its anchor equals another if both share ``d``
    bytes before and ``WIDTH - d`` bytes from the anchor on.  Rows that share so many bytes
    lie next to each other in the order of those bytes.
    """
    least, most = np.full(len(around), WIDTH), np.full(len(around), -1)
    sides = []
    for rows in (around[:, REACH:], around[:, REACH - 1 :: -1]):
        order = multikey_order(rows)
        shared = shared_bytes(rows, order)
        longest = np.zeros(len(rows), np.int64)
        longest[order] = np.maximum(shared, np.append(shared[1:], 0))
        sides.append((order, shared, longest))
    (onward, shared_on, longest_on), (back, shared_back, longest_back) = sides
    low, high = np.maximum(low, WIDTH - longest_on), np.minimum(high, longest_back)
    number_on, number_back = np.zeros(len(around), np.int64), np.zeros(len(around), np.int64)
    for distance in range(REACH + 1):
        open_ = np.flatnonzero((low <= distance) & (distance <= high))
        if len(open_) < 2:
            continue
        number_on[onward] = np.cumsum(shared_on < WIDTH - distance)
        number_back[back] = np.cumsum(shared_back < distance)
        string = number_on[open_] * (len(around) + 1) + number_back[open_]
        order = np.argsort(string)
        same = np.flatnonzero(string[order[1:]] == string[order[:-1]])
        twice = open_[np.concatenate([order[same], order[same + 1]])]
        least[twice] = np.minimum(least[twice], distance)
        most[twice] = distance
    return least, most


def _compare(table: pa.Table) -> pa.RecordBatch:
    """Repeated spans among whole groups of suffixes with equal leading bytes."""
    around = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint8).reshape(-1, CONTEXT)
    key, at, low, high = (table.column(c).to_numpy() for c in ("key", "at", "low", "high"))
    least, most = repeated_reach(around, low, high)
    hit = most >= 0
    columns = [key[hit], (at - most)[hit], (at - least)[hit] + WIDTH]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "start", "stop"])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of a sorted bucket, in portions that end where the leading bytes change."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        known = batch.filter(pa.compute.is_valid(batch.column("start")))
        yield known.select(["key", "start", "stop"])
        rest = batch.filter(pa.compute.is_null(batch.column("start")))
        if not rest.num_rows:
            continue
        lead = rest.column("lead").to_pylist()
        if sum(h.num_rows for h in held) >= BUCKET_ROWS:
            last = held[-1].column("lead")[-1].as_py()
            cut = next((i for i, x in enumerate(lead) if x != last), len(lead))
            if cut < len(lead):
                yield _compare(pa.Table.from_batches([*held, rest.slice(0, cut)]))
                held, rest = [], rest.slice(cut)
        held.append(rest)
    if held:
        yield _compare(pa.Table.from_batches(held))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``key`` and ``spans`` (``start``, ``stop`` in bytes) of the texts with repeated strings.

    ``texts`` has ``doc_id``, ``key`` and ``text``, a row per document.
    """
    runs = texts.select("key", "text").mapInArrow(_run_hashes, "key bigint, run bigint, times bigint")
    again = runs.groupBy("run").agg(F.sum("times").alias("n")).where("n > 1").select("run")
    wanted = runs.join(again, "run", "left_semi").groupBy("key").agg(F.collect_set("run").alias("runs"))
    suffixes = texts.join(wanted, "key").mapInArrow(_suffixes, SUFFIX)
    buckets = suffixes.repartitionByRange("lead").sortWithinPartitions("lead")
    spans = buckets.mapInArrow(_spans, "key bigint, start bigint, stop bigint")
    return spans.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.

    A null text is empty; repeated rows are copies of each other.  ``kept`` is binary, as a
    cut can fall inside a character.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
                data = (text.as_py() or "").encode()
                pairs = np.array([(s["start"], s["stop"]) for s in spans.as_py() or []], np.int64).reshape(-1, 2)
                starts, stops = merge_spans(pairs[:, 0], pairs[:, 1])
                edges = zip([0, *stops.tolist()], [*starts.tolist(), len(data)])
                kept = b"".join(data[a:b] for a, b in edges)
                rows.append((doc_id.as_py(), len(data), len(data) - len(kept), len(starts), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 4 + (pa.binary(),))]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    text = F.coalesce("text", F.lit(""))
    # hash and length tell texts apart; both joins below can share one shuffle of the texts
    texts = docs.select("doc_id", F.xxhash64(text, F.octet_length(text)).alias("key"), text.alias("text"))
    return texts.join(repeated_spans(texts), "key", "left").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without repeated passages."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
