"""SentencePiece BPE: texts to piece ids and back.

The words of many texts are merged side by side in flat NumPy arrays, one symbol after
the other.  Every round finds the best pair of each word with a segmented minimum over
the merge ranks, merges all places of that pair at once, the leftmost first where two
overlap, and compacts the arrays, until no pair remains.  Where a merge would open a
pair at least as good as the one just merged, the library would take that one next; such
a word merges only its leftmost place in that round.  So the ids are always the same.

A word ends where no piece of the vocabulary can reach on, which mostly is before white
space.  Encoding needs no shuffle: every task reads the vocabulary once and remembers
the words it has seen, up to a fixed number of bytes.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from funnelscope.llm.bpe import portions
from funnelscope.sources.tables import table_path

VOCABULARY = "piece_bpe_32k.model"
#: The mark that stands for a space in pieces.
SPACE = "▁"
NEVER = np.iinfo(np.int32).max
#: Words of more symbols are merged one pair at a time, from a heap of ranks.
LONG_WORD = 2_000
#: Bytes of words and ids that a Python worker remembers before it starts anew.
REMEMBERED_BYTES = 60_000_000
#: Characters of text whose words are looked up together.
PORTION = 250_000

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceBpe:
    """The pieces and merge ranks of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        count = self.model.get_piece_size()
        pieces = self.model.id_to_piece(list(range(count)))
        special = [self.model.is_control(i) or self.model.is_unknown(i) for i in range(count)]
        in_bytes = [i for i in range(count) if self.model.is_byte(i)]
        if len(in_bytes) != 256 or any(map(self.model.is_unused, range(count))):
            raise ValueError(f"{path}: byte fallback and no unused pieces are needed")
        self.byte_ids = np.array(sorted(in_bytes, key=lambda i: int(pieces[i][1:-1], 16)), np.int32)

        skipped = {*in_bytes, *(i for i in range(count) if special[i])}
        ids = {piece: i for i, piece in enumerate(pieces) if i not in skipped}
        #: Symbol of every code point: its piece, else a number above all pieces.
        self.pieces = count
        self.char_symbols = np.arange(count, count + 0x110000, dtype=np.int32)
        singles = {ord(piece): i for piece, i in ids.items() if len(piece) == 1}
        self.char_symbols[list(singles)] = list(singles.values())
        self._rank_pairs(ids)

        joined = sorted({c for piece in ids if len(piece) > 1 for c in piece if c != SPACE})
        letters = "".join(map(re.escape, joined))
        inner_space = any(SPACE in piece.lstrip(SPACE) for piece in ids)
        word = f"[{letters}{SPACE}]+" if inner_space else f"{SPACE}*[{letters}]+|{SPACE}+"
        self.word = re.compile(f"{word}|[^{letters}{SPACE}]+" if joined else f"{SPACE}+|[^{SPACE}]+")

        held = [b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for value, i in enumerate(self.byte_ids):
            held[i] = bytes([value])
        held[self.model.unk_id()] = self.model.decode([self.model.unk_id()]).encode()
        self.piece_bytes = pa.array(held, pa.binary())
        self.silent = np.array([self.model.is_control(i) for i in range(count)])
        self.spaced = np.array([p.startswith(SPACE) for p in pieces])
        self.adds_space = self.model.normalize("a").startswith(SPACE)
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def _rank_pairs(self, ids: dict[str, int]) -> None:
        """Every pair of symbols that makes a piece, its rank (0: merged first) and that piece."""
        scores = {piece: self.model.get_score(i) for piece, i in ids.items() if len(piece) > 1}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}

        def symbol(part: str) -> int | None:
            return int(self.char_symbols[ord(part)]) if len(part) == 1 else ids.get(part)

        found = []
        for piece, score in scores.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    found.append((left << 32 | right, order[score], ids[piece]))
        # the last row equals no pair, so that every search ends inside the table
        table = np.array([*sorted(found), (np.iinfo(np.int64).max, NEVER, -1)], np.int64)
        self.pair_keys = table[:, 0].copy()
        self.pair_ranks, self.pair_pieces = table[:, 1].astype(np.int32), table[:, 2].astype(np.int32)
        self.pairs = {key: (rank, piece) for key, rank, piece in found}

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols, ``NEVER`` where it makes no piece, and its row in the table."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER), at

    def _merge_rounds(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged symbols of all words, each with its word's number, in order.

        ``words`` numbers the words in ascending order, one entry per symbol.
        """
        finished = []
        while len(symbols):
            ends = np.append(words[1:] != words[:-1], True)
            rank, row = self._find(symbols, np.append(symbols[1:], 0))
            rank[ends] = NEVER
            starts = np.flatnonzero(np.append(True, ends[:-1]))
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)

            over = best == NEVER
            if over.any():
                finished.append((words[over], symbols[over]))
                symbols, words, rank, row, best = (x[~over] for x in (symbols, words, rank, row, best))
                if not len(symbols):
                    break

            # of places next to each other every second one is free, counted from the left
            at = np.flatnonzero(rank == best)
            first = np.append(True, np.diff(at) > 1)
            run_start = at[first][np.cumsum(first) - 1]
            at = at[(at - run_start) % 2 == 0]

            piece, level = self.pair_pieces[row[at]], rank[at]
            before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
            left = symbols[before]
            touching = np.flatnonzero(np.diff(at) == 2) + 1
            left[touching] = piece[touching - 1]
            has_left = (at > 0) & (words[before] == words[at])
            has_right = (at + 2 < len(symbols)) & (words[after] == words[at])
            opens = has_left & (self._find(left, piece)[0] <= level)
            opens |= has_right & (self._find(piece, symbols[after])[0] <= level)
            if opens.any():
                leading = np.append(True, words[at[1:]] != words[at[:-1]])
                go = leading | ~np.isin(words[at], words[at[opens]])
                at, piece = at[go], piece[go]

            symbols[at] = piece
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            symbols, words = symbols[kept], words[kept]
        if not finished:
            return symbols, words
        words, symbols = (np.concatenate(x) for x in zip(*finished))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same merges of one long word, best pair first, then leftmost.

        Keys hold rank and place.  A key is skipped when the pair at its place has changed.
        """
        n = len(symbols)
        ranks, _ = self._find(symbols[:-1], symbols[1:])
        at = np.flatnonzero(ranks != NEVER)
        first = np.sort(ranks[at].astype(np.int64) << 32 | at)
        parts = array("i", symbols.tobytes())
        before, after = array("i", range(-1, n - 1)), array("i", range(1, n + 1))
        opened: list[int] = []
        for key in _ascending(first, opened):
            rank, left = key >> 32, key & 0xFFFFFFFF
            right = after[left]
            if parts[left] < 0 or right >= n:
                continue
            found = self.pairs.get(parts[left] << 32 | parts[right])
            if not found or found[0] != rank:
                continue
            parts[left], parts[right] = found[1], -1
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < n and (new := self.pairs.get(parts[a] << 32 | parts[b])):
                    heapq.heappush(opened, new[0] << 32 | a)
        merged = np.frombuffer(parts, np.int32)
        return merged[merged >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed 32-bit ids of every word."""
        long = {at for at, w in enumerate(words) if len(w) > LONG_WORD and self.word.match(w[0])}
        short = [w for at, w in enumerate(words) if at not in long]
        symbols, numbers = self._merge_rounds(
            self._symbols("".join(short)), np.repeat(np.arange(len(short)), [len(w) for w in short])
        )
        ids, counts = self._ids(symbols, numbers, len(short))
        ends = np.cumsum(counts * 4).tolist()
        packed = ids.tobytes()
        done = iter([packed[a:b] for a, b in zip([0, *ends], ends)])
        return [
            self._ids(self._merge_long(self._symbols(w)))[0].tobytes() if at in long else next(done)
            for at, w in enumerate(words)
        ]

    def _symbols(self, text: str) -> np.ndarray:
        return self.char_symbols[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def _ids(self, symbols: np.ndarray, words: np.ndarray | None = None, n: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Ids of merged symbols and their count per word; characters without a piece become their UTF-8 bytes."""
        words = np.zeros(len(symbols), np.int64) if words is None else words
        stray = symbols >= self.pieces
        if stray.any():
            points = symbols[stray] - self.pieces
            sizes = np.ones(len(symbols), np.int64)
            sizes[stray] += (points >= 0x80).astype(int) + (points >= 0x800) + (points >= 0x10000)
            in_bytes = np.repeat(stray, sizes)
            symbols, words = np.repeat(symbols, sizes), np.repeat(words, sizes)
            text = points.astype("<u4").tobytes().decode("utf-32-le")
            symbols[in_bytes] = self.byte_ids[np.frombuffer(text.encode(), np.uint8)]
        return symbols, np.bincount(words, minlength=n)

    def _cut(self, text: str) -> Iterator[list[str]]:
        """The words of a normalised text, in lists of bounded length."""
        if len(text) <= PORTION:
            yield self.word.findall(text)
            return
        words = (m[0] for m in self.word.finditer(text))
        while some := list(islice(words, PORTION // 5)):
            yield some

    def _packed(self, lists: list[list[str]]) -> list[bytes]:
        """Packed ids of every list of words."""
        if self.known_bytes > REMEMBERED_BYTES:
            self.known.clear()
            self.known_bytes = 0
        new = [*set().union(*lists).difference(self.known)]
        for word, ids in zip(new, self.encode_words(new) if new else []):
            self.known[word] = ids
            self.known_bytes += 200 + 4 * len(word) + len(ids)
        return [b"".join(map(self.known.__getitem__, words)) for words in lists]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of whole texts, without begin and end ids."""
        found: list[list[bytes]] = [[] for _ in texts]
        owners, lists, size = [], [], 0
        for at, text in enumerate(texts):
            for words in self._cut(self.model.normalize(text)) if text else ():
                owners.append(at)
                lists.append(words)
                size += len(words)
                if size * 5 >= PORTION:
                    for owner, ids in zip(owners, self._packed(lists)):
                        found[owner].append(ids)
                    owners, lists, size = [], [], 0
        for owner, ids in zip(owners, self._packed(lists)):
            found[owner].append(ids)
        return [np.frombuffer(b"".join(parts), np.int32) for parts in found]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """Text of piece ids; every byte that is no UTF-8 becomes a replacement character."""
        ids = np.asarray(ids, np.int32)
        ids = ids[~self.silent[ids]]
        if not len(ids):
            return ""
        pieces = self.piece_bytes.take(pa.array(ids))
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), b"")
        text = joined[0].as_py().decode("utf-8", "each_byte")
        return text[1:] if self.adds_space and self.spaced[ids[0]] else text


def _ascending(first: np.ndarray, opened: list[int]) -> Iterator[int]:
    """Sorted keys and those of a heap that still grows, smallest first."""
    for start in range(0, len(first), PORTION):
        for key in first[start : start + PORTION].tolist():
            while opened and opened[0] < key:
                yield heapq.heappop(opened)
            yield key
    while opened:
        yield heapq.heappop(opened)


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> PieceBpe:
    """The model at ``path``, read once per Python worker."""
    return PieceBpe(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The 32k piece model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _replacing(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in df.schema if f.name != name), T.StructField(name, kind)])


def encode(docs: DataFrame, path: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of column ``text`` in column ``ids``.

    A null or empty text has no ids.  A column already called ``ids`` is replaced;
    every other column and every row, repeats included, is kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_vocabulary(path)
        for batch in batches:
            found = [ids for texts in portions(batch.column(text)) for ids in model.encode(texts)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            values = np.concatenate(found) if found else np.empty(0, np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
            kept = [c for c in batch.schema.names if c != ids]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), column], [*kept, ids])

    return docs.mapInArrow(run, _replacing(docs, ids, T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, path: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of column ``ids`` in column ``text``; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_vocabulary(path)
        for batch in batches:
            lists = (i.values.to_numpy(zero_copy_only=False) if i.is_valid else [] for i in batch.column(ids))
            column = pa.array(map(model.decode, lists), pa.string())
            kept = [c for c in batch.schema.names if c != text]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), column], [*kept, text])

    return encoded.mapInArrow(run, _replacing(encoded, text, T.StringType()))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: piece count, digest of its ids and digest of the text they decode to."""
    path = vocabulary_path()
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return decode(encode(docs, path).drop("text"), path).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
