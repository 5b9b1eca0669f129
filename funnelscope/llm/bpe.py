"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by the vocabulary's split pattern.  A piece is encoded
with two short contiguous arrays, its parts and the merge rank of every adjacent
pair: a scan finds the smallest rank, its boundary is deleted and the two
neighbouring ranks are refreshed, until no pair can be merged.  The new pieces of
many texts go through these steps side by side in NumPy.  Pieces of more than
``SHORT_PIECE`` bytes, where repeated scans would cost quadratic time, keep their
ranks in a heap instead and give the same ids.

Encoding needs no shuffle: every task reads the vocabulary once and remembers the
pieces it has seen, up to a fixed number of bytes.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, pre_tokenizers

from funnelscope.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"
SHORT_PIECE = 200
#: Bytes of text chunks and their ids that a Python worker remembers before it starts anew.
REMEMBERED_BYTES = 140_000_000
#: Characters whose new pieces are encoded together.
PORTION = 1_000_000

#: Contractions, letters, digits and other marks, each with the space before it; then white space.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Unicode classes that the split tells apart, and a plain character of each.
KINDS = {"L": "a", "N": "1"}
#: Neighbouring white space, which may form one piece.
WIDE_GAP = re.compile(r"\s\s")


@lru_cache(maxsize=1)
def reclassed_characters() -> tuple[frozenset[str], dict[int, str]]:
    """Characters that the ``tokenizers`` library classes as letters, digits or marks otherwise than ``regex``.

    Their Unicode versions differ.  Returns these characters, and for each code point a plain
    character of the class that the library gives it.
    """
    only = {plain: pre_tokenizers.Split(Regex(f"[^\\p{{{kind}}}]+"), "removed") for kind, plain in KINDS.items()}
    changed = {}
    for start in (s for s in range(0, 0x110000, 0x800) if not 0xD800 <= s < 0xE000):
        characters = "".join(map(chr, range(start, start + 0x800)))
        theirs, ours = ["¤"] * 0x800, ["¤"] * 0x800
        for kind, plain in KINDS.items():
            for _, (first, end) in only[plain].pre_tokenize_str(characters):
                theirs[first:end] = plain * (end - first)
            for run in regex.finditer(f"\\p{{{kind}}}+", characters):
                ours[slice(*run.span())] = plain * len(run[0])
        changed |= {start + at: plain for at, plain in enumerate(theirs) if plain != ours[at]}
    return frozenset(map(chr, changed)), changed


def split_pieces(text: str) -> list[str]:
    """The pieces of a text, as the ``tokenizers`` library cuts it."""
    if not text.isascii():
        newer, plain = reclassed_characters()
        if not newer.isdisjoint(text):
            return [text[m.start() : m.end()] for m in PIECE.finditer(text.translate(plain))]
    return PIECE.findall(text)


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in ascending order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """A byte-level BPE vocabulary read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, to_byte = spec["model"]["vocab"], printable_bytes()
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")"
        ) if self.specials else None
        token_bytes = [b""] * (1 + max([*vocab.values(), *self.specials.values()]))
        for token, i in vocab.items():
            if token not in self.specials:
                token_bytes[i] = bytes(map(to_byte.__getitem__, token))
        for token, i in self.specials.items():
            token_bytes[i] = token.encode()
        self.token_bytes = pa.array(token_bytes, pa.binary())
        self.byte_ids = [vocab[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, (left, right) in enumerate(merges):
            self.ranks.setdefault((vocab[left], vocab[right]), rank)
            self.merged.append(vocab[left + right])
        self.never = len(self.merged)
        self.first_ids = np.array(self.byte_ids, np.int32)
        known = sorted((left << 32 | right, rank) for (left, right), rank in self.ranks.items())
        self.pairs, self.pair_ranks = np.array(known, np.int64).reshape(-1, 2).T.copy()
        self.merged = np.array(self.merged, np.int32)
        self.chunks: dict[str, bytes] = {}
        self.chunk_bytes = 0

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of every piece; pieces of about equal length are merged side by side."""
        done: list[np.ndarray] = [None] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for at, piece in enumerate(pieces):
            if len(piece) > SHORT_PIECE:
                done[at] = np.array(self._encode_long([self.byte_ids[b] for b in piece]), np.int32)
            else:
                by_width.setdefault(-(-len(piece) // 4) * 4, []).append(at)
        for width, rows in by_width.items():
            self._merge_short(width, np.array(rows), pieces, done)
        return done

    def _merge_short(self, width: int, rows: np.ndarray, pieces: list[bytes], done: list) -> None:
        """Merge equally wide rows: one row per piece, one column per part.

        Every pass finds each row's smallest rank, joins that pair, deletes the
        boundary in it and looks the two neighbouring ranks up again.  A row leaves
        when it has no pair left to merge.
        """
        packed = b"".join(pieces[r].ljust(width, b"\0") for r in rows)
        parts = self.first_ids[np.frombuffer(packed, np.uint8).reshape(-1, width)]
        lengths = np.array([len(pieces[r]) for r in rows])
        parts[np.arange(width) >= lengths[:, None]] = -1
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            every = np.arange(len(rows))
            best = ranks[every, at] if ranks.shape[1] else np.full(len(rows), self.never)
            ended = best >= self.never
            for r, ids, n in zip(rows[ended], parts[ended], lengths[ended]):
                done[r] = ids[:n]
            if ended.any():
                go = ~ended
                rows, parts, ranks, lengths, at, best = (x[go] for x in (rows, parts, ranks, lengths, at, best))
                every = every[: len(rows)]
            if not len(rows):
                return
            parts[every, at] = self.merged[best]
            columns = np.arange(parts.shape[1] - 1)
            parts = np.take_along_axis(parts, columns + (columns > at[:, None]), 1)
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), 1)
            lengths = lengths - 1
            for pair in (at - 1, at):
                there = (pair >= 0) & (pair < ranks.shape[1])
                r, c = every[there], pair[there]
                ranks[r, c] = self._rank(parts[r, c], parts[r, c + 1])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, ``never`` where there is none."""
        pairs = (left.astype(np.int64) << 32) | (right.astype(np.int64) & 0xFFFFFFFF)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], self.never)

    def _encode_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, with the ranks in a heap."""
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        find = self.ranks.get
        heap = [(r, i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if (r := find(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, at, pair = heapq.heappop(heap)
            right = after[at]
            if right >= n or (parts[at], parts[right]) != pair:
                continue
            parts[at], parts[right] = int(self.merged[rank]), -1
            after[at] = after[right]
            if after[at] < n:
                before[after[at]] = at
            for left, other in ((before[at], at), (at, after[at])):
                if left >= 0 and other < n and (r := find(p := (parts[left], parts[other]))) is not None:
                    heapq.heappush(heap, (r, left, p))
        return [p for p in parts if p >= 0]

    def _learn(self, chunks: set[str]) -> None:
        """Encode every chunk that is not remembered yet."""
        if self.chunk_bytes > REMEMBERED_BYTES:
            self.chunks.clear()
            self.chunk_bytes = 0
        cut = {c: split_pieces(c if c[:1] == "\n" else " " + c) for c in chunks.difference(self.chunks)}
        pieces = list(set().union(*cut.values()))
        ids = dict(zip(pieces, map(np.ndarray.tobytes, self.encode_pieces([p.encode() for p in pieces]))))
        for chunk, found in cut.items():
            packed = self.chunks[chunk] = b"".join(map(ids.__getitem__, found))
            self.chunk_bytes += 150 + 4 * len(chunk) + len(packed)

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of texts without special tokens.

        Where white space never stands twice in a row, a piece holds at most one such
        character, as its first.  Such a text is cut into chunks before each space and
        line break; the space itself is left out of the chunk.
        """
        wide = [bool(WIDE_GAP.search(t)) for t in texts]
        pieces = [split_pieces(t if w else t.partition(" ")[0].partition("\n")[0]) for t, w in zip(texts, wide)]
        once = list(set().union(*pieces))
        ids = dict(zip(once, map(np.ndarray.tobytes, self.encode_pieces([p.encode() for p in once]))))
        chunks = [[] if w else t.replace("\n", " \n").split(" ")[1:] for t, w in zip(texts, wide)]
        self._learn(set().union(*chunks))
        return [
            b"".join([*map(ids.__getitem__, p), *map(self.chunks.__getitem__, c)])
            for p, c in zip(pieces, chunks)
        ]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of whole texts; special tokens written in one keep their own id."""
        parts = [
            self.special.split(t) if t and self.special and self.special.search(t) else [t or ""]
            for t in texts
        ]
        plain = iter(self._plain([p for text in parts for p in text if p not in self.specials]))
        return [
            np.frombuffer(
                b"".join(np.int32(self.specials[p]).tobytes() if p in self.specials else next(plain) for p in text),
                np.int32,
            )
            for text in parts
        ]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """Text of token ids; bytes that are no UTF-8 become replacement characters."""
        tokens = self.token_bytes.take(pa.array(np.asarray(ids, np.int32)))
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(tokens)], tokens), b"")
        return text[0].as_py().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> ByteBpe:
    """The vocabulary at ``path``, read once per Python worker."""
    return ByteBpe(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The 50k byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def portions(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a column in lists of about ``PORTION`` characters, at least one text each."""
    texts, size = [], 0
    for value in column:
        texts.append(value.as_py())
        size += len(texts[-1] or "")
        if size >= PORTION:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema if f.name != name] + [T.StructField(name, kind)])


def encode(docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of column ``text`` in column ``ids``.

    A null or empty text has no ids.  A column already called ``ids`` is replaced;
    every other column and every row, repeats included, is kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(path)
        for batch in batches:
            found = [ids for texts in portions(batch.column(text)) for ids in vocabulary.encode(texts)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            values = np.concatenate(found) if found else np.empty(0, np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
            kept = [c for c in batch.schema.names if c != ids]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), column], [*kept, ids])

    return docs.mapInArrow(run, _with_column(docs, ids, T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of column ``ids`` in column ``text``; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(path)
        for batch in batches:
            lists = (i.values.to_numpy(zero_copy_only=False) if i.is_valid else [] for i in batch.column(ids))
            column = pa.array(map(vocabulary.decode, lists), pa.string())
            kept = [c for c in batch.schema.names if c != text]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), column], [*kept, text])

    return encoded.mapInArrow(run, _with_column(encoded, text, T.StringType()))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: token count, digest of its ids and digest of the text they decode to."""
    path = vocabulary_path()
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    coded = encode(docs, path).drop("text")
    return decode(coded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
