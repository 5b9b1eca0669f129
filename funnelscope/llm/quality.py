"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  Its features describe the line itself and its
two neighbours (repetition, symbols, capitals, digits, length); transition weights
tie neighbouring labels together.  A document's score is the mean probability of
"good" over its lines, weighted by their length.

Training takes the lines of a bounded sample of labelled documents, each line with
its document's label.  ``TRAINING_DOCUMENTS`` is the bound; scoring reads every text
whole and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.llm.columns import free_name
from funnelscope.sources.tables import table_path

TRAINING_DOCUMENTS = 4_000
#: Weight of the squared weights against the mean log likelihood of a line.
PENALTY = 1e-5
#: The fit ends when no slope is steeper than this.
FLAT = 1e-7
MOST_STEPS = 100
THRESHOLD = 0.3

_CAPITALS, _DIGITS = ascii_uppercase.encode(), digits.encode()
#: What ordinary prose consists of: letters, digits, white space, common punctuation, non-ASCII text.
_PROSE = (ascii_letters + digits + " \t\r\n.,;:?'\"()-").encode() + bytes(range(128, 256))
OWN_FEATURES = 7


def line_features(line: bytes) -> tuple[float, ...]:
    """Features of one line of UTF-8 text, each about 0 to 1."""
    words, size = line.split(), len(line) or 1
    count = len(words) or 1
    return (
        sum(map(eq, words, words[1:])) / count,
        1 - len(set(words)) / count if words else 0.0,
        (len(line.translate(None, _CAPITALS)) - len(line)) / -size,
        min(5 * len(line.translate(None, _PROSE)) / size, 1.0),
        (len(line.translate(None, _DIGITS)) - len(line)) / -size,
        min(size / count, 40) / 40,
        min(size, 400) / 400,
    )


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per line, neighbours included, and the lines' weights.

    Text without a line break is one line; so is an empty or null text.
    """
    lines = (text or "").encode().split(b"\n")
    own = np.array([line_features(x) for x in lines], np.float32)
    around = np.zeros((len(lines) + 2, OWN_FEATURES), np.float32)
    around[1:-1] = own
    edge = np.ones((len(lines), 1), np.float32)
    return np.hstack([own, around[:-2], around[2:], edge]), np.array([len(x) + 1 for x in lines], np.float64)


def _both(x: np.ndarray) -> np.ndarray:
    """Log potentials of the labels bad and good from the evidence for good."""
    return np.stack([np.zeros_like(x), x], axis=-1)


def chain_expectations(
    evidence: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``evidence`` has a row per chain, padded at the end.  Returns the probability of
    "good" at every line and the expected number of each of the four transitions.
    """
    chains, longest = evidence.shape
    local = _both(evidence)
    ahead, behind = np.zeros_like(local), np.zeros_like(local)
    ahead[:, 0] = local[:, 0]
    for t in range(1, longest):
        ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + transitions, axis=1) + local[:, t]
        ahead[:, t] -= ahead[:, t].max(axis=1, keepdims=True)
    counted = np.zeros((2, 2))
    for t in range(longest - 2, -1, -1):
        inside = t + 1 < lengths
        onward = transitions + (local[:, t + 1] + behind[:, t + 1])[:, None, :]
        joint = ahead[:, t, :, None] + onward
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        counted += (joint / joint.sum(axis=(1, 2), keepdims=True))[inside].sum(axis=0)
        back = np.logaddexp.reduce(onward, axis=2)
        behind[:, t] = np.where(inside[:, None], back - back.max(axis=1, keepdims=True), 0)
    odds = ahead + behind
    return 1 / (1 + np.exp(np.clip(odds[..., 0] - odds[..., 1], -60, 60))), counted


def fit(features: list[np.ndarray], labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the line features and of the transitions that make the labels likeliest.

    Newton's method on the penalised likelihood, which has one maximum; a step is halved until
    the slope falls.  Chains of about equal length are worked on together.
    """
    sizes = np.array([len(x) for x in features])
    groups = []
    for width in sorted(set(2 ** np.ceil(np.log2(sizes)).astype(int))):
        chosen = np.flatnonzero((sizes <= width) & (sizes > width // 2))
        x = np.zeros((len(chosen), width, features[0].shape[1]), np.float32)
        for row, i in enumerate(chosen):
            x[row, : sizes[i]] = features[i]
        groups.append((x, sizes[chosen], np.array([labels[i] for i in chosen])))

    def slope(model: np.ndarray) -> np.ndarray:
        weights, transitions = model[:-4], model[-4:].reshape(2, 2)
        lines, moves = np.zeros_like(weights), np.zeros((2, 2))
        for x, n, good in groups:
            p, expected = chain_expectations(x @ weights, n, transitions)
            inside = np.arange(x.shape[1]) < n[:, None]
            lines += np.einsum("dtf,dt->f", x, (good[:, None] - p) * inside)
            moves -= expected
            np.add.at(moves, (good, good), n - 1)
        return np.concatenate([lines, moves.ravel()]) / sizes.sum() - PENALTY * model

    model = np.zeros(features[0].shape[1] + 4)
    now, small = slope(model), 1e-5
    for _ in range(MOST_STEPS):
        if np.abs(now).max() < FLAT:
            return model[:-4], model[-4:].reshape(2, 2)
        curvature = np.array([slope(model + small * axis) - now for axis in np.eye(len(model))]) / small
        move = -np.linalg.solve((curvature + curvature.T) / 2, now)
        while np.linalg.norm(after := slope(model + move)) >= np.linalg.norm(now) and np.abs(move).max() > FLAT:
            move /= 2
        model, now = model + move, after
    raise RuntimeError(f"the quality model did not settle in {MOST_STEPS} steps")


def chain_score(evidence: list[float], sizes: np.ndarray, transitions: np.ndarray) -> float:
    """Length-weighted mean probability of "good" over the lines of one document."""
    (bb, bg), (gb, gg) = np.exp(transitions - transitions.max()).tolist()
    local = [2.718281828459045 ** max(-60.0, min(60.0, e)) for e in evidence]
    good = local[0] / (1 + local[0])
    ahead = [good]
    for x in local[1:]:
        g, b = (good * gg + (1 - good) * bg) * x, good * gb + (1 - good) * bb
        good = g / (g + b)
        ahead.append(good)
    after, marginals = 0.5, [0.0] * len(local)
    for t in range(len(local) - 1, -1, -1):
        g, b = ahead[t] * after, (1 - ahead[t]) * (1 - after)
        marginals[t] = g / (g + b) if g + b else ahead[t]
        g, b = gg * local[t] * after + gb * (1 - after), bg * local[t] * after + bb * (1 - after)
        after = g / (g + b)
    return float(np.dot(marginals, sizes) / sizes.sum())


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five, decided by its id alone."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray] | float:
    """A model from the labelled documents outside the held-out fifth.

    The ``TRAINING_DOCUMENTS`` labels with the smallest hashes are used.  Where they do
    not hold both labels, the share of good ones (1 without labels) is the model.
    """
    usable = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_DOCUMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [document_features(t.as_py())[0].tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(packed, pa.binary())], ["quality", "x"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    rows = sorted(map(tuple, sample.mapInArrow(run, "quality int, x binary").collect()))
    good = [q for q, _ in rows]
    if len(set(good)) < 2:
        return float(np.mean(good)) if good else 1.0
    return fit([np.frombuffer(x, np.float32).reshape(-1, 3 * OWN_FEATURES + 1) for _, x in rows], good)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | float, column: str = "score") -> DataFrame:
    """``docs`` with ``column``, 0 to 1, replacing one of that name; empty texts get a score too."""

    def of_text(text: str | None) -> float:
        if isinstance(model, float):
            return model
        features, sizes = document_features(text)
        return chain_score((features @ model[0]).tolist(), sizes, model[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([of_text(t.as_py()) for t in batch.column("text")], pa.float64())
            kept = [c for c in batch.schema.names if c != column]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), found], [*kept, column])

    docs = docs.drop(column)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{kinds}, `{column}` double")


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` whose score reaches ``threshold``, with all their columns."""
    column = free_name(docs, "score")
    return score(docs, train(docs, labels), column).where(F.col(column) >= threshold).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, with the held-out fifth marked."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    scored = score(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
