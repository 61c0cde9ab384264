"""Text quality by nearest-neighbour voting over latent-semantic vectors.

A text's terms are its character n-grams, hashed, which hold what it says, and beside them pairs of
adjacent character kinds and repeated words, which tell prose from symbol runs, shouting, tables and
stuttering in any language. Both parts weigh the same. A truncated singular value decomposition of
labelled texts gives short vectors. Every text is compared with all labelled vectors, in blocks, and
the nearest vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.llm.common import GRAM, bounded_sample, byte_grams, stored, text_slices, word_spans


def _kinds() -> np.ndarray:
    """Kind of each byte: lower, upper, digit, space, other control, beyond ASCII, then every ASCII sign by itself."""
    kinds = np.full(256, 5, np.int64)
    kinds[:32], kinds[127], kinds[32] = 4, 4, 3
    kinds[97:123], kinds[65:91], kinds[48:58] = 0, 1, 2
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    kinds[signs] = 6 + np.arange(len(signs))
    return kinds


KINDS = _kinds()
PAIRS = int(KINDS.max() + 1) ** 2
TERMS = PAIRS + 2

#: Bits of an n-gram's slot, by which its weight is found.
SLOT_BITS = 17

#: Numbers that stand for a text's n-grams. Each slot adds to one of them or takes from it, which keeps
#: the products of two texts nearly as they were, however many n-grams the texts have.
SKETCH = 2048
SKETCH_PLACES = np.random.default_rng(11).integers(0, SKETCH, 1 << SLOT_BITS)
SKETCH_SIGNS = np.random.default_rng(12).choice([-1.0, 1.0], 1 << SLOT_BITS)

#: Texts handled at once: very short ones make many rows.
ROWS = 1024


@dataclass(frozen=True)
class QualityModel:
    """Weights of layout terms and slots, axes that make a vector of both, the labelled vectors, their labels and the share of label 1."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float


def term_counts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``counts[text, term]``: pairs of adjacent kinds, then words equal to the one before, then other words."""
    rows = len(starts) - 1
    kind = KINDS[data]
    text = np.repeat(np.arange(rows), np.diff(starts))
    inside = text[1:] == text[:-1]
    pairs = (text[1:] * TERMS + kind[:-1] * (KINDS.max() + 1) + kind[1:])[inside]
    begins, _ = word_spans(data)
    if len(begins):
        marks = np.random.default_rng(1).integers(1, 1 << 62, 256)  # a word's mark is the sum of its bytes' marks
        marks[[32, 9, 10, 11, 12, 13]] = 0
        word, owner = np.add.reduceat(marks[data], begins), text[begins]
        again = np.concatenate([[False], (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])])
        pairs = np.concatenate([pairs, owner * TERMS + PAIRS + np.where(again, 0, 1)])
    return np.bincount(pairs, minlength=rows * TERMS).reshape(rows, TERMS)


def gram_counts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slots of each text's n-grams and their counts, end to end, and where each text's begin (one more entry than texts)."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = np.flatnonzero(text[GRAM - 1:] == text[:len(text) - GRAM + 1]) if len(text) >= GRAM else np.zeros(0, np.int64)
    slots = ((byte_grams(data, starts)[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    seen, counts = np.unique(text[inside] << SLOT_BITS | slots, return_counts=True)
    return seen & (1 << SLOT_BITS) - 1, counts, np.searchsorted(seen, np.arange(len(starts)) << SLOT_BITS)


def gram_sketches(data: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``SKETCH`` numbers for each text's n-grams: square roots of their counts, times their slots' weights, at unit length."""
    slots, counts, ends = gram_counts(data, starts)
    text, values = np.repeat(np.arange(len(starts) - 1), np.diff(ends)), np.sqrt(counts) * weights[slots]
    length = np.sqrt(np.bincount(text, values * values, len(starts) - 1))
    values *= SKETCH_SIGNS[slots] / np.maximum(length, 1e-12)[text]
    return np.bincount(text * SKETCH + SKETCH_PLACES[slots], values, (len(starts) - 1) * SKETCH).reshape(-1, SKETCH).astype(np.float32)


def _axes(terms: np.ndarray, size: int, passes: int = 5) -> np.ndarray:
    """The first right singular vectors of ``terms``, by subspace iteration."""
    axes = np.random.default_rng(3).standard_normal((terms.shape[1], size + 16)).astype(np.float32)
    for _ in range(passes):
        left, _ = np.linalg.qr(terms @ axes)
        axes = terms.T @ left
    values, turn = np.linalg.eigh(axes.T @ axes)
    return np.ascontiguousarray((axes @ (turn / np.sqrt(np.maximum(values, 1e-9))))[:, ::-1][:, :size])


def _row_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of up to ``ROWS`` texts, with their bytes and row starts."""
    for batch, data, starts in text_slices(batches):
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            own = starts[first:first + part.num_rows + 1]
            yield part, data[own[0]:own[-1]], own - own[0]


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Square roots of the terms' shares, times their weights, at unit length."""
    total = counts.sum(axis=1, keepdims=True)
    x = (np.sqrt(counts / np.maximum(total, 1)) * weights).astype(np.float32)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def train_quality(labelled: DataFrame, label: str = "quality", max_docs: int = 6000, size: int = 64,
                  key: str = "doc_id") -> QualityModel:
    """Learn from the ``text`` and 0/1 ``label`` of at most about ``max_docs`` rows; null labels are left out.

    About 3,400 numbers for each sampled text pass through the driver, so ``max_docs`` bounds its memory,
    however long the texts are.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(key, "text", F.col(label).cast("int").alias("label"))
    sample = stored(bounded_sample(rows, key, max_docs), "labelled-texts")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << SLOT_BITS, np.int64)
        for _, data, starts in _row_blocks(batches):
            held += np.bincount(gram_counts(data, starts)[0], minlength=len(held))
        yield pa.record_batch({"slot": pa.array(np.flatnonzero(held)), "texts": pa.array(held[held > 0])})

    held = sample.mapInArrow(holders, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
    in_texts = np.zeros(1 << SLOT_BITS)
    in_texts[held.column("slot").to_numpy()] = held.column("texts").to_numpy()
    slot_weights = _rarity(in_texts, sample.count())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in _row_blocks(batches):
            counts = np.minimum(term_counts(data, starts), 0xFFFFFFFF).astype(np.uint32)
            yield pa.record_batch({"label": batch.column("label"), "counts": pa.array([c.tobytes() for c in counts], pa.binary()),
                                   "sketch": pa.array([x.tobytes() for x in gram_sketches(data, starts, slot_weights)], pa.binary())})

    table = sample.mapInArrow(describe, "label int, counts binary, sketch binary").toArrow()
    if not table.num_rows:
        return QualityModel(np.ones(TERMS + (1 << SLOT_BITS)), np.zeros((TERMS + SKETCH, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), 0.5)
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.uint32).reshape(-1, TERMS)
    labels = table.column("label").to_numpy().astype(np.float32)
    layout_weights = _rarity((counts > 0).sum(axis=0), len(counts))
    sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.float32).reshape(-1, SKETCH)
    terms = np.hstack([_weighted(counts, layout_weights), sketches])
    axes = _axes(terms, size)
    return QualityModel(np.concatenate([layout_weights, slot_weights]), axes, _unit(terms @ axes), labels, float(labels.mean()))


def _rarity(texts: np.ndarray, total: int) -> np.ndarray:
    """Weights of terms by the number of texts that hold them."""
    return np.log((total + 1) / (texts + 1)) + 1


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def vote(vectors: np.ndarray, model: QualityModel, neighbours: int) -> np.ndarray:
    """The share of label 1 among each vector's nearest labelled vectors, weighted by cosine."""
    k = min(neighbours, len(model.vectors))
    if not k:
        return np.full(len(vectors), model.share)
    near = vectors @ model.vectors.T
    top = np.argpartition(near, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(near, top, axis=1), 0).astype(np.float64)
    total = weight.sum(axis=1)
    return np.where(total > 0, (weight * model.labels[top]).sum(axis=1) / np.maximum(total, 1e-12), model.share)


def score_quality(docs: DataFrame, model: QualityModel, neighbours: int = 15, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: the weighted share of good texts among its neighbours.

    Null and empty texts have no terms and score the share of good texts in the labelled sample.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, data, starts in _row_blocks(batches):
            x = np.hstack([_weighted(term_counts(data, starts), model.weights[:TERMS]), gram_sketches(data, starts, model.weights[TERMS:])])
            scores = vote(_unit(x @ model.axes), model, neighbours)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(np.clip(scores, 0, 1))})

    return (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(score, "doc_id long, score double"))
