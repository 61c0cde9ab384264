"""Hard negatives: for an anchor and each of its positives, the vectors of other labels that score just below the positive.

Components are scaled and rounded down, so scores are whole numbers. Every vector also has a code: the signs
of its rotated components, one bit each, with its length and its alignment, the cosine between vector and
code. A query's rotated components are cut into bit planes, so counting common bits gives its product with a
code. What the code leaves out is a rest of known length at a right angle to it, and by the Cauchy-Schwarz
inequality that rest adds no more than its length times the length of the query's own rest. The resulting
interval holds the true score for certain. Only vectors whose interval can matter are scored with whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailybars.llm.common import stored

BLOCK_ROWS = 2048
ANCHOR_ROWS = 512

#: Blocks of vectors that meet the anchors in one place.
BLOCKS_TOGETHER = 4

#: Bits of a query's rotated component.
PLANES = 4


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(17).standard_normal((size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    pad = -bits.shape[1] % 64
    return np.packbits(np.pad(bits, ((0, 0), (0, pad))), axis=1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, lengths and alignments of the rows of ``vectors``."""
    turned = vectors @ rotation(vectors.shape[1])
    length = np.linalg.norm(turned, axis=1)
    alignment = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-300) / np.sqrt(vectors.shape[1])
    return _packed(turned > 0), length, np.minimum(alignment, 1)


def intervals(queries: np.ndarray, codes: np.ndarray, length: np.ndarray, alignment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds ``[query, row]`` below and above the inner products of queries with the coded vectors."""
    size = queries.shape[1]
    turned = queries @ rotation(size)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / ((1 << PLANES) - 1), 1e-300)
    cells = np.rint((turned - low) / step).astype(np.int64)
    rough = low + step * cells
    common = np.zeros((len(queries), len(codes)))
    for plane in range(PLANES):
        bits = _packed((cells >> plane & 1).astype(bool))
        for word in range(codes.shape[1]):
            common += np.bitwise_count(bits[:, word, None] & codes[None, :, word]) * float(1 << plane)
    ones = np.bitwise_count(codes).sum(axis=1)
    product = (2 * (low * ones + step * common) - rough.sum(axis=1, keepdims=True)) / np.sqrt(size)  # with codes of length 1
    rest = np.sqrt(np.maximum((rough ** 2).sum(axis=1, keepdims=True) - product ** 2, 0))
    centre = product * (alignment * length)
    width = rest * (np.sqrt(1 - alignment ** 2) * length) + np.linalg.norm(turned - rough, axis=1, keepdims=True) * length
    width += 1e-9 * (1 + np.abs(centre) + width)
    return centre - width, centre + width


def _scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact whole inner products: in doubles while every partial sum is exact, else in 64-bit integers."""
    bound = np.linalg.norm(query.astype(float)) * np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max(initial=0))
    if bound < 2 ** 52:
        return (vectors.astype(float) @ query.astype(float)).astype(np.int64)
    return (vectors.astype(np.int64) * query.astype(np.int64)).sum(axis=1)


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, largest first, ties in order of place."""
    rows = np.arange(len(scores))
    if len(scores) > k:
        rows = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return rows[np.argsort(-scores[rows], kind="stable")][:k]


def mine_hard_negatives(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor and positive.

    An anchor's positives are the ``positives`` other rows of its label with the highest scores. A positive's
    negatives are the first ``negatives`` rows of other labels that score at most as high as it does, and at least
    ``least_percent`` percent of that. Ties go to the smaller key. ``is_anchor`` picks anchors by their ``vec_id``.

    Rows take no part if their key, label or vector is null, or if a component is null or not finite, or if the
    scaled vector is longer than 2**31, as scores would overflow. Anchors meet vectors of their own size. Of rows
    that repeat a key, the one with the least label, then the least vector, counts.
    """
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    rows = stored(table.select(F.col(key).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("v"),
                               F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
                  .where("vec_id is not null and label is not null and v is not null and size(v) > 0").where(~odd)
                  .withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double"))).where(length < float(1 << 31))
                  .withColumn("v", F.transform("v", lambda x: x.cast("int")))
                  .groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row"), F.max("anchor").alias("anchor"))
                  .select("vec_id", "row.label", "row.v", "anchor"), "scaled-vectors")

    def runs(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("v"))
            for size in pc.unique(sizes).to_pylist():
                part = batch.filter(pc.equal(sizes, size))
                for first in range(0, part.num_rows, limit):
                    piece = part.slice(first, limit)
                    yield size, piece, piece.column("v").flatten().to_numpy().reshape(-1, size)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch, x in runs(batches, BLOCK_ROWS):
            order = np.argsort(batch.column("vec_id").to_numpy())  # so that ties fall to the smaller key
            x = np.ascontiguousarray(x[order])
            fields = [batch.column("vec_id").to_numpy()[order], batch.column("label").to_numpy()[order], x, *encode(x.astype(float))]
            yield pa.record_batch({"size": pa.array([size], pa.int32())} | {
                name: [values.tobytes()] for name, values in zip(("ids", "labels", "vectors", "codes", "lengths", "alignments"), fields, strict=True)})

    blocks = stored(rows.mapInArrow(block, "size int, ids binary, labels binary, vectors binary, codes binary, lengths binary, alignments binary"), "coded-blocks")
    places = max(1, -(-blocks.count() // BLOCKS_TOGETHER))
    spread = blocks.withColumn("place", F.pmod(F.xxhash64("ids"), F.lit(places)))

    def meet(anchors: DataFrame, pick, schema: str) -> DataFrame:
        """Every block of anchors with every block of vectors; ``anchors`` may have a list of positive scores."""
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for size, batch, x in runs(batches, ANCHOR_ROWS):
                scores = batch.column("scores")
                yield pa.record_batch({"size": pa.array([size], pa.int32()), "a_ids": [batch.column("vec_id").to_numpy().tobytes()],
                                       "a_labels": [batch.column("label").to_numpy().tobytes()], "a_vectors": [x.tobytes()],
                                       "a_scores": [scores.flatten().to_numpy().tobytes()], "a_counts": [pc.list_value_length(scores).to_numpy().tobytes()]})

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    read = lambda name, kind, row=row: np.frombuffer(row[name], kind)
                    size = row["size"]
                    ids, labels, vectors = read("ids", np.int64), read("labels", np.int64), read("vectors", np.int32).reshape(-1, size)
                    own_ids, own_labels, own = read("a_ids", np.int64), read("a_labels", np.int64), read("a_vectors", np.int32).reshape(-1, size)
                    ends = np.cumsum(read("a_counts", np.int32))[:-1]
                    low, high = intervals(own.astype(float), read("codes", np.uint64).reshape(len(ids), -1), read("lengths", float), read("alignments", float))
                    found = [pick(own_ids[a], own[a], scores, ids, vectors, labels == own_labels[a], low[a], high[a])
                             for a, scores in enumerate(np.split(read("a_scores", np.int64), ends))]
                    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                    yield pa.record_batch(dict(zip(("anchor_id", "positive_score", "vec_id", "score"), columns, strict=True)))

        packed = stored(anchors.mapInArrow(pack, "size int, a_ids binary, a_labels binary, a_vectors binary, a_scores binary, a_counts binary"), "anchor-blocks")
        asking = packed.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(places - 1))))
        return spread.join(asking, ["size", "place"]).drop("place").mapInArrow(compare, schema)

    def nearest(anchor, query, _, ids, vectors, same, low, high):
        rows = np.flatnonzero(same & (ids != anchor))
        if len(rows) > positives:  # enough others are certain to score higher than what falls below this
            rows = rows[high[rows] >= np.partition(low[rows], -positives)[-positives]]
        scores = _scores(vectors[rows], query)
        best = _first(scores, positives)
        return np.full(len(best), anchor), np.zeros(len(best), np.int64), ids[rows[best]], scores[best]

    def below(anchor, query, wanted, ids, vectors, same, low, high):
        # negatives of a positive score p lie between least_percent * p / 100 and p
        may = ~same & (high * 100 >= least_percent * wanted.min()) & (low <= wanted.max())
        rows = np.flatnonzero(may)
        scores, out = _scores(vectors[rows], query), []
        for p in wanted:
            fit = np.flatnonzero((scores <= p) & (100 * scores >= least_percent * p))
            best = fit[_first(scores[fit], negatives)]
            out.append((np.full(len(best), anchor), np.full(len(best), p), ids[rows[best]], scores[best]))
        return tuple(np.concatenate(c) for c in zip(*out, strict=True))

    schema = "anchor_id long, positive_score long, vec_id long, score long"
    asking = rows.where("anchor")
    by_score = [F.desc("score"), F.asc("vec_id")]
    near = meet(asking.withColumn("scores", F.array(F.lit(0).cast("long"))), nearest, schema)
    chosen = stored(near.withColumn("at", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*by_score))).where(F.col("at") <= positives)
                    .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # a negative score is above its own share of itself, so such positives have no negatives
    wanted = chosen.where("positive_score >= 0").groupBy("anchor_id").agg(F.array_sort(F.collect_set("positive_score")).alias("scores"))
    found = meet(asking.join(wanted, asking.vec_id == wanted.anchor_id).drop("anchor_id"), below, schema)
    ranked = (found.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id", "positive_score").orderBy(*by_score)))
              .where(F.col("rank") <= negatives))
    return chosen.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
