"""Nearest vectors by inner product, found along several shifted Hilbert curves.

Each curve orders all vectors by a space-filling key of a few random projections. Spark spreads the
order by ranges and cuts it into blocks. A query is compared with the blocks around its own on every
curve, and the findings merge into its best list so far. The last score on that list then rules out
every block of the first curve whose centre and radius allow nothing better; the blocks left are
searched too. So the curves decide how much is read, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailybars.llm.common import stored

BLOCK_ROWS = 1024
QUERY_ROWS = 1024
SPREAD = 64
DIMS, BITS = 4, 12
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each row of grid cells below 2**bits: neighbours on the curve touch in space.

    The axes are turned and mirrored from the coarsest bit to the finest, Gray-coded and interleaved.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            mirrored = (x[i] & bit) != 0
            swap = np.where(mirrored, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(mirrored, bit - 1, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> b) & 1
    return key


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
         least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best vectors but itself, at ``least`` so good: query ids, vector ids and scores.

    The product of the whole block only picks candidates. Their scores are summed anew in one fixed
    order, so equal vectors score alike wherever they lie; ties go to the smaller id.
    """
    near = queries @ vectors.T
    near[query_ids[:, None] == ids[None, :]] = -np.inf
    floor = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    if least is not None:
        floor = np.maximum(floor, least)
    row, column = np.nonzero((near >= floor[:, None] - 1e-9 * (1 + np.abs(floor[:, None]).clip(max=1e300))) & np.isfinite(near))
    score = (queries[row] * vectors[column]).sum(axis=1)
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return query_ids[row[keep]], ids[column[keep]], score[keep]


def _table(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(table: DataFrame, is_query: Column, k: int = 20, curves: int = 3, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` vectors of largest inner product, nearest first.

    ``is_query`` picks the queries from ``table`` by their ``vec_id``; every other vector is a candidate.
    Vectors that are null, all zero, or hold a null or non-finite number take no part, nor do null keys.
    A query is compared with the vectors of its own length. Of rows that repeat a key, the least vector counts.
    """
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = stored(table.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"),
                                F.coalesce(is_query, F.lit(False)).alias("query"))
                   .where("vec_id is not null and v is not null").where(~odd & F.exists("v", lambda x: x != 0))
                   .groupBy("vec_id").agg(F.min("v").alias("v"), F.max("query").alias("query")), "vectors")

    def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("v"))
            for size in pc.unique(sizes).to_pylist():
                part = batch.filter(pc.equal(sizes, size))
                yield size, part, part.column("v").flatten().to_numpy().reshape(-1, size)

    # every length has curves of its own, numbered from length * curves
    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projections = {}
        for size, batch, x in by_length(batches):
            if size not in projections:
                random = np.random.default_rng(5)
                projections[size] = ([np.linalg.qr(random.standard_normal((size, min(DIMS, size))))[0] for _ in range(curves)],
                                     random.random((curves, min(DIMS, size))))
            axes, shifts = projections[size]
            unit = x / np.linalg.norm(x, axis=1, keepdims=True) * np.sqrt(size) / 8  # most projections fall within a cell of width 1
            for curve in range(curves):
                cells = np.clip((unit @ axes[curve] + 0.5 + shifts[curve] / 4) * (1 << BITS) / 1.25, 0, (1 << BITS) - 1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(x), size * curves + curve), pa.int32()), pa.array(hilbert_keys(cells, BITS))],
                                                 names=[*batch.schema.names, "curve", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            curve = batch.column("curve").to_numpy()
            for own in np.unique(curve):
                rows = np.flatnonzero(curve == own)  # ascending runs
                for first in range(rows[0], rows[-1] + 1, BLOCK_ROWS):
                    block = batch.slice(first, min(BLOCK_ROWS, rows[-1] + 1 - first))
                    x = block.column("v").flatten().to_numpy().reshape(block.num_rows, -1)
                    centre = x.mean(axis=0)
                    yield pa.record_batch({
                        "curve": pa.array([own], pa.int32()), "block": [part + number], "ids": [block.column("vec_id").to_numpy().tobytes()],
                        "vectors": [x.tobytes()], "queries": [np.packbits(block.column("query").to_numpy(zero_copy_only=False)).tobytes()],
                        "centre": [centre.tobytes()], "radius": [float(np.linalg.norm(x - centre, axis=1).max())]})
                    number += 1

    keyed = valid.mapInArrow(order, "vec_id long, v array<double>, query boolean, curve int, place long")
    blocks = stored(keyed.repartitionByRange("curve", "place", "vec_id").sortWithinPartitions("curve", "place", "vec_id")
                    .mapInArrow(cut, "curve int, block long, ids binary, vectors binary, queries binary, centre binary, radius double"), "curve-blocks")

    def load(row: dict, which: str = "") -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(row[which + "ids"], np.int64)
        return ids, np.frombuffer(row[which + "vectors"]).reshape(len(ids), -1)

    # every block with queries meets itself and the blocks before and after it on its curve
    numbers = blocks.select("curve", "block").withColumn("at", F.row_number().over(Window.partitionBy("curve").orderBy("block")))
    numbered = blocks.join(numbers.drop("curve"), "block")
    asking = numbered.select("curve", F.explode(F.array(*[F.col("at") + i for i in (-1, 0, 1)])).alias("at"),
                             F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), "queries")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                (q_ids, queries), (ids, vectors) = load(row, "q_"), load(row)
                asks = np.unpackbits(np.frombuffer(row["queries"], np.uint8), count=len(q_ids)).astype(bool)
                if asks.any():
                    yield _table(best(queries[asks], q_ids[asks], vectors, ids, k))

    windows = asking.join(numbered.select("curve", "at", "ids", "vectors"), ["curve", "at"]).drop("curve", "at").mapInArrow(compare, FOUND)
    first = stored(_top(windows, k), "window-findings")

    # what the last score on each list does not rule out
    limits = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).otherwise(float("-inf")).alias("least"))
    queries = valid.where("query").join(limits, valid.vec_id == limits.query_id, "left")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch, x in by_length(batches):
            for start in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(start, QUERY_ROWS)
                yield pa.record_batch({"size": pa.array([size], pa.int32()), "q_ids": [part.column("vec_id").to_numpy().tobytes()],
                                       "q_vectors": [x[start:start + QUERY_ROWS].tobytes()],
                                       "least": [part.column("least").to_numpy().tobytes()]})

    packed = stored(queries.select("vec_id", "v", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
                    .mapInArrow(pack, "size int, q_ids binary, q_vectors binary, least binary"), "query-blocks")

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                (q_ids, queries), (ids, vectors), least = load(row, "q_"), load(row), np.frombuffer(row["least"])
                reach = queries @ np.frombuffer(row["centre"]) + np.linalg.norm(queries, axis=1) * row["radius"]
                may = reach >= least - 1e-9 * (1 + np.abs(reach))
                if may.any():
                    yield _table(best(queries[may], q_ids[may], vectors, ids, k, least[may]))

    spread = packed.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    rest = (blocks.where(F.col("curve") % curves == 0).withColumn("size", (F.col("curve") / curves).cast("int"))
            .withColumn("share", F.pmod(F.xxhash64("block"), F.lit(SPREAD)).cast("int"))
            .join(spread, ["size", "share"]).select("ids", "vectors", "centre", "radius", "q_ids", "q_vectors", "least").mapInArrow(complete, FOUND))
    return _top(first.select("query_id", "vec_id", "score").unionByName(rest), k).select("query_id", "rank", "vec_id", "score")
