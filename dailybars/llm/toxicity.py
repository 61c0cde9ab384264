"""Toxicity: a linear classifier on character n-grams, each scaled by its naive Bayes log-count ratio.

A feature says whether a five-byte run occurs in the lower-cased text. Its value is the log ratio of
how often toxic and other texts hold it; a logistic regression on these values makes the score. Its
absolute penalty spares the n-grams that explain labels, common or rare, from the noise of all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dailybars.llm.common import GRAM, bounded_sample, byte_grams, stored, text_slices
from dailybars.workspace import new_run_dir


#: Bits of an n-gram's slot in the filter of features.
SLOT_BITS = 22


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram codes with one weight each, and the intercept."""

    codes: np.ndarray
    weights: np.ndarray
    intercept: float


def _gram_slots(codes: np.ndarray) -> np.ndarray:
    return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def gram_filter(codes: np.ndarray) -> np.ndarray:
    """A table that is true at the slot of every code: most n-grams that are no feature fall on other slots."""
    held = np.zeros(1 << SLOT_BITS, bool)
    held[_gram_slots(codes)] = True
    return held


def _features(data: np.ndarray, starts: np.ndarray, codes: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, feature) of the n-grams in ``codes`` that each text holds, each pair once, by feature.

    ``held`` is the :func:`gram_filter` of ``codes``, so only n-grams that may be features are sorted.
    """
    grams = byte_grams(data, starts)
    may = np.flatnonzero(held[_gram_slots(grams)])
    doc = (np.searchsorted(starts, may, side="right") - 1).astype(np.uint64)  # up to 2**24 texts a slice
    seen = np.unique(grams[may] << np.uint64(24) | doc)
    grams = seen >> np.uint64(24)
    place = np.minimum(np.searchsorted(codes, grams), len(codes) - 1)
    found = codes[place] == grams
    return (seen[found] & np.uint64((1 << 24) - 1)).astype(np.int64), place[found]


def train_toxicity(labelled: DataFrame, label: str = "toxic", max_docs: int = 16000, min_docs: int = 2,
                   key: str = "doc_id", penalty: float = 3.0) -> ToxicityModel:
    """Learn from the ``text`` and 0/1 ``label`` of at most about ``max_docs`` rows; null labels are left out.

    Every n-gram that ``min_docs`` or more of them hold is a feature, so rare words count too. The driver
    sees a code and a ratio for each; the texts' features stay with the executors. With one class only,
    the score is that class's share.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(key, "text", F.col(label).cast("int").alias("label"))
    sample = stored(bounded_sample(rows, key, max_docs), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in text_slices(batches, max_bytes=1 << 22):
            label = batch.column("label").to_numpy(zero_copy_only=False).astype(bool)
            doc = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(starts))
            seen = np.unique(byte_grams(data, starts) | doc << np.uint64(8 * GRAM))  # up to 2**24 texts a slice
            gram, toxic = seen & np.uint64((1 << 8 * GRAM) - 1), label[(seen >> np.uint64(8 * GRAM)).astype(np.int64)]
            codes, place = np.unique(gram, return_inverse=True)
            yield pa.record_batch({"gram": pa.array(codes.astype(np.int64)),
                                   "toxic": pa.array(np.bincount(place, toxic, len(codes)).astype(np.int64)),
                                   "n": pa.array(np.bincount(place, minlength=len(codes)).astype(np.int64))})

    totals = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    share = (totals["toxic"] + 0.5) / (totals["n"] + 1)
    constant = ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), float(np.log(share / (1 - share))))
    if not 0 < totals["toxic"] < totals["n"]:
        return constant
    toxic, other = F.col("toxic") + 0.5, F.col("n") - F.col("toxic") + 0.5
    ratio = F.log(toxic / (totals["toxic"] + 1)) - F.log(other / (totals["n"] - totals["toxic"] + 1))
    known = (sample.mapInArrow(count, "gram long, toxic long, n long").groupBy("gram")
             .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where(F.col("n") >= min_docs)
             .select("gram", ratio.alias("ratio")).toArrow().sort_by("gram"))
    codes, ratios = known.column("gram").to_numpy().astype(np.uint64), known.column("ratio").to_numpy()
    if not len(codes):
        return constant
    shared = labelled.sparkSession.sparkContext.broadcast((codes, ratios))

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, ratios = shared.value
        held = gram_filter(codes)
        for batch, data, starts in text_slices(batches):
            doc, feature = _features(data, starts, codes, held)
            order = np.argsort(doc, kind="stable")
            ends, feature, rows = np.searchsorted(doc[order], np.arange(batch.num_rows + 1)).astype(np.int32), feature[order], batch.num_rows
            vectors = pa.StructArray.from_arrays(
                [pa.array(np.zeros(rows, np.int8)), pa.array(np.full(rows, len(codes), np.int32)),
                 pa.ListArray.from_arrays(ends, pa.array(feature.astype(np.int32))), pa.ListArray.from_arrays(ends, pa.array(ratios[feature]))],
                names=["type", "size", "indices", "values"])
            yield pa.record_batch({"label": batch.column("label").cast(pa.float64()), "features": vectors})

    # the columns of a sparse vector; read back, they are one
    path = new_run_dir(labelled.sparkSession, "toxicity-features")
    sample.mapInArrow(hold, f"label double, features {VectorUDT.sqlType().simpleString()}").write.parquet(path)
    vectors = labelled.sparkSession.read.schema(StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())])).parquet(path)
    fitted = LogisticRegression(regParam=penalty / totals["n"], elasticNetParam=1.0, standardization=False, maxIter=100).fit(vectors)
    weights = fitted.coefficients.toArray() * ratios
    used = weights != 0
    used[0] = True
    return ToxicityModel(codes[used], weights[used], float(fitted.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` for every row; the score is the chance that the text is toxic. A null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        held = gram_filter(model.codes)
        for batch, data, starts in text_slices(batches):
            doc, feature = _features(data, starts, model.codes, held)
            total = np.bincount(doc, model.weights[feature], batch.num_rows) + model.intercept
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))})

    return (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(score, "doc_id long, score double"))
