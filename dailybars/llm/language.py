"""Language identification of mixed text: scripts narrow the candidates, a Viterbi path labels spans of words.

Every word gets one score per language, from the byte trigrams of labelled texts. Languages never
written in the word's script drop out. The best path over the words pays a penalty for each change
of language, so a stray foreign-looking word does not break a span, but a foreign sentence does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailybars.llm.common import LOWER_BYTES, bounded_sample, text_slices, word_spans

UNKNOWN = "und"

#: Unicode ranges of letters by script; Latin's also holds the few signs between its letters.
SCRIPT_RANGES = [
    (0x0041, 0x024F), (0x0370, 0x03FF), (0x0400, 0x052F), (0x0590, 0x05FF), (0x0600, 0x06FF), (0x0900, 0x097F),
    (0x0E00, 0x0E7F), (0x1E00, 0x1EFF), (0x3040, 0x30FF), (0x4E00, 0x9FFF), (0xAC00, 0xD7AF),
]
SLOTS = 1 << 16
SPANS = "array<struct<first_word:int,words:int,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """``trigrams[slot, language]`` log probabilities; ``scripts[script, language]`` what a script rules out."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


def _trigram_slots(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each byte, the slot of the trigram around it, in lower case. A space follows the last byte of each text."""
    low = LOWER_BYTES[data].astype(np.uint32)
    before, after = np.concatenate([[np.uint32(32)], low[:-1]]), np.concatenate([low[1:], [np.uint32(32)]])
    after[starts[1:] - 1] = 32
    code = before | (low << np.uint32(8)) | (after << np.uint32(16))
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _word_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script of each run of bytes that begins at ``starts``: 0 without letters, else 1 plus the place in SCRIPT_RANGES of its latest-listed letter."""
    script = np.zeros(len(data), np.uint8)
    low = LOWER_BYTES[data]
    script[(low >= 97) & (low <= 122)] = 1
    lead = np.flatnonzero(data >= 0xC2)
    after = [np.concatenate([data, [0, 0, 0]])[lead + i].astype(np.int64) & 63 for i in (1, 2)]
    first = data[lead].astype(np.int64)
    point = np.where(first < 0xE0, (first & 31) << 6 | after[0], (first & 15) << 12 | after[0] << 6 | after[1])
    for i, (low_end, high_end) in enumerate(SCRIPT_RANGES):
        script[lead[(first < 0xF0) & (point >= low_end) & (point <= high_end)]] = i + 1
    return np.maximum.reduceat(script, starts) if len(starts) else script[:0]


def train_languages(labelled: DataFrame, max_docs: int = 8000, key: str = "doc_id") -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of at most about ``max_docs`` rows; null languages and texts are left out."""
    sample = bounded_sample(labelled.where("lang is not null and text is not null").select(key, "lang", "text"), key, max_docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in text_slices(batches):
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            slots = _trigram_slots(data, starts)
            begins, _ = word_spans(data)
            scripts, row = _word_scripts(data, begins), np.searchsorted(starts, begins, side="right") - 1
            for lang in set(langs):
                own = langs == lang
                counts = np.concatenate([np.bincount(slots[np.repeat(own, np.diff(starts))], minlength=SLOTS),
                                         np.bincount(scripts[own[row]], minlength=len(SCRIPT_RANGES) + 1)])
                seen = np.flatnonzero(counts)
                yield pa.record_batch({"lang": pa.array([lang] * len(seen), pa.string()), "slot": pa.array(seen, pa.int32()),
                                       "n": pa.array(counts[seen], pa.int64())})

    counts = sample.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    langs, slot, n = (counts.column(c).to_numpy(zero_copy_only=False) for c in ("lang", "slot", "n"))
    languages = sorted(set(langs))
    table = np.zeros((SLOTS + len(SCRIPT_RANGES) + 1, len(languages)))
    if len(languages):
        table[slot, np.searchsorted(languages, langs.astype(str))] = n
    trigrams, scripts = table[:SLOTS] + 0.5, table[SLOTS:]
    used = scripts > 0.01 * scripts.sum(axis=0)
    used[~used.any(axis=1)] = True  # a script that no language uses rules none out
    used[0] = True
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32),
                         np.where(used, 0, -1e3).astype(np.float32))


def label_words(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """For each text's ``scores[word, language]``, the language of every word on the best path.

    A path's score is the sum of its words' scores less ``penalty`` for each change of language. All
    texts advance one word at a time together; ties stay with the language so far, then the first.
    """
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    lengths = np.array([len(scores[i]) for i in order])
    flat = np.concatenate([scores[i] for i in order]).astype(np.float64)
    offset = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    switched, best = np.zeros(flat.shape, bool), np.zeros(len(flat), np.int32)
    total = flat[offset].copy()
    for step in range(1, int(lengths[0])):
        n = int(np.searchsorted(-lengths, -step, side="left"))  # texts longer than step
        at, now = offset[:n] + step, total[:n]
        best[at] = now.argmax(axis=1)
        change = now.max(axis=1, keepdims=True) - penalty
        switched[at] = change > now
        total[:n] = np.maximum(now, change) + flat[at]
    out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(scores)
    for place, i in enumerate(order):
        path, lang = np.empty(lengths[place], np.int32), int(total[place].argmax())
        # jump from change to change instead of walking back word by word
        changes, end, rows = {}, int(lengths[place]), slice(offset[place], offset[place] + lengths[place])
        while end:
            at = changes.setdefault(lang, np.flatnonzero(switched[rows, lang]))
            k = int(np.searchsorted(at, end)) - 1
            begin = int(at[k]) if k >= 0 else 0
            path[begin:end] = lang
            if k >= 0:
                lang = int(best[offset[place] + begin])
            end = begin
        out[i] = path
    return out


def _contested(words: np.ndarray, home: np.ndarray, doc: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Texts where some run of words gains over ``penalty`` / 2 from leaving the best single language.

    Everywhere else the single language is the best path: k foreign runs gain at most k * penalty / 2
    and cost at least max(1, k - 1) changes.
    """
    gain = words - np.take_along_axis(words, home[doc][:, None], axis=1)
    total = np.cumsum(gain, axis=0, dtype=np.float64)
    drop = np.float64(4 * np.abs(total).max() + 1)  # makes the running minimum start anew with each text
    before = total - gain - doc[:, None] * drop
    rise = total - doc[:, None] * drop - np.minimum.accumulate(before, axis=0)
    return np.maximum.reduceat(rise.max(axis=1), first) > penalty / 2


def _label(batches: Iterator[pa.RecordBatch], model: LanguageModel, penalty: float,
           text: str) -> Iterator[tuple[pa.RecordBatch, pa.Array, pa.Array, pa.Array]]:
    """Runs of rows with their languages, scores and spans; ``__letter`` says which texts hold a letter."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    for batch, data, starts in text_slices(batches, text):
        begins, _ = word_spans(data)
        doc = np.searchsorted(starts, begins, side="right") - 1
        known = np.array(batch.column("__letter").to_pylist(), dtype=bool)
        begins, doc = begins[known[doc]], doc[known[doc]]
        lang, share = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
        span_doc, span_first, span_words, span_lang = (np.zeros(0, np.int64) for _ in range(4))
        if len(begins) and len(names) > 1:
            bounds = np.union1d(begins, starts[:-1])  # a text's last word ends with its text
            own = np.searchsorted(bounds, begins)
            words = np.add.reduceat(model.trigrams[_trigram_slots(data, starts)], bounds, axis=0)[own]
            words += model.scripts[_word_scripts(data, bounds)[own]]
            there, first, counts = np.unique(doc, return_index=True, return_counts=True)
            place = np.repeat(np.arange(len(there)), counts)
            home = np.add.reduceat(words, first, axis=0).argmax(axis=1)
            labels = home[place]
            hard = np.flatnonzero(_contested(words, home, place, first, penalty))
            if len(hard):
                for i, path in zip(hard, label_words([words[first[i]:first[i] + counts[i]] for i in hard], penalty), strict=True):
                    labels[first[i]:first[i] + counts[i]] = path
            votes = np.bincount(place * (len(names) - 1) + labels, minlength=len(there) * (len(names) - 1)).reshape(len(there), -1)
            lang[there], share[there] = votes.argmax(axis=1), votes.max(axis=1) / counts
            cut = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (place[1:] != place[:-1])]))
            span_doc, span_lang = doc[cut], labels[cut]
            span_first, span_words = cut - first[place[cut]], np.diff(np.append(cut, len(labels)))
        spans = pa.StructArray.from_arrays(
            [pa.array(span_first, pa.int32()), pa.array(span_words, pa.int32()), pa.array(names[span_lang.astype(int)], pa.string())],
            names=["first_word", "words", "lang"])
        offsets = np.searchsorted(span_doc, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield batch, pa.array(names[lang], pa.string()), pa.array(share), pa.ListArray.from_arrays(offsets, spans)


def _with_letter(docs: DataFrame, text: str) -> DataFrame:
    return docs.withColumn("__letter", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 25.0, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """The main language of every text: ``doc_id, lang_pred, score, spans``.

    ``spans`` lists the runs of words in one language, in order. ``lang_pred`` is the language of most
    words and ``score`` its share of them. Null texts and texts without a letter get ``und``, score 0
    and no spans, as all texts do when the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lang, score, spans in _label(batches, shared.value, penalty, "text"):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": lang, "score": score, "spans": spans})

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return _with_letter(rows, "text").mapInArrow(predict, f"doc_id long, lang_pred string, score double, spans {SPANS}")


def keep_identified(docs: DataFrame, model: LanguageModel, languages: list[str] | None = None, min_score: float = 0.0,
                    penalty: float = 25.0, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose main language is one of ``languages`` (any, if not given) with a score of ``min_score`` or more.

    Texts labelled ``und`` always go. Rows pass through unchanged, without a shuffle.
    """
    shared, wanted = docs.sparkSession.sparkContext.broadcast(model), pa.array(languages or model.languages, pa.string())

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lang, score, _ in _label(batches, shared.value, penalty, text):
            chosen = pc.and_(pc.is_in(lang, value_set=wanted), pc.greater_equal(score, min_score))
            yield batch.select(batch.schema.names[:-1]).filter(chosen)

    return _with_letter(docs, text).mapInArrow(keep, docs.schema)
