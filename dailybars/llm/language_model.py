"""How likely a text is under a gated recurrent language model, learned from the corpus itself.

Word counts over all training texts give every word a base probability. The commonest words get ids, and
a recurrent network predicts ids from all words before them in the text. For a rarer word it gives the
probability that some rare word follows, which the word's share of all rare words then refines. So every
word has a probability, and those of all known words and one unknown word add up to 1.

The network learns in parallel: every task trains a copy on its own texts, and the copies' average starts
the next round. Only the commonest words and the network are broadcast, both of fixed size. All other words
find their counts by a join, and since the commonest are not among them, no word is common in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailybars.llm.common import LOWER_BYTES, hash_spans, stored, text_slices, word_spans
from dailybars.llm.recurrent import Learner, Shape, score_texts, start_network

#: The token after a text's last word. Words are known by a 64-bit hash, and no word's is likely to be this one.
END = 0

#: Words whose counts are broadcast, and slots of a table that finds them.
COMMON = 1 << 17
SLOT_BITS = 18

#: Tokens that a task scores or learns from at once; one text may be longer.
CHUNK_TOKENS = 4_000_000

#: Numbers of a network that are averaged together.
PART = 1 << 14

PRIOR = 0.1


def word_ids(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words as hashes, A-Z in lower case, each text closed by ``END``; and where each text's tokens start."""
    low = LOWER_BYTES[data]
    begins, ends = word_spans(low)
    first = np.searchsorted(begins, starts)
    closes = first[1:] + np.arange(len(first) - 1)
    tokens = np.empty(len(begins) + len(closes), np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[closes] = False
    tokens[is_word], tokens[closes] = hash_spans(low, begins, ends), END
    return tokens, np.concatenate([[0], closes + 1])


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` over all rows of ``docs``: every distinct token's hash and its number of occurrences."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, starts in text_slices(batches, max_bytes=1 << 22):
            words, counts = np.unique(word_ids(data, starts)[0], return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    return (docs.select(F.col(text).alias("text")).mapInArrow(tally, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


@dataclass(frozen=True)
class Vocabulary:
    """The commonest tokens by falling count, a table that finds them by hash, and the totals of all tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    slots: tuple[np.ndarray, ...]
    words: int
    tokens: int
    distinct: int

    @classmethod
    def build(cls, hashes: np.ndarray, counts: np.ndarray, words: int, tokens: int, distinct: int) -> Vocabulary:
        """``hashes`` fall by count. Where two want one slot, the commoner has it and the other tries the next table."""
        slots, left = [], np.arange(len(hashes))
        for table in range(2):
            place = cls.place(hashes[left], table)
            _, first = np.unique(place, return_index=True)
            found = np.full(1 << SLOT_BITS, -1, np.int32)
            found[place[first]] = left[first]
            slots.append(found)
            left = np.delete(left, first)
        kept = np.delete(np.arange(len(hashes)), left)
        number = np.full(len(hashes) + 1, -1, np.int32)
        number[kept] = np.arange(len(kept))
        return cls(hashes[kept], counts[kept], tuple(number[s] for s in slots), min(words, len(kept)), tokens, distinct)

    @staticmethod
    def place(hashes: np.ndarray, table: int) -> np.ndarray:
        return ((hashes >> np.uint64(64 - SLOT_BITS * (table + 1))) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each token's number in the vocabulary, or -1."""
        out = np.full(len(hashes), -1, np.int32)
        if len(self.hashes):
            for table, slots in enumerate(self.slots):
                number = slots[self.place(hashes, table)]
                hit = (number >= 0) & (self.hashes[number] == hashes)
                out[hit] = number[hit]
        return out

    @property
    def weight(self) -> float:
        """What the smoothed counts of all known tokens and one unknown token add up to."""
        return self.tokens + PRIOR * (self.distinct + 1)

    @property
    def shares(self) -> np.ndarray:
        """The base probability of each id, then that of all other tokens together."""
        own = (self.counts[:self.words] + PRIOR) / self.weight
        return np.append(own, max(1 - own.sum(), PRIOR / self.weight))


def learn_vocabulary(counts: DataFrame, words: int = 1024) -> Vocabulary:
    """The broadcast part of ``counts``; the ``words`` commonest tokens get ids of their own."""
    totals = counts.agg(F.count("*").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    return Vocabulary.build(top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy(), words,
                            totals["tokens"], totals["distinct"])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, learn_from: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: its ids, the part of its base score that broadcast counts settle, and its other words.

    ``other`` holds the hashes of words outside the broadcast part and ``other_n`` how often the text has each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        base = np.log10((known.counts + PRIOR) / known.weight)
        row = TaskContext.get().partitionId() << 33
        for batch, data, starts in text_slices(batches):
            tokens, begins = word_ids(data, starts)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(begins))
            number = known.find(tokens)
            own, common = (number >= 0) & (number < known.words), number >= known.words
            add = lambda which: np.bincount(owner[which], base[number[which]], batch.num_rows).astype(float)
            rare = np.flatnonzero(number < 0)
            order = np.lexsort((tokens[rare], owner[rare]))
            word, of = tokens[rare][order], owner[rare][order]
            new = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (of[1:] != of[:-1])])) if len(rare) else order
            ends = np.searchsorted(of[new], np.arange(batch.num_rows + 1)).astype(np.int32)
            ids = np.where(own, number, known.words).astype(np.uint16)
            yield pa.record_batch({
                "row": np.arange(row, row + batch.num_rows), "doc_id": batch.column("doc_id"), "learn": batch.column("learn"),
                "ids": pa.array([ids[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)], pa.binary()),
                "n_tokens": np.diff(begins), "n_common": np.bincount(owner[number >= 0], minlength=batch.num_rows),
                "own_base": add(own), "common_base": add(common),
                "other": pa.ListArray.from_arrays(ends, pa.array(word[new].view(np.int64))),
                "other_n": pa.ListArray.from_arrays(ends, pa.array(np.diff(np.append(new, len(word)))))})
            row += batch.num_rows

    return (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
            .mapInArrow(encode, "row long, doc_id long, learn boolean, ids binary, n_tokens long, n_common long, own_base double, "
                                "common_base double, other array<long>, other_n array<long>"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Rows with about ``CHUNK_TOKENS`` tokens together, their ids end to end and each row's start in them."""
    held, size = [], 0

    def joined() -> tuple[pa.Table, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(held)
        texts = table.column("ids").to_pylist()
        return table, np.frombuffer(b"".join(texts), np.uint16), np.concatenate([[0], np.cumsum([len(t) // 2 for t in texts])])

    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            held.append(part)
            size += int(part.column("n_tokens").to_numpy().sum())
            if size >= CHUNK_TOKENS:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def train_network(encoded: DataFrame, vocabulary: Vocabulary, hidden: int = 16, rounds: int = 2) -> np.ndarray:
    """A network that has learned once from every text of ``encoded`` that is to be learned from.

    The texts are dealt over ``rounds`` parts by hash. A copy of the network counts by its tokens.
    """
    context = encoded.sparkSession.sparkContext
    shape = Shape(vocabulary.words, hidden)
    flat = start_network(shape, vocabulary.shares)
    end = int(vocabulary.find(np.array([END], np.uint64))[0])

    def mean(table: pa.Table) -> pa.Table:
        tokens = table.column("tokens").to_numpy()
        values = np.average([np.frombuffer(v.as_py(), np.float32) for v in table.column("numbers")], axis=0, weights=tokens)
        return pa.table({"part": table.column("part")[:1], "pool": pa.array([0], pa.int32()), "tokens": [int(tokens.sum())],
                         "numbers": [values.astype(np.float32).tobytes()]})

    schema = "part int, pool int, tokens long, numbers binary"
    for turn in range(rounds):
        shared = context.broadcast(flat)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            learner, tokens = Learner(shared.value, shape), 0
            for _, ids, _ in _chunks(batches):
                learner.learn(ids.astype(np.int32), end)
                tokens += len(ids)
            if tokens:
                parts = [learner.flat[i:i + PART].tobytes() for i in range(0, len(learner.flat), PART)]
                pool = TaskContext.get().partitionId() % 64
                yield pa.record_batch({"part": pa.array(np.arange(len(parts)), pa.int32()), "pool": pa.array(np.full(len(parts), pool), pa.int32()),
                                       "tokens": np.full(len(parts), tokens), "numbers": pa.array(parts, pa.binary())})

        texts = encoded.where(F.col("learn") & (F.pmod(F.xxhash64("row"), F.lit(rounds)) == turn)).select("ids", "n_tokens")
        # in two steps, so that no group holds the copies of all tasks
        found = (texts.mapInArrow(learn, schema).groupBy("part", "pool").applyInArrow(mean, schema)
                 .groupBy("part").applyInArrow(mean, schema).toArrow().sort_by("part"))
        if found.num_rows:
            flat = np.frombuffer(b"".join(found.column("numbers").to_pylist()), np.float32)
    return flat


def text_likelihoods(docs: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text", words: int = 1024,
                     hidden: int = 16) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Words are parted by white space, A-Z in lower case; an end follows the last word and counts as a token, so
    a null or empty text has one. The model learns from the rows where ``learn_from`` is true. ``n_known`` counts
    tokens that these rows hold and ``train_tokens`` all of theirs. Both scores are log10 probabilities of the
    whole text: ``base_score`` from counts alone, ``score`` from the network. Rows may repeat and keys may be null.
    """
    counts = stored(count_tokens(docs.where(learn_from), text), "word-counts")
    vocabulary = learn_vocabulary(counts, words)
    encoded = stored(encode_texts(docs, vocabulary, learn_from, key, text), "encoded-texts")
    shape = Shape(vocabulary.words, hidden)
    if not vocabulary.tokens:  # nothing to learn from: all tokens are the unknown one, which is certain
        return encoded.select("doc_id", "n_tokens", F.lit(0).cast("long").alias("n_known"), F.lit(0).cast("long").alias("train_tokens"),
                              F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(train_network(encoded, vocabulary, hidden))
    end = int(vocabulary.find(np.array([END], np.uint64))[0])
    rare_share = float(np.log10(vocabulary.shares[-1]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ids, starts in _chunks(batches):
            found = score_texts(shared.value, shape, ids, starts, end) / np.log(10)
            rare = np.add.reduceat(ids == shape.words, starts[:-1], dtype=np.int64)
            yield from table.drop(["ids"]).append_column("network", pa.array(found - rare * rare_share)).to_batches()

    rows = encoded.select("row", "doc_id", "ids", "n_tokens", "n_common", "own_base", "common_base").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_common long, own_base double, common_base double, network double")
    weight = F.lit(vocabulary.weight)
    others = (encoded.select("row", F.explode(F.arrays_zip("other", "other_n")).alias("w")).select("row", F.col("w.other").alias("word"), F.col("w.other_n").alias("times"))
              .join(counts, "word", "left").groupBy("row")
              .agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
                   F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + PRIOR) / weight)).alias("other_base")))
    rest = F.col("common_base") + F.coalesce("other_base", F.lit(0.0))
    return rows.join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("own_base") + rest).alias("base_score"), (F.col("network") + rest).alias("score"))
