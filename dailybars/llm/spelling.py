"""Spelling variants: frequent words and the rarer words that differ from them by one letter.

Words are compared by how often they hold each letter. One inserted, deleted or replaced letter changes at most
two of these counts by one, so near words lie at a squared distance of two at most, and the product of a
block of letter counts with another gives all squared distances between them at once. Pairs that pass
are near if a look at their letters confirms it.

The alphabet is dealt into four parts. Two changed counts leave at least two parts as they are, so near
words share a block of words that agree in two parts; there, only words of equal or adjacent length meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailybars.llm.common import stored

#: Runs of letters: ASCII letters and U+00C0 to U+00FF.
WORD_RUN = "[A-Za-zÀ-ÿ]+"

#: a to z, then the 64 code points from U+00C0.
LETTERS = 26 + 64
PARTS = 4
KEPT = list(combinations(range(PARTS), 2))

#: Small blocks are compared together up to this many words; a larger block is cut into tiles of this size.
TILE = 512

#: Words of a block beyond which it is opened in several places.
OPEN_ROWS = 8192


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, word`` for every run of letters in every text. Null texts have none."""
    return docs.select(F.col(key).alias("doc_id"), F.explode(F.regexp_extract_all(lower_ascii(F.col(text)), F.lit(WORD_RUN), 0)).alias("word"))


def letter_codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words end to end as numbers below ``LETTERS``, and where each word starts."""
    words = words.cast(pa.large_string())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    lead = data >= 0xC0  # the first of two bytes, the same for all letters beyond ASCII
    codes = np.where(data < 0x80, data - np.uint8(97), data - np.uint8(0x80 - 26))[~lead]
    before = np.concatenate([[0], np.cumsum(~lead)])
    return codes, before[offsets - offsets[0]]


def letter_counts(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``counts[word, letter]``."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return np.bincount(owner * LETTERS + codes, minlength=(len(starts) - 1) * LETTERS).reshape(-1, LETTERS)


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> bool:
    """Whether two words of equal or adjacent length, the longer last, differ by exactly one letter replaced or inserted."""
    n = len(short)
    differ = np.flatnonzero(short != long[:n])
    if len(long) == n:
        return len(differ) == 1
    first = int(differ[0]) if len(differ) else n
    return np.array_equal(short[first:], long[first + 1:])


@dataclass(frozen=True)
class Words:
    """Words as letter codes, with their letter counts and the codes of their first and last three letters."""

    codes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    heads: np.ndarray
    tails: np.ndarray

    @classmethod
    def read(cls, words: pa.Array) -> Words:
        codes, starts = letter_codes(words)
        at = lambda place: codes[np.clip(place, 0, len(codes) - 1)].astype(np.int32) if len(codes) else np.zeros(len(place), np.int32)
        heads, tails = (sum(at(edge + i) << 8 * i for i in range(3)) for edge in (starts[:-1], starts[1:] - 3))
        return cls(codes, starts, letter_counts(codes, starts).astype(np.float32), heads, tails)


def near_pairs(words: Words, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near words, one from ``left`` and one from ``right``; within one tile every pair once."""
    codes, starts = words.codes, words.starts
    a, b = words.counts[left], words.counts[right]
    square = a @ (b.T * np.float32(-2))
    square += (a * a).sum(axis=1)[:, None]
    square += (b * b).sum(axis=1)
    i, j = np.divmod(np.flatnonzero(square < 2.5), len(right))
    if left is right:
        i, j = i[i < j], j[i < j]
    i, j = left[i], right[j]
    sizes = np.diff(starts)
    swap = sizes[i] > sizes[j]
    i, j = np.where(swap, j, i), np.where(swap, i, j)
    # in words of seven letters or more, one edit leaves the first or the last three as they are
    fit = (sizes[j] - sizes[i] <= 1) & ((words.heads[i] == words.heads[j]) | (words.tails[i] == words.tails[j]) | (sizes[j] < 7))
    i, j = i[fit], j[fit]
    ok = np.zeros(len(i), bool)
    usual = sizes[j] <= 64
    if usual.any():  # all pairs at once: where they first differ, and where they last differ if the longer skips a letter
        width = int(sizes[j[usual]].max()) + 1
        at = np.arange(width)
        pick = lambda w, skip: np.where(at + skip < sizes[w][:, None], codes[np.minimum(starts[w][:, None] + at + skip, len(codes) - 1)], 255)
        x, y = i[usual], j[usual]
        plain, shifted = pick(x, 0) != pick(y, 0), pick(x, 0) != pick(y, 1)
        last = np.where(shifted.any(axis=1), width - 1 - shifted[:, ::-1].argmax(axis=1), -1)
        ok[usual] = np.where(sizes[x] == sizes[y], plain.sum(axis=1) == 1, last < plain.argmax(axis=1))
    for p in np.flatnonzero(~usual):
        ok[p] = one_edit_apart(codes[starts[i[p]]:starts[i[p] + 1]], codes[starts[j[p]]:starts[j[p] + 1]])
    return i[ok], j[ok]


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for all pairs of near words of ``words`` (distinct, with their ``n``), in both directions."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().orderBy(F.desc("count"), "letter").collect()
    part_of = np.zeros(LETTERS, np.int64)  # the commonest letters go to different parts
    for place, row in enumerate(r for r in letters if r["letter"]):
        code = ord(row["letter"])
        part_of[code - 97 if code < 128 else code - 0xC0 + 26] = place % PARTS if place // PARTS % 2 == 0 else PARTS - 1 - place % PARTS
    marks = np.random.default_rng(19).integers(1, 1 << 62, LETTERS)

    def part_marks(counts: np.ndarray) -> np.ndarray:
        """A number for the counts in each part of the alphabet: equal counts, equal numbers."""
        return np.stack([(counts * np.where(part_of == part, marks, 0)).sum(axis=1) for part in range(PARTS)], axis=1)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, starts = letter_codes(batch.column("word"))
            for first in range(0, batch.num_rows, 4096):
                piece = batch.slice(first, 4096)
                at = starts[first:first + 4097]
                own = part_marks(letter_counts(codes[at[0]:at[-1]], at - at[0]))
                for kept, (a, b) in enumerate(KEPT):
                    yield pa.record_batch({"block": own[:, a] * 3 + own[:, b] * 5 + kept, "kept": pa.array(np.full(len(own), kept), pa.int32()),
                                           "letters": pa.array(np.diff(at), pa.int32()), "word": piece.column("word"), "n": piece.column("n")})

    placed = stored(words.select("word", "n").mapInArrow(spread, "block long, kept int, letters int, word string, n long"), "letter-blocks")
    # a large block is cut into sections, and every two of them meet in one place
    large = placed.groupBy("block").count().where(F.col("count") > OPEN_ROWS).select("block", F.ceil(F.col("count") * 2 / OPEN_ROWS).cast("int").alias("sections"))
    sectioned = placed.join(large, "block", "left").withColumn("own", F.pmod(F.xxhash64("word"), F.coalesce("sections", F.lit(1))).cast("int"))
    opened = (sectioned.withColumn("with", F.explode(F.sequence(F.lit(0), F.coalesce("sections", F.lit(1)) - 1)))
              .select("block", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"), "own", "kept", "letters", "word", "n"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            text = table.column("word").combine_chunks()
            words = Words.read(text)
            read = lambda name: table.column(name).to_numpy()
            block, kept, letters, own, low, high = (read(c) for c in ("block", "kept", "letters", "own", "low", "high"))
            parts = None
            for left, right in _tiles(block, low, high, letters):
                i, j = near_pairs(words, left, right)
                fit = (block[i] == block[j]) & (low[i] == low[j]) & (high[i] == high[j]) & ((low[i] == high[i]) | (own[i] != own[j]))
                i, j = i[fit], j[fit]
                if not len(i):
                    continue
                # a pair can share several blocks: the first two parts that agree say which one counts
                parts = part_marks(words.counts.astype(np.int64)) if parts is None else parts
                same = parts[i] == parts[j]
                first = np.select([same[:, a] & same[:, b] for a, b in KEPT], list(range(len(KEPT))), -1)
                i, j = i[first == kept[i]], j[first == kept[i]]
                both, other = pa.array(np.concatenate([i, j])), pa.array(np.concatenate([j, i]))
                n = table.column("n").combine_chunks()
                yield pa.record_batch({"word": text.take(both), "n": n.take(both), "other": text.take(other), "other_n": n.take(other)})

    return (opened.repartition("block", "low", "high").sortWithinPartitions("block", "low", "high", "letters", "word")
            .mapInArrow(compare, "word string, n long, other string, other_n long"))


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that do not cut a block's place in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        place = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("block", "low", "high")], axis=1)
        cut = np.flatnonzero((place != place[-1]).any(axis=1))
        if held and (len(cut) or (last != place[-1]).any()):  # the last place of the rows held may go on in this batch
            end = int(cut[-1]) + 1 if len(cut) else 0
            yield pa.Table.from_batches([*held, batch.slice(0, end)])
            held = [batch.slice(end)]
        else:
            held.append(batch)
        last = place[-1]
    if held:
        yield pa.Table.from_batches(held)


def _tiles(block: np.ndarray, low: np.ndarray, high: np.ndarray, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row sets to compare: small blocks many at a time, large ones by tiles of equal or adjacent length."""
    edges = np.flatnonzero((block[1:] != block[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
    starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(block)]])
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + TILE, side="right")))
        rows = np.arange(starts[first], ends[last - 1])
        first = last
        if len(rows) <= TILE:
            yield rows, rows
            continue
        tiles = [rows[i:i + TILE] for i in range(0, len(rows), TILE)]
        for at, tile in enumerate(tiles):
            yield tile, tile
            for other in tiles[at + 1:]:
                if letters[other[0]] > letters[tile[-1]] + 1:
                    break
                yield tile, other


def group_spellings(words: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct ``word`` of ``words``, one row an occurrence.

    Words have at least ``min_letters`` letters and ``min_count`` occurrences, ``n`` of them. ``n_near`` counts the words
    that differ by one inserted, deleted or replaced letter. The commonest of these is the word's ``form`` if it occurs
    ``times`` as often or more; ties go to the first in code-point order. ``root`` is the last word that forms
    lead to, or the word itself. Words are lower-case runs of letters; null words are left out.
    """
    counted = stored(words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "word-counts")
    near = (near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("word"))).alias("top")))
    rows = stored(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("top.rank") >= times * F.col("n"), F.col("top")).alias("top"))
        .select("word", "n", "n_near", F.col("top.word").alias("form"), (-F.col("top.rank")).alias("form_n")), "word-forms")
    # every round doubles the steps from a word to its root; each step leads to a far commoner word, so few rounds do
    steps = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        steps = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            break
    return rows.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
