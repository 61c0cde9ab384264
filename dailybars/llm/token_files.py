"""Token files: documents as token ids in key order, one wavelet matrix per shard."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailybars.llm.common import LOWER_BYTES, gather_ragged, hash_spans, read_shared, row_runs, store_settings, stored, text_slices, write_shared
from dailybars.llm.wavelet import WaveletMatrix

#: Bytes of text after which a task closes a shard and starts the next; one text may be longer.
SHARD_BYTES = 1 << 24

#: Kinds of bytes for cutting text: 0 white space, 1 letters, 2 ASCII signs, 3 all else.
#: Apostrophes count as "all else": the tokenizer keeps endings such as 's together.
BYTE_KINDS = np.full(256, 3, np.uint8)
BYTE_KINDS[[9, 10, 11, 12, 13, 32]] = 0
BYTE_KINDS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = 2
BYTE_KINDS[[b for b in range(128) if chr(b).isalpha()]] = 1


#: Byte-level tokenizers write bytes outside these ranges as the characters from U+0100 on.
SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in SHOWN)}


def lower_and_kinds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``data`` with ASCII and Latin-1 letters in lower case, and the kind of each byte."""
    data = LOWER_BYTES[data]
    kind = BYTE_KINDS[data]
    second = np.flatnonzero(data[:-1] == 0xC3) + 1  # U+00C0 to U+00FF: letters but for the signs U+00D7 and U+00F7
    second = second[(data[second] != 0x97) & (data[second] != 0xB7)]
    kind[second] = kind[second - 1] = 1
    data[second[data[second] < 0x9F]] += 32
    return data, kind


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases and never joins letters, signs and white space.

    Texts are cut where such a tokenizer always cuts them, and each distinct part is encoded once.
    Parts are told apart by a 64-bit hash and their length.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts in ``data`` end to end, without special tokens, and how many each text has.

        White space must follow each text, as :func:`text_slices` provides.
        """
        data, kind = lower_and_kinds(data)
        change = kind[1:] != kind[:-1]
        change &= (kind[1:] != 3) & (kind[:-1] != 3) | (kind[1:] == 0) | (kind[:-1] == 0)
        cuts = np.concatenate([[0], np.flatnonzero(change) + 1, [len(data)]])
        begins, ends = cuts[:-1], cuts[1:]
        begins, ends = begins[keep := kind[begins] > 0], ends[keep]
        if not len(begins):
            return np.zeros(0, np.uint32), np.zeros(len(starts) - 1, np.int64)
        place, hashes = pd.factorize(hash_spans(data, begins, ends) + (ends - begins).astype(np.uint64))
        first = np.empty(len(hashes), np.int64)
        first[place[::-1]] = np.arange(len(place))[::-1]
        plain = np.maximum.reduceat(kind, begins)[first] < 3  # one word of the model, already in its alphabet
        content, model = data.tobytes(), self.tokenizer.model
        parts = [content[b:e] for b, e in zip(begins[first].tolist(), ends[first].tolist(), strict=True)]
        words = [p.decode() if p.isascii() else p.decode("latin-1").translate(BYTE_LETTERS) for p in parts]
        found: list[list[int]] = [[t.id for t in model.tokenize(w)] if simple else [] for w, simple in zip(words, plain.tolist(), strict=True)]
        others = np.flatnonzero(~plain).tolist()
        for i, encoding in zip(others, self.tokenizer.encode_batch_fast([parts[i].decode() for i in others], add_special_tokens=False), strict=True):
            found[i] = encoding.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids, lengths = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes[place]
        per_text = np.bincount(np.searchsorted(starts, begins, side="right") - 1, lengths, len(starts) - 1)
        return gather_ragged(ids, (np.cumsum(sizes) - sizes)[place], lengths), per_text.astype(np.int64)


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Write every text's ids and ``end_id`` to shards under ``path``; returns one row per shard, in order.

    Documents are spread by ranges of their key, so shards in name order hold them in key order: null
    keys first, and rows that repeat a key in the order of their texts. Null texts are empty. Columns
    of the result: ``shard, path, docs, tokens, start`` (tokens in the shards before).
    """
    shared, settings = docs.sparkSession.sparkContext.broadcast(tokenizer_json), store_settings(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        bits = max(encoder.tokenizer.get_vocab_size(), end_id + 1) - 1
        bits, part, number = max(1, bits.bit_length()), TaskContext.get().partitionId(), 0
        held: list[pa.RecordBatch] = []

        def close() -> pa.RecordBatch:
            nonlocal number
            table = pa.Table.from_batches(held).combine_chunks().to_batches()
            (batch, data, starts), = text_slices(table, max_bytes=1 << 62)
            found, counts = encoder.encode(data, starts)
            tokens = np.insert(found.astype(np.uint16 if bits <= 16 else np.uint32), np.cumsum(counts), end_id)
            known = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            extra = {"lengths": counts + 1, "keys": batch.column("doc_id").fill_null(0).to_numpy(), "known": known}
            name = f"{part:08d}-{number:06d}"
            write_shared(f"{path}/{name}.tokens", WaveletMatrix.build(tokens, bits).to_bytes(extra), settings)
            number += 1
            held.clear()
            return pa.record_batch({"shard": [name], "path": [f"{path}/{name}.tokens"], "docs": [len(counts)], "tokens": [len(tokens)]})

        size = 0
        for batch in batches:
            for first, last in row_runs(batch, SHARD_BYTES):
                run = batch.slice(first, last - first)
                bytes_ = pc.sum(pc.binary_length(run.column("text"))).as_py() or 0
                if held and size + bytes_ > SHARD_BYTES:
                    yield close()
                    size = 0
                held.append(run)
                size += bytes_
        if held:
            yield close()

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    shards = stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                    .mapInArrow(write, "shard string, path string, docs long, tokens long"), "token-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one small row per shard
    return shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _spread(shards: DataFrame) -> DataFrame:
    """One task per shard, up to 10,000 tasks."""
    return shards.repartitionByRange(max(1, min(shards.count(), 10_000)), "shard")


def read_token_files(shards: DataFrame) -> DataFrame:
    """Every document of the shards: ``doc_id, start`` (ids of all documents before it) and its ``ids`` (little-endian, 32 bits)."""
    settings = store_settings(shards.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix, extra = WaveletMatrix.from_bytes(read_shared(row["path"], settings))
                tokens, ends = matrix.tokens(), np.cumsum(extra["lengths"])
                keys = pa.array(extra["keys"], mask=extra["known"] == 0)
                for first in range(0, len(ends), 2000):
                    last = min(first + 2000, len(ends))
                    begin = ends[first - 1] if first else 0
                    content = tokens[begin:ends[last - 1]].astype("<u4").tobytes()
                    own = np.concatenate([[begin], ends[first:last]])
                    ids = pa.Array.from_buffers(pa.large_binary(), last - first, [
                        None, pa.py_buffer(((own - begin) * 4).astype(np.int64).tobytes()), pa.py_buffer(content)])
                    yield pa.record_batch({"doc_id": keys[first:last], "start": pa.array(own[:-1] + row["start"]),
                                           "ids": ids.cast(pa.binary())})

    return _spread(shards).mapInArrow(read, "doc_id long, start long, ids binary")


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """Every occurrence of ``token``: ``doc_id, position`` (in the document), found by select without decoding the files."""
    settings = store_settings(shards.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                matrix, extra = WaveletMatrix.from_bytes(read_shared(path, settings))
                at, ends = matrix.occurrences(token), np.cumsum(extra["lengths"])
                doc = np.searchsorted(ends, at, side="right")
                yield pa.record_batch({"doc_id": pa.array(extra["keys"][doc], mask=extra["known"][doc] == 0),
                                       "position": pa.array(at - (ends - extra["lengths"])[doc])})

    return _spread(shards).mapInArrow(find, "doc_id long, position long")
