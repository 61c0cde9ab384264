"""Byte-level BPE over a whole corpus: each distinct piece of text is encoded once, wherever it occurs.

Texts are cut into pieces by the tokenizer's split pattern. A block of documents keeps, per document,
the positions of its distinct pieces, and sends each distinct piece into one shuffle over all blocks.
There every piece is encoded once; its ids return to the blocks, which put their documents together
by position. Decoding looks every id up in the token-byte table, whose size the vocabulary bounds.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from dailybars.llm.common import gather_ragged, read_shared, store_settings, write_shared
from dailybars.workspace import new_run_dir

#: The split pattern that goes with the byte-level rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters of text after which a block closes; one text may be longer.
BLOCK_CHARS = 1 << 24

#: Bytes of ids after which a block's documents go out, and rows that are decoded together: they bound a task's memory.
SENT_BYTES, DECODED_ROWS = 1 << 20, 256


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: base64 and a number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _planes(codes: np.ndarray) -> bytes:
    """Whole numbers below 2**32 as four planes of bytes, compressed: high bytes are nearly all alike."""
    return pa.compress(codes.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _numbers(content: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(content, 4 * count, codec="zstd", asbytes=True), np.uint8).reshape(4, count)
    return np.ascontiguousarray(planes.T).view("<u4")[:, 0]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row; ``ids`` are little-endian 32-bit numbers, without special tokens.

    Null texts are empty and have no ids. Rows may repeat. Positions lie in the shared work folder, one
    file per block, named by its content and its place in the data: a task that runs again writes the same
    file or a new one, and blocks of equal content stay apart.
    """
    path, settings = new_run_dir(docs.sparkSession, "pieces"), store_settings(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pattern))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(shared.value[1]).findall
        task, closed = TaskContext.get().partitionId(), itertools.count()

        def close(keys: list, codes: list[np.ndarray], places: dict[str, int]) -> Iterator[pa.RecordBatch]:
            counts, flat = np.array([len(c) for c in codes], np.int64), np.concatenate(codes)
            known = np.array([k is not None for k in keys], np.int64)
            numbers = np.concatenate([known, np.array([k or 0 for k in keys], np.int64), counts])
            order = np.argsort(-np.bincount(flat, minlength=len(places)), kind="stable")  # frequent pieces get small numbers
            rank = np.empty(len(places), "<u4")
            rank[order] = np.arange(len(places))
            content = b"".join([len(keys).to_bytes(8, "little"), numbers.tobytes(), _planes(rank[flat])])
            own = f"{task} {next(closed)} ".encode()
            block = int.from_bytes(hashlib.sha256(own + content + "\0".join(places).encode()).digest()[:8], "little", signed=True)
            write_shared(f"{path}/{block}.positions", content, settings)
            pieces, step = np.array(list(places) or [""], dtype=object)[order if len(places) else [0]], 50_000
            for first in range(0, len(pieces), step):
                part = pieces[first:first + step]
                yield pa.record_batch({"block": pa.array(np.full(len(part), block)), "place": pa.array(np.arange(first, first + len(part)), pa.int32()),
                                       "piece": pa.array([p.encode() for p in part], pa.binary())})

        keys, codes, places, size = [], [], {}, 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                pieces = split(text.as_py() or "")
                for piece in pieces:
                    if piece not in places:
                        places[piece] = len(places)
                keys.append(doc)
                codes.append(np.fromiter(map(places.__getitem__, pieces), np.int32, len(pieces)))
                size += sum(map(len, pieces))
                if size >= BLOCK_CHARS:
                    yield from close(keys, codes, places)
                    keys, codes, places, size = [], [], {}, 0
        if keys:
            yield from close(keys, codes, places)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks, pattern = shared.value
        encoding = tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        last, ids = None, np.zeros(0, np.uint32)
        blocks, places, found = [], [], []

        def close() -> pa.RecordBatch:
            """One row per block: how many pieces, their places, their numbers of ids, and the ids."""
            block, place, sizes = np.concatenate(blocks), np.concatenate(places), np.fromiter(map(len, found), np.int64, len(found))
            order = np.argsort(block, kind="stable")
            flat = gather_ragged(np.concatenate(found), (np.cumsum(sizes) - sizes)[order], sizes[order])
            block, place, sizes = block[order], place[order], sizes[order]
            cuts, ends = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1], [True]])), np.concatenate([[0], np.cumsum(sizes)])
            packs = [np.concatenate([[b - a], place[a:b], sizes[a:b], flat[ends[a]:ends[b]]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            blocks.clear(), places.clear(), found.clear()
            return pa.record_batch({"block": pa.array(block[cuts[:-1]]), "numbers": pa.array(list(map(len, packs)), pa.int32()),
                                    "content": pa.array(list(map(_planes, packs)), pa.binary())})

        for batch in batches:  # equal pieces follow each other
            for piece in batch.column("piece").to_pylist():
                if piece != last:
                    last, ids = piece, np.array(encoding.encode_ordinary(piece.decode()), np.uint32)
                found.append(ids)
            blocks.append(batch.column("block").to_numpy())
            places.append(batch.column("place").to_numpy())
            if len(found) >= 100_000:
                yield close()
        if found:
            yield close()

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packs, block = [], None
        for batch in batches:
            block = batch.column("block")[0].as_py()
            packs += [_numbers(c, n) for c, n in zip(batch.column("content").to_pylist(), batch.column("numbers").to_pylist(), strict=True)]
        pieces = [int(p[0]) for p in packs]
        place = np.concatenate([p[1:n + 1] for p, n in zip(packs, pieces, strict=True)])
        sizes = np.concatenate([p[n + 1:2 * n + 1] for p, n in zip(packs, pieces, strict=True)]).astype(np.int64)
        tokens = np.concatenate([p[2 * n + 1:] for p, n in zip(packs, pieces, strict=True)])
        begins, lengths = np.empty(len(place), np.int64), np.empty(len(place), np.int64)
        begins[place], lengths[place] = np.cumsum(sizes) - sizes, sizes

        content = read_shared(f"{path}/{block}.positions", settings)
        rows = int.from_bytes(content[:8], "little")
        known, keys, counts = np.frombuffer(content, "<i8", 3 * rows, 8).reshape(3, rows)
        flat = _numbers(content[8 + 24 * rows:], int(counts.sum()))
        first, found, size = 0, [], 0
        for last, (end, count) in enumerate(zip(np.cumsum(counts).tolist(), counts.tolist(), strict=True), 1):
            own = flat[end - count:end]
            found.append(gather_ragged(tokens, begins[own], lengths[own]).tobytes())
            size += len(found[-1])
            if size >= SENT_BYTES or last == rows:
                yield pa.record_batch({"doc_id": pa.array(keys[first:last], mask=known[first:last] == 0),
                                       "n_tokens": pa.array([len(f) // 4 for f in found], pa.int64()), "ids": pa.array(found, pa.binary())})
                first, found, size = last, [], 0

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    pieces = rows.mapInArrow(explode, "block long, place int, piece binary")
    encoded = (pieces.repartition("piece").sortWithinPartitions("piece")
               .mapInArrow(encode, "block long, numbers int, content binary"))
    return encoded.groupBy("block").applyInArrow(assemble, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes its ``ids`` stand for. An id outside the table fails."""
    table: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = shared.value.__getitem__
        for batch in batches:
            for first in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(first, DECODED_ROWS)
                texts = [b"".join(map(look_up, np.frombuffer(ids or b"", "<u4").tolist())) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))
