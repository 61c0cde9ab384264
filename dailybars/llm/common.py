"""Helpers the text operators share: scratch tables, labelled samples and byte-level access to Arrow text."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.workspace import new_run_dir

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Most slots of a :class:`KeyFilter`, one bit each: what it broadcasts never exceeds 64 MB.
MAX_SLOTS = 1 << 29

#: Slots for each expected key, so that about 3% of the other keys pass until ``MAX_SLOTS`` is reached.
SLOTS_PER_KEY = 32

#: Bits that one row of a filter holds: those of a bitmap of ``bitmap_construct_agg``.
ROW_BITS = 1 << 15


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    This cuts the lineage: a lost executor costs later stages a reread, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


@dataclass(frozen=True)
class KeyFilter:
    """A bitmap of hashed keys: ``bits`` has the columns ``__row`` and ``__bits``, one row for each ``ROW_BITS`` slots."""

    slots: int
    bits: DataFrame

    def split(self, df: DataFrame, key: list[Column]) -> tuple[DataFrame, DataFrame]:
        """``df`` parted into rows whose key may be in the filter and rows whose key surely is not, without a shuffle.

        The first part may hold rows whose key only shares a slot with a wanted key; a join or a
        grouping by the key itself settles those.
        """
        slot = _slot_of(key, self.slots)
        at = slot % ROW_BITS
        byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        marked = (df.withColumn("__row", F.floor(slot / ROW_BITS).cast("int")).join(F.broadcast(self.bits), "__row", "left")
                  .withColumn("__held", F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))))
        return marked.where("__held").select(_names(df)), marked.where("not __held").select(_names(df))


def _names(df: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name in df.columns]


def _slot_of(key: list[Column], slots: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def key_filter(df: DataFrame, key: list[Column], expected: int, repeated: bool = False) -> KeyFilter:
    """A filter of the keys of ``df``, sized for ``expected`` rows; with ``repeated``, of keys that several rows may share.

    Equal slots collapse before each shuffle, and slots rather than bitmaps are moved.
    """
    slots = min(max(1 << 20, 1 << (SLOTS_PER_KEY * expected).bit_length()), MAX_SLOTS)
    taken = df.select(_slot_of(key, slots).alias("slot")).groupBy("slot").count()
    if repeated:
        taken = taken.where("count > 1")
    rows = taken.select(F.floor(F.col("slot") / ROW_BITS).cast("int").alias("__row"), (F.col("slot") % ROW_BITS).cast("long").alias("bit"))
    return KeyFilter(slots, stored(rows.repartition("__row").groupBy("__row").agg(F.bitmap_construct_agg("bit").alias("__bits")), "key-filter"))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``: the same ones on every run."""
    total = df.select(key).count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) < int(rows / total * (1 << 30)))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each row starts (one more entry than rows). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    starts = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or starts[0] == starts[-1]:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, dtype=np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def row_runs(batch: pa.RecordBatch, max_bytes: int, column: str = "text") -> Iterator[tuple[int, int]]:
    """Cuts a batch into runs of whole rows of up to ``max_bytes`` of text (one row may be longer): first and end row."""
    starts, first = text_buffer(batch.column(column))[1], 0
    while first < batch.num_rows:
        last = int(np.searchsorted(starts, starts[first] + max_bytes, side="right")) - 1
        yield first, (last := min(max(last, first + 1), batch.num_rows))
        first = last


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of whole rows of up to ``max_bytes`` of text (one row may be longer), with their bytes and row starts.

    A space follows each row's text in ``data``, so no word spans two rows; ``starts`` has one more
    entry than rows. Working arrays are several times the size of the text, so this bounds a task's
    memory by ``max_bytes`` or the longest text, whichever is larger.
    """
    for batch in batches:
        for first, last in row_runs(batch, max_bytes, column):
            part = batch.slice(first, last - first)
            texts = pc.fill_null(part.column(column).cast(pa.large_string()), "")
            yield part, *text_buffer(pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())))
    free_memory()


def free_memory() -> None:
    """Give memory that finished work no longer uses back to the system.

    Python workers serve one stage after another; without this, each keeps the most it ever needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``: runs of bytes other than space and 0x09-0x0D."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def gather_ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[s:s + n]`` for each start and length, end to end."""
    lengths = lengths.astype(np.int64)
    if not lengths.sum():
        return values[:0]
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]


#: Maps A-Z to a-z and leaves other bytes alone.
LOWER_BYTES = np.arange(256, dtype=np.uint8)
LOWER_BYTES[65:91] += 32

#: Bytes of an n-gram.
GRAM = 5


def byte_grams(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The code of the n-gram that starts at each byte; spaces follow each text. White space counts as a space."""
    low = LOWER_BYTES[data]
    low = np.where((low >= 9) & (low <= 13), np.uint8(32), low)
    padded = np.concatenate([low, np.full(GRAM - 1, 32, np.uint8)]).astype(np.uint64)
    code = padded[:len(data)].copy()
    for i in range(1, GRAM):
        byte = padded[i:len(data) + i].copy()
        for back in range(1, i + 1):
            ends = starts[1:] - back
            byte[ends[ends >= 0]] = 32
        code = code << np.uint64(8) | byte
    return code


def store_settings(spark: SparkSession) -> dict[str, str]:
    """The session's S3A settings, per-bucket ones included, which tasks need to open shared files in such a store."""
    return dict(spark._jsparkSession.sessionState().newHadoopConf().getPropsWithPrefix("fs.s3a."))


def shared_file_system(path: str, settings: dict[str, str]):
    """The Arrow file system of a shared folder and the path within it, for files that tasks write and read.

    ``settings`` come from :func:`store_settings`. Without keys, the machine's own credentials count.
    """
    from pyarrow import fs

    scheme, _, rest = path.partition("://")
    if scheme in ("s3a", "s3"):
        of = lambda name: settings.get(f"bucket.{rest.partition('/')[0]}.{name}") or settings.get(name) or None
        protocol, _, host = (of("endpoint") or "").rpartition("://")
        options = {"access_key": of("access.key"), "secret_key": of("secret.key"), "session_token": of("session.token"),
                   "region": of("endpoint.region"), "endpoint_override": host or None,
                   "scheme": protocol or ("http" if of("connection.ssl.enabled") == "false" else "https"),
                   "force_virtual_addressing": bool(host) and of("path.style.access") != "true"}
        return fs.S3FileSystem(**{name: value for name, value in options.items() if value is not None}), rest
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_shared(path: str, content: bytes, settings: dict[str, str]) -> None:
    """Write a file whole or not at all: a task that is run twice leaves one complete copy."""
    import uuid

    system, path = shared_file_system(path, settings)
    whole = system.type_name == "s3"  # such a store shows a file only once it is complete
    if not whole:
        system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(part := path if whole else f"{path}.{uuid.uuid4().hex}") as out:
        out.write(content)
    if not whole:
        system.move(part, path)


def read_shared(path: str, settings: dict[str, str]) -> bytes:
    """The bytes of a file in a shared folder."""
    system, path = shared_file_system(path, settings)
    with system.open_input_stream(path) as source:
        return source.read()


_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_MARKS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, chunk: int = 1 << 17) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same on every machine. Spans ascend and do not overlap.

    A span's hash is the sum of its bytes' marks times powers of an odd number, taken from running
    sums over whole chunks, so no span needs a call of its own.
    """
    out, first = np.empty(len(starts), np.uint64), 0
    longest = max(chunk, int((ends - starts).max(initial=0))) + 1
    up, down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(longest, step)]), dtype=np.uint64) for step in (_STEP, _STEP_INVERSE))
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + chunk, side="right")))
        part = data[starts[first]:ends[last - 1]]
        total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_MARKS[part] * up[:len(part)], dtype=np.uint64)])
        at = starts[first:last] - starts[first]
        out[first:last] = (total[ends[first:last] - starts[first]] - total[at]) * down[at]
        first = last
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))
