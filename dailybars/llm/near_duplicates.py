"""Near-duplicate texts: an exact Jaccard join of word n-gram sets by a token-group matrix.

Similar documents are put in groups of bounded size. Each group stores the union of its members'
tokens. A document can only match inside a group whose union holds enough of its tokens, so only those
groups are opened and compared set by set. No matching pair is lost.

The matrix's tokens are signatures of segments. Two sets with Jaccard similarity t or more differ in at
most ``(1 - t) / (1 + t) * (|A| + |B|)`` n-grams. Cutting the range of n-gram hashes into a few more
segments than that leaves some segments equal, and their signatures are equal tokens. A segment holds
several n-grams, so a passage that thousands of texts share makes no common tokens. Segments without n-grams
are alike in unrelated texts, so they make no tokens either, and a set needs as many fewer. Below a similarity of
``LEAST_FOR_SEGMENTS`` too few segments would be equal. There, and at 1, the tokens are a set's first n-grams in
the order of their hashes: so many that two matching sets share at least one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dailybars.llm.common import LOWER_BYTES, free_memory, hash_spans, key_filter, stored, text_slices, word_spans
from dailybars.llm.components import connected_components

#: Equal signatures that every match has beyond those of segments that are alike in unrelated texts.
SPARE = 4

#: Groups beyond which a token says little about a set.
WIDE = 8

#: Stands for a null key where keys are joined.
NO_KEY = -(1 << 63)

#: N-grams after which a group closes; one set may be larger.
GROUP_NGRAMS = 250_000

#: Similarity from which tokens stand for segments.
LEAST_FOR_SEGMENTS = 0.75


def size_class(size: np.ndarray, similarity: float) -> np.ndarray:
    """Sizes in classes whose bounds grow by 1 / ``similarity``: matching sets are in the same or neighbouring classes."""
    return np.floor(np.log(size) / -math.log(similarity) + 1e-9).astype(np.int64)


def uses_segments(similarity: float) -> bool:
    return LEAST_FOR_SEGMENTS <= similarity < 1


def segments_of(level: int, similarity: float) -> tuple[int, int]:
    """Segments for comparing sets of class ``level`` or one less, and how many are equal in every match."""
    largest = similarity ** -(level + 1)
    differ = int((1 - similarity) / (1 + similarity) * 2 * largest + 1e-6)
    # segments that hold no n-gram are alike in all texts; this share is twice the most expected
    empty = 2 * math.exp(-similarity ** 2 * (1 + similarity) / (2 * (1 - similarity))) + 0.04
    count = math.ceil((differ + SPARE) / (1 - empty))
    return count, count - differ


def ngram_sets(data: np.ndarray, starts: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """For each text, its distinct n-grams of words as sorted hashes; shorter texts are one n-gram, empty ones none."""
    data = LOWER_BYTES[data]
    begins, ends = word_spans(data)
    hashes, first = hash_spans(data, begins, ends), np.searchsorted(begins, starts)
    for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        count = min(words, high - low)
        if not count:
            yield hashes[:0]
            continue
        mixed = np.full(high - low - count + 1, count, np.uint64)
        for i in range(count):
            mixed = (mixed ^ hashes[low + i:high - count + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        mixed.sort()
        yield mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


def signatures(ngrams: np.ndarray, similarity: float) -> np.ndarray:
    """One signature per segment of a set, for its own size class and the next. The low byte names the class.

    Without segments the signatures are n-grams, and the low byte is 0.
    """
    return np.concatenate([found for found, _, _ in _signatures_by_class(ngrams, similarity)])


def set_tokens(ngrams: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of a set, and beside each how many of its class the set shares with every match, at least.

    These are its signatures without those of segments that hold no n-gram. A match can share no more of these
    than the set has, which lowers the number. Where nothing would be left, the set keeps them all: two such
    sets share them, and any other match shares a token with n-grams.
    """
    tokens, needs = [], []
    for found, filled, equal in _signatures_by_class(ngrams, similarity):
        need = equal - int(np.count_nonzero(~filled))
        tokens.append(found[filled] if need > 0 else found)
        needs.append(np.full(len(tokens[-1]), max(need, 1), np.int32))
    return np.concatenate(tokens), np.concatenate(needs)


def _signatures_by_class(ngrams: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each size class a set is compared in: signatures, which of them hold n-grams, and how many are equal in every match."""
    if not uses_segments(similarity):
        first = ngrams[:len(ngrams) - math.ceil(similarity * len(ngrams) - 1e-9) + 1]
        found = np.unique((first * np.uint64(0xC2B2AE3D27D4EB4F)) & ~np.uint64(255)).view(np.int64)
        yield found, np.ones(len(found), bool), 1
        return
    level = int(size_class(np.array([len(ngrams)]), similarity)[0])
    mixed = ngrams * np.uint64(0xC2B2AE3D27D4EB4F)
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed ^ (mixed >> np.uint64(31)), dtype=np.uint64)])
    for scheme in (level, level + 1):
        count, equal = segments_of(scheme, similarity)
        bounds = (np.arange(1, count) * (2.0 ** 64 / count)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(ngrams, bounds), [len(ngrams)]])
        label = (np.arange(count, dtype=np.uint64) + np.uint64(scheme << 32)) * np.uint64(0xD6E8FEB86659FD93)
        token = (total[cuts[1:]] - total[cuts[:-1]]) ^ label
        token = (token ^ (token >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        yield ((token ^ (token >> np.uint64(29))) & ~np.uint64(255) | np.uint64(scheme)).view(np.int64), np.diff(cuts) > 0, equal


def _set_id(ngrams: np.ndarray) -> int:
    """An id of the whole set: equal sets have equal ids."""
    mixed = (ngrams ^ (ngrams >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    total = 31 * int(np.bitwise_xor.reduce(mixed)) + int(mixed.sum(dtype=np.uint64)) + len(ngrams)
    return (total + (1 << 63)) % (1 << 64) - (1 << 63)


def link_sets(members: list[np.ndarray], visitors: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect every set to all it matches, directly or through others; members come before visitors.

    Visitors are compared with members only. Sets are reached one after another along matches; each is
    compared just with those not reached yet, so a tight cluster costs little more than one comparison each.
    """
    sets, own = members + visitors, len(members)
    sizes = np.array([len(s) for s in sets])
    tokens, place = np.unique(np.concatenate(sets), return_inverse=True)
    place, owner = place.astype(np.int32), np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    order = np.argsort(place, kind="stable").astype(np.int32)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=len(tokens)))])
    holders, ends = owner[order], np.cumsum(sizes)
    open_, links = np.ones(len(sets), bool), []
    for start in range(len(sets)):
        if not open_[start]:
            continue
        open_[start], queue = False, [start]
        while queue:
            at = queue.pop()
            own_tokens = place[ends[at] - sizes[at]:ends[at]]
            low, count = bounds[own_tokens], bounds[own_tokens + 1] - bounds[own_tokens]
            low, count = low[count > 1], count[count > 1]
            if not len(low):
                continue
            run = np.cumsum(count)
            shared = np.bincount(holders[np.arange(run[-1]) + np.repeat(low - (run - count), count)], minlength=len(sets))
            match = open_ & (shared > 0) & (shared >= similarity * (sizes + sizes[at] - shared) - 1e-9)
            if at >= own:
                match[own:] = False
            found = np.flatnonzero(match)
            open_[found] = False
            links += [(at, int(i)) for i in found]
            queue += found.tolist()
    return links


def find_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """Clusters of documents linked by near-equal texts: ``doc_id, n_shingles, component_id`` for every row.

    Texts are compared by their sets of ``words``-word n-grams, A-Z in lower case; two link when their
    Jaccard similarity is at least ``similarity``. ``component_id`` is the smallest key reachable by
    links. Texts without words, and null texts, link with nothing. Rows may repeat; a row with a null key
    links like any other but names no component unless all its keys are null. ``similarity`` is above 0 and
    at most 1; all links are found at any, but common n-grams cost more below ``LEAST_FOR_SEGMENTS``.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    return _cluster(docs, words, similarity, key, text).select("doc_id", "n_shingles", "component_id")


def _cluster(docs: DataFrame, words: int, similarity: float, key: str, text: str) -> DataFrame:
    """The rows of :func:`find_near_duplicates` with their ``set_id`` and ``stays``.

    ``stays`` is null where a row is alone; else it is true for the key and set that stand for the cluster.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in text_slices(batches):
            full = list(ngram_sets(data, starts, words))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in full], pa.int64()),
                                   "set_id": pa.array([_set_id(s) if len(s) else None for s in full], pa.int64())})

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies of a text within a task send their tokens once
        for _, data, starts in text_slices(batches):
            full = {_set_id(s): s for s in ngram_sets(data, starts, words) if len(s)}
            tokens = {i: set_tokens(s, similarity) for i, s in full.items() if i not in seen}
            seen.update(tokens)
            if tokens:
                sizes = [len(t) for t, _ in tokens.values()]
                yield pa.record_batch({"set_id": np.repeat(np.fromiter(tokens, np.int64, len(tokens)), sizes),
                                       "token": np.concatenate([t for t, _ in tokens.values()]),
                                       "needed": np.concatenate([n for _, n in tokens.values()])})

    sizes = stored(rows.mapInArrow(measure, "doc_id long, n_shingles long, set_id long"), "set-sizes")

    # tokens that more than one set has
    holders = Window.partitionBy("token")
    shared = stored(rows.select("text").mapInArrow(tokenise, "set_id long, token long, needed int")
                    .withColumn("anchor", F.min("set_id").over(holders)).withColumn("top", F.max("set_id").over(holders))
                    .where("anchor != top").drop("top").distinct(), "shared-tokens")
    level = F.col("token").bitwiseAND(255)
    active = (shared.groupBy("set_id", level.alias("level"), "needed").agg(F.min("anchor").alias("anchor"), F.count("*").alias("n")).where("n >= needed")
              .groupBy("set_id").agg(F.min("anchor").alias("anchor")))

    # groups: sets in the order of the smallest set they share a token with, cut to a bounded size
    active = stored(active.join(sizes.where("n_shingles > 0").groupBy("set_id").agg(F.min("n_shingles").alias("size"), F.min("doc_id").alias("first_doc")), "set_id"), "active-sets")

    def count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            upto = np.cumsum(batch.column("size").to_numpy()) + total
            total = int(upto[-1]) if len(upto) else total
            yield pa.record_batch({"set_id": batch.column("set_id"), "task": pa.array(np.full(len(upto), part), pa.int32()), "upto": pa.array(upto)})

    counted = stored(active.select("anchor", "set_id", "size").repartitionByRange("anchor", "set_id").sortWithinPartitions("anchor", "set_id")
                     .mapInArrow(count_up, "set_id long, task int, upto long"), "set-order")
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    offsets = counted.groupBy("task").agg(F.max("upto").alias("all")).select("task", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"))
    homes = stored(counted.join(offsets, "task").select("set_id", F.floor((F.col("before") + F.col("upto")) / GROUP_NGRAMS).alias("home")), "groups")

    # The matrix, and the groups whose union of tokens holds enough of a set's. Tokens found in many groups
    # are left out and the bound is lowered by their number; sets with too many of them ask with all tokens.
    placed = stored(shared.join(homes, "set_id").select("token", level.alias("level"), "needed", "set_id", "home"), "placed-tokens")
    matrix = placed.select("token", F.col("home").alias("group")).distinct()
    reach = matrix.groupBy("token").agg(F.count("*").alias("groups")).where("groups > 1")
    asked = placed.join(reach, "token", "left").withColumn("wide", F.coalesce(F.col("groups") > WIDE, F.lit(False)))
    needs = (asked.groupBy("set_id", "level", "needed").agg(F.sum(F.col("wide").cast("int")).alias("wide_tokens"), F.count("*").alias("n"))
             .where("n >= needed")
             .select("set_id", "level", F.expr("needed > wide_tokens").alias("narrow"),
                     F.expr("if(needed > wide_tokens, needed - wide_tokens, needed)").alias("need")))
    asking = (asked.where("groups > 1").join(needs, ["set_id", "level"]).where("not (narrow and wide)")
              .select("token", "set_id", "level", "home", "need"))
    # of two matching sets in different groups, the one in the later group asks
    visits = stored(asking.join(matrix, "token").where("group < home").groupBy("set_id", "group", "level", "need")
                    .agg(F.count("*").alias("n")).where("n >= need").select("set_id", "group").distinct()
                    .join(active.select("set_id", "size"), "set_id"), "visits")

    # a group with many visitors is opened in several places, each with all members and a part of the visitors
    parts = visits.groupBy("group").agg(F.ceil(F.sum("size") / GROUP_NGRAMS).cast("int").alias("parts"))
    members = (homes.select("set_id", F.col("home").alias("group")).join(parts, "group", "left")
               .select("set_id", "group", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"), F.lit(True).alias("member")))
    visitors = visits.join(parts, "group").select("set_id", "group", F.pmod(F.xxhash64("set_id"), "parts").cast("int").alias("part"), F.lit(False).alias("member"))
    opened = stored(members.unionByName(visitors), "opened-groups")

    # texts of active documents only, one for each set: smaller to move than their n-grams
    doc_of = active.select("set_id", F.coalesce("first_doc", F.lit(NO_KEY)).alias("doc"))
    wanted = key_filter(doc_of, [F.col("doc")], doc_of.count())
    near, _ = wanted.split(rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_KEY))), [F.col("doc_id")])
    texts = near.join(opened.join(doc_of, "set_id"), F.col("doc_id") == F.col("doc")).select("set_id", "group", "part", "member", "text")

    def compare(table: pa.Table) -> pa.Table:
        found: dict[tuple[bool, int], np.ndarray] = {}
        for batch, data, starts in text_slices(table.to_batches()):
            for visitor, wanted, ngrams in zip(pc.invert(batch.column("member")).to_pylist(), batch.column("set_id").to_pylist(),
                                               ngram_sets(data, starts, words), strict=True):
                if len(ngrams) and _set_id(ngrams) == wanted:  # a repeated key may bring another text
                    found[visitor, wanted] = ngrams
        order = sorted(found)  # members first
        own = sum(not visitor for visitor, _ in order)
        loaded, ids = [found[key] for key in order], np.array([key[1] for key in order], np.int64)
        found.clear()
        links = np.array(link_sets(loaded[:own], loaded[own:], similarity), np.int64).reshape(-1, 2)
        free_memory()
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    links = texts.groupBy("group", "part").applyInArrow(compare, "a long, b long")
    clusters = connected_components(links)

    # the smallest key of each cluster, through the sets that have more than one document or a match
    first = sizes.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("docs"))
    joined = (first.join(clusters.withColumnRenamed("node", "set_id"), "set_id", "left").where("docs > 1 or component is not null")
              .select("set_id", "first", F.coalesce("component", "set_id").alias("component")))
    names = joined.groupBy("component").agg(F.min(F.struct(F.col("first").isNull().alias("no_key"), "first", "set_id")).alias("least"))
    named = stored(joined.join(names, "component").select(joined.set_id, F.col("least.first").alias("component_id"),
                                                          (joined.set_id == F.col("least.set_id")).alias("chosen")), "set-clusters")
    return sizes.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "set_id",
                                                      F.when(F.col("chosen").isNotNull(), F.col("chosen") & F.col("doc_id").eqNullSafe(named.component_id)).alias("stays"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each cluster of :func:`find_near_duplicates`: one with the smallest key, null coming last.

    Rows are told apart by key and n-gram set, so other texts that share a key with a copy stay, as do all
    texts without words. Only rows that may go are shuffled.
    """
    whole_key = F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY))
    clustered = stored(_cluster(docs, words, similarity, key, text).where("stays is not null")
                       .select(F.coalesce("doc_id", F.lit(NO_KEY)).alias("__key"), F.col("set_id").alias("__set"), "stays").distinct(), "near-copies")
    maybe, rest = key_filter(clustered, [F.col("__key")], clustered.count()).split(docs, [whole_key])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, wordless = TaskContext.get().partitionId() << 32, 0
        for batch, data, starts in text_slices(batches, text):
            ids = [_set_id(s) if len(s) else None for s in ngram_sets(data, starts, words)]
            single = np.zeros(len(ids), np.int64)  # a number of its own for each text without words
            bare = np.flatnonzero([i is None for i in ids])
            single[bare] = part + wordless + 1 + np.arange(len(bare))
            wordless += len(bare)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.int64()), pa.array(single)],
                                             names=[*batch.schema.names, "__set", "__single"])

    marks = [StructField(name, LongType()) for name in ("__key", "__set", "__single")]
    marked = maybe.withColumn("__key", whole_key).mapInArrow(mark, StructType([*docs.schema.fields, *marks]))
    kept = (marked.dropDuplicates(["__key", "__set", "__single"])
            .join(clustered.where("not stays"), ["__key", "__set"], "left_anti").select(docs.columns))
    return kept.unionByName(rest)
