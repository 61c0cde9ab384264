"""Exact duplicates by progressive refinement: length, then a hash of the first characters, then the full text.

Each level looks only at rows that the cheaper level before could not tell apart. Whole texts are
hashed for the survivors alone, and text is never shuffled to find them: a level hands the next
one a filter of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailybars.llm.common import key_filter, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Characters that the second level reads.
PREFIX_CHARS = 128


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _levels(text: str) -> tuple[list[Column], list[Column]]:
    length = F.octet_length(F.coalesce(F.col(text), F.lit("")))
    return [length], [length, F.xxhash64(normalised(F.substring(F.col(text), 1, PREFIX_CHARS)))]


def split_candidates(docs: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """``docs`` parted into rows that may have an equal text elsewhere, and rows that surely have none."""
    by_length, by_prefix = _levels(text)
    rows = docs.count()
    same_length, alone = key_filter(docs, by_length, rows, repeated=True).split(docs, by_length)
    same_prefix, alone_too = key_filter(same_length, by_prefix, rows, repeated=True).split(same_length, by_prefix)
    return same_prefix, alone.unionByName(alone_too)


def mark_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          digest_all: bool = False) -> DataFrame:
    """One row per row of ``docs``: the key, which key stays for its text, the size of its group and its digest.

    Texts are equal when identical after lower-casing A-Z only; null counts as empty. The largest key
    of a group stays. Rows that repeat a key and a text are all counted and all marked alike; a null
    key stays only where every key of the group is null. ``text_sha256`` is null for rows that the
    first two levels proved unique, unless ``digest_all`` asks for every digest.
    """
    candidates, alone = split_candidates(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")))
    digest = F.sha2(normalised(F.col("text")).cast("binary"), 256)
    hashed = stored(candidates.select("doc_id", digest.alias("text_sha256")), "full-hashes")
    groups = stored(hashed.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "duplicate-groups")
    own = digest if digest_all else F.lit(None).cast("string")
    found = (hashed.join(groups, "text_sha256", "left")
             .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                     F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256"))
    rest = alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                        own.alias("text_sha256"))
    return found.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest key.

    Equality is that of :func:`mark_exact_duplicates`. Exactly one row stays of each group, even when
    keys repeat or are null. Only rows that may have a copy are shuffled, and copies collapse before
    the shuffle, so a very large group costs no task more than its own input.
    """
    candidates, alone = split_candidates(docs, text)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    best = (candidates.groupBy(F.sha2(normalised(F.col(text)).cast("binary"), 256))
            .agg(F.max_by(row, F.coalesce(F.col(key), F.lit(-(1 << 63)))).alias("__row")))
    return best.select("__row.*").unionByName(alone)
