"""From raw documents to token ids: language, exact copies, near copies, source mix, byte-level BPE.

Every stage takes all documents that the stage before kept. ``run`` writes each stage's result to the
shared work folder and reads it again, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.llm import byte_pairs, exact_duplicates, language, mixing, near_duplicates
from dailybars.llm.common import fold, stored
from dailybars.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a known language; empty ones and those without letters go."""
    return language.keep_identified(docs, language.train_languages(docs.where(fold("doc_id", 5) != 0)))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_duplicates.drop_exact_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every cluster that shares 80% or more of its five-word n-grams."""
    return near_duplicates.drop_near_duplicates(docs, words=5, similarity=0.8)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the text they decode to."""
    ranks = byte_pairs.load_ranks(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks)
    return decoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", identified),
    ("exact_duplicates", distinct_texts),
    ("near_duplicates", dissimilar_texts),
    ("source_mix", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
