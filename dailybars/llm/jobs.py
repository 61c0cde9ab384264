"""The operators of this subpackage applied to whole tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.llm import byte_pairs, exact_duplicates, language, language_model, mixing, near_duplicates, nearest_vectors, quality, token_files, toxicity, web_archive
from dailybars.llm.common import fold
from dailybars.tables import read_table
from dailybars.workspace import new_run_dir


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts with labels, without the fold held out for measuring accuracy."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").where(fold("doc_id", 3) != 1)
    return docs.join(read_table(spark, tables_dir, "labels").select("doc_id", "quality", "toxic"), "doc_id")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents outside the held-out third."""
    model = quality.train_quality(_labelled(spark, tables_dir))
    scores = quality.score_quality(read_table(spark, tables_dir, "documents"), model)
    return scores.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every text, and the digest of each."""
    return exact_duplicates.mark_exact_duplicates(read_table(spark, tables_dir, "documents"), digest_all=True)


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learned outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.train_languages(docs.where(fold("doc_id", 5) != 0))
    return (language.identify_languages(docs, model)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archive back and report what its records say."""
    path = new_run_dir(spark, "web-archive")
    web_archive.write_archive(web_archive.record_headers(read_table(spark, tables_dir, "pages")), path)
    field = lambda name: web_archive.header_field(F.col("header"), name)
    page = lambda name: F.regexp_extract(field(name), "<urn:page:(-?[0-9]+)>", 1)
    number = lambda c: F.when(c != "", c.cast("long"))
    return web_archive.read_archive(spark, path).select(
        number(page("WARC-Record-ID")).alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substring(field("WARC-Payload-Digest"), 6, 32).alias("payload_digest"), field("WARC-Type").alias("record_type"),
        number(page("WARC-Refers-To")).alias("refers_to"))


def text_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents outside the held-out third."""
    model = toxicity.train_toxicity(_labelled(spark, tables_dir))
    scores = toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), model)
    return scores.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with sources weighing 5, 2, 1 in turn."""
    return mixing.plan_mix(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def token_file_contents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document to token files, read the files back and report where each document lies."""
    tokenizer = Path(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    shards = token_files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer,
                                           new_run_dir(spark, "token-files"), end_id=2)
    return token_files.read_token_files(shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def byte_pair_ids(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document by byte-level BPE, decode the ids, and report digests of both."""
    ranks = byte_pairs.load_ranks(str(Path(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of documents whose sets of three-word n-grams overlap by nine tenths or more."""
    return near_duplicates.find_near_duplicates(read_table(spark, tables_dir, "documents"), words=3, similarity=0.9)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, by word counts and by a recurrent network, learned outside the held-out tenth."""
    scores = language_model.text_likelihoods(read_table(spark, tables_dir, "documents"), fold("doc_id", 10) != 0)
    return scores.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
