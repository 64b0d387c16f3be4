"""Jobs over the tables of a training-data corpus.

Each job takes (spark, folder of parquet tables) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm import (bpe, language, mixing, neighbours, passages, simhash, toxicity,
                           warc)
from shelfsync.llm import shards as kd_shards
from shelfsync.session import scratch_path

# The multilingual vocabulary in the folder that TOKENIZER_DIR names, and the
# published pattern that cuts its texts into pre-tokens.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash and the smallest doc_id of its group."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"),
                         "component_id")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the decoded bytes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = bpe.share_vocabulary(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), SPLIT_PATTERN)
    decoded = bpe.round_trip(docs, vocabulary)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def _held_out() -> Column:
    """Whether a document is kept from training: a quarter, by the hash of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    found = language.identify(_table(spark, folder, "documents"), ~_held_out())
    return found.select("doc_id", _held_out().alias("held_out"),
                        F.col("language").alias("lang_pred"), "score", "entropy", "accepted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", _held_out().alias("held_out"),
                                                     "text")
    labels = _table(spark, folder, "labels").filter(~_held_out())
    return toxicity.score(docs, toxicity.train(docs, labels)).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier place already has."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return mixing.mix(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to new WARC archives and returns what they hold."""
    archives = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most like each one whose id is divisible by 20."""
    return neighbours.nearest_vectors(_table(spark, folder, "embeddings"),
                                      F.col("vec_id") % 20 == 0)


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard, all shards near equal in bytes, and its place there."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = kd_shards.with_shards(
        docs, size=F.col("size"), same=F.col("text_hash"), row=F.col("doc_id"),
        dimensions=[F.col("lang"), F.col("source"), F.col("size")], shards=shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
