"""From raw documents to token ids, in five stages.

Each stage takes (spark, documents, folder of tables) and returns documents;
the last returns token ids. ``run`` writes every stage as Parquet to the shared
checkpoint folder and reads it again for the next, so a lost executor costs no
finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm import bpe, language, mixing, passages, simhash
from shelfsync.llm.jobs import RANK_FILE, SPLIT_PATTERN
from shelfsync.session import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language of the corpus; texts without letters or unlike any go."""
    return language.keep_known(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of copies and near copies."""
    return simhash.drop_near_duplicates(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier document has."""
    cut = passages.remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def balanced_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.apply_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, source, n_tokens and ids of every document, checked by decoding them."""
    vocabulary = bpe.share_vocabulary(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), SPLIT_PATTERN)
    made = bpe.round_trip(docs.select("doc_id", "source", "text"), vocabulary)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return made.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids",
                       (F.col("decoded") == text).alias("decodes"))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", distinct_documents),
    ("repeated passage removal", distinct_passages),
    ("source mixing", balanced_sources),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns the token ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
