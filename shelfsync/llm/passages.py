"""Removal of passages that repeat across documents.

A text is read as sentences. Every run of several consecutive sentences is
hashed: the shortest long enough one that starts at each sentence, and the one
that ends there, so that a passage is covered from its first to its last sentence.
Runs with equal text anywhere in the corpus are matched. The first occurrence
(smallest doc_id, then place) stays; sentences covered by any later one are
removed. A long sentence is cut after words chosen by their hash, so that a
passage is cut alike wherever it is embedded. In scripts without spaces, two
characters count as a word.

Defined results: null and short texts stay as they are; a text made only of
repeated runs becomes empty; a text that repeats itself keeps the first run whole;
repeated rows count as one document and get the same result; an empty table gives
an empty result; other columns are kept, whatever their names, and an input column
named ``removed_runs`` is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from shelfsync.llm.rows import unused_names
from shelfsync.session import scratch_path

# Least sentences and words in a run.
RUN_SENTENCES = 3
RUN_WORDS = 20
# Words of a sentence that is not cut, and how rarely a longer one is. No piece
# has more than twice as many words.
SENTENCE_WORDS = 12
CUT_ONE_IN = 8
# Low bits of a place that hold the number of a run in its text.
_NUMBER = (1 << 28) - 1
_SENTENCE = re.compile(r"[^.!?。！？।\n]+[.!?。！？।\n]*\s*|[.!?。！？।\n]+\s*")
# Letters of scripts that put no spaces between words: Thai to Lao, Myanmar, Khmer,
# kana and Han.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
_WORD = re.compile(r"\s*\S+\s*")
_WORD_OR_LETTER = re.compile(rf"\s*(?:[{_UNSPACED}]|[^\s{_UNSPACED}]+)\s*")


def sentences(text: str) -> list[str]:
    """Sentences and pieces of long sentences; joined they give the text."""
    spaced = not _HAS_UNSPACED.search(text)
    word_of = _WORD if spaced else _WORD_OR_LETTER
    found = []
    for sentence in _SENTENCE.findall(text):
        if (sentence.count(" ") if spaced else len(sentence)) < SENTENCE_WORDS:
            found.append(sentence)
            continue
        words = word_of.findall(sentence)
        begin = 0
        for at, word in enumerate(words, 1):
            if (at == len(words) or at - begin == 2 * SENTENCE_WORDS
                    or crc32(word.strip().encode()) % CUT_ONE_IN == 0):
                found.append("".join(words[begin:at]))
                begin = at
        if not words:
            found.append(sentence)
    return found


def runs(parts: list[str]) -> tuple[list[str], list[tuple[int, int]]]:
    """Sentences without extra white space, and the start and end of every run.

    First the runs from each sentence on, then those up to a sentence that are new.
    """
    plain = [" ".join(part.split()) for part in parts]
    sizes = [part.count(" ") + 1 if part else 0 for part in plain]
    if _HAS_UNSPACED.search("".join(plain)):
        letters = [len(_HAS_UNSPACED.findall(part)) for part in plain]
        sizes = [size + count / 2 for size, count in zip(sizes, letters)]
    total, count = np.cumsum([0, *sizes]), np.arange(len(parts))
    ends = np.maximum(np.searchsorted(total, total[:-1] + RUN_WORDS), count + RUN_SENTENCES)
    found = [(at, end) for at, end in enumerate(ends.tolist()) if end <= len(parts)]
    starts = np.minimum(np.searchsorted(total, total[1:] - RUN_WORDS, "right") - 1,
                        count + 1 - RUN_SENTENCES)
    known = set(found)
    found += [(at, end) for end, at in enumerate(starts.tolist(), 1)
              if at >= 0 and (at, end) not in known]
    return plain, found


def run_hashes(text: str | None) -> np.ndarray:
    """Hash of every run of a text, as signed integers."""
    plain, found = runs(sentences(text or ""))
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(" ".join(plain[at:end]).encode()) for at, end in found),
                       np.uint64, len(found)).view(np.int64)


def without_runs(text: str, repeated: np.ndarray) -> str:
    """The text without the sentences of its repeated runs.

    Each entry holds the number of a run and, in its low bits, 1 plus that of the
    first occurrence if it lies in this text too: its sentences stay.
    """
    parts = sentences(text)
    _, found = runs(parts)
    covered = np.zeros(len(parts) + 1, np.int64)
    for entry in repeated.tolist():
        start, end = found[entry >> 28]
        if entry & _NUMBER:
            start = max(start, found[(entry & _NUMBER) - 1][1])
        if start < end:
            covered[start] += 1
            covered[end] -= 1
    return "".join(part for part, inside in zip(parts, np.cumsum(covered)) if not inside)


@F.pandas_udf(ArrayType(LongType()))
def _hashes(texts: pd.Series) -> pd.Series:
    return pd.Series([run_hashes(text) for text in texts], dtype=object)


@F.pandas_udf(StringType())
def _cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for texts, repeated in batches:
        yield pd.Series([text if found is None else without_runs(text, found)
                         for text, found in zip(texts, repeated)], dtype=object)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; adds ``removed_runs``.

    Runs are written once to the shared folder. Only their hashes are counted for
    all places; the places themselves are matched for runs that occur again.
    """
    spark = docs.sparkSession
    # A document is named by its id and a hash of id and text, whose low bits are free
    # for the number of a run.
    names = unused_names(docs, "id_key", "row_key", "repeated")
    id_key, row_key, repeated = names
    keyed = docs.withColumns({
        id_key: F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)),
        row_key: F.xxhash64("doc_id", "text").bitwiseAND(F.lit(~_NUMBER))})
    path, again = scratch_path(spark, "runs"), scratch_path(spark, "repeated-runs")
    keyed.select(F.col(id_key).alias("id"), F.col(row_key).alias("row"),
                 _hashes("text").alias("runs")).write.parquet(path)
    stored = spark.read.parquet(path)
    counts = (stored.select(F.explode("runs").alias("run")).groupBy("run")
              .agg(F.count(F.lit(1)).alias("found")).filter("found > 1").select("run"))
    (stored.select("id", "row", F.posexplode("runs").alias("number", "run"))
     .select("run", "id", F.col("row").bitwiseOR(F.col("number").cast("bigint")).alias("place"))
     .join(counts, "run").write.parquet(again))
    places = spark.read.parquet(again)
    first = (places.groupBy("run").agg(F.min(F.struct("id", "place")).alias("first"))
             .select("run", F.col("first.id").alias("first_id"), F.col("first.place").alias("first_place")))
    row, number = (F.col("place").bitwiseAND(F.lit(bits)) for bits in (~_NUMBER, _NUMBER))
    same = (F.col("id") == F.col("first_id")) & (row == F.col("first_place").bitwiseAND(F.lit(~_NUMBER)))
    entry = F.shiftleft(number, 28) + F.when(
        same, F.col("first_place").bitwiseAND(F.lit(_NUMBER)) + 1).otherwise(0)
    later = (places.join(first, "run")
             .filter((F.col("id") != F.col("first_id")) | (F.col("place") != F.col("first_place")))
             .groupBy(F.col("id").alias(id_key), row.alias(row_key))
             .agg(F.collect_set(entry).alias(repeated)))
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in ("text", "removed_runs")]
    cut = keyed.join(later, [id_key, row_key], "left").select(
        *kept, _cut("text", repeated).alias("text"),
        F.coalesce(F.size(repeated), F.lit(0)).alias("removed_runs"))
    return cut.select(*[F.col(f"`{name}`") for name in docs.columns if name != "removed_runs"],
                      "removed_runs")
