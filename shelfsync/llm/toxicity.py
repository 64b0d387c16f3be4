"""Toxicity scores by logistic regression over hashed word n-grams.

The model is trained with FTRL-proximal: every coordinate has its own learning
rate, and L1 keeps most weights at zero, so only few are sent to executors.
Features are the words of a text, their stems, pairs of neighbours, and pairs
with one word between; each counts once.

Defined results: a null or blank text has no features and gets the score of
the intercept; a label row with a null id or label is not learned from, and of
repeated labels the highest counts; without any labels every score is 0.5;
other columns are kept, and an input column named like an added one is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 20
# Labelled texts that training uses at most, chosen by the hash of their id.
TRAINING_TEXTS = 16_000
EPOCHS = 8
ALPHA, BETA, L1, L2 = 1.0, 1.0, 2.0, 0.1
# Bytes of a word that stand for its inflected forms.
STEM_BYTES = 5
THRESHOLD = 0.3
_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
_MASK = np.uint64((1 << BITS) - 1)


def features(text: str | None) -> np.ndarray:
    """Hashed features of a text, with repeats."""
    words = _WORD.findall((text or "").lower().encode())
    size = len(words)
    whole = np.fromiter(map(crc32, words), np.uint64, size)
    stems = np.fromiter((crc32(word[:STEM_BYTES]) for word in words), np.uint64, size)
    mixed = np.concatenate([
        whole * np.uint64(0x9E3779B97F4A7C15), stems * np.uint64(0xC2B2AE3D27D4EB4F),
        whole[:-1] * np.uint64(0x165667B19E3779F9) + whole[1:] * np.uint64(0xD6E8FEB86659FD93),
        whole[:-2] * np.uint64(0xA0761D6478BD642F) + whole[2:] * np.uint64(0xE7037ED1A0B428DB)])
    return ((mixed >> np.uint64(40)) & _MASK).astype(np.int32)


def _fit(texts: list[np.ndarray], labels: np.ndarray) -> pd.DataFrame:
    """Non-zero weights by slot; slot -1 holds the intercept."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    order = np.random.default_rng(0)

    def weights(slots: np.ndarray | slice) -> np.ndarray:
        pull = np.where(slots == 1 << BITS, 0.0, L1) if isinstance(slots, np.ndarray) else L1
        value = -(z[slots] - np.sign(z[slots]) * pull) / ((BETA + np.sqrt(n[slots])) / ALPHA + L2)
        return np.where(np.abs(z[slots]) <= pull, 0.0, value)

    for _ in range(EPOCHS):
        for row in order.permutation(len(texts)):
            slots = np.append(texts[row], 1 << BITS)
            now = weights(slots)
            slope = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - labels[row]
            rate = (np.sqrt(n[slots] + slope * slope) - np.sqrt(n[slots])) / ALPHA
            z[slots] += slope - rate * now
            n[slots] += slope * slope
    found = weights(np.arange((1 << BITS) + 1))
    used = np.flatnonzero(found)
    return pd.DataFrame({"slot": np.where(used == 1 << BITS, -1, used), "weight": found[used]})


def train(docs: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """Weights learned from the documents that ``labels`` marks as toxic or not.

    Texts become features where they are read; one task then learns from at
    most ``TRAINING_TEXTS`` of them.
    """
    chosen = (labels.filter("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "slots": [np.unique(features(text)) for text in batch["text"]]})

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        return _fit(list(rows["slots"]), rows["toxic"].to_numpy(float))

    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(extract, "doc_id bigint, toxic int, slots array<int>")
            .groupBy().applyInPandas(fit, "slot int, weight double").toPandas())


def score(docs: DataFrame, model: pd.DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.zeros(1 << BITS)
        slots, values = shared.value["slot"].to_numpy(), shared.value["weight"].to_numpy()
        weights[slots[slots >= 0]] = values[slots >= 0]
        base = values[slots < 0].sum()
        for texts in batches:
            sums = []
            for text in texts:
                found = features(text)
                sums.append(weights[np.unique(found[weights[found] != 0])].sum())
            yield pd.Series(1 / (1 + np.exp(-np.clip(base + np.array(sums, float), -500, 500))))

    return (docs.withColumn("score", scores("text"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
