"""Language identification with character models of every language.

Each language has an interpolated Kneser-Ney model over letters. A text gets
the language that predicts it best: the lowest cross-entropy per character.
A text that even this language predicts much worse than its own training
texts is rejected.

Defined results: a null text or one without a letter (digits, fractions and
circled numbers are none) is ``und`` with score 0 and is rejected; without any
training text everything is; ties go to the language that comes first by code
point; equal texts get equal results, repeated rows each keep theirs; an empty
table gives an empty result; other columns are kept, and an input column named
like an added one is replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfsync.functions.joins import broadcast_if_small
from shelfsync.llm.rows import unused_names
from shelfsync.session import reliable_checkpoint

UNKNOWN = "und"
ORDER = 4
# Absolute discount of each count.
DISCOUNT = 0.75
# Weight of the shorter context beside the counts of a longer one, so that a
# text which alone holds its grams is not predicted from its own counts.
STRENGTH = 20.0
# Share of a language's distinct training texts that sets its rejection
# threshold, and the bits per character that a text may need beyond them.
USUAL = 0.99
MARGIN = 1.0
# Characters counted or looked up at a time.
BLOCK = 250_000
_NO_LETTERS = regex.compile(r"[^\p{L}]+")
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _letters(text: str | None) -> np.ndarray:
    """Code points of a text's lower-case words, with single spaces around them."""
    kept = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
    return np.frombuffer(f"   {kept} ".encode("utf-32-le", "replace") if kept else b"", np.uint32)


def _grams(codes: np.ndarray, order: int, end: int = ORDER) -> np.ndarray:
    """Hash of the ``order`` characters up to each position from ``end`` - 1 on."""
    size = len(codes) - end + 1
    values = np.zeros(max(size, 0), np.uint64)
    for back in range(end - order, end):
        values = (values + codes[back:back + size].astype(np.uint64) + np.uint64(1)) * _PRIME
    return values


@dataclass
class Terms:
    """Values of grams, sorted by hash, with a row for each language that has one."""

    hashes: np.ndarray
    languages: np.ndarray
    values: np.ndarray

    def of(self, wanted: np.ndarray, languages: int, absent: float) -> np.ndarray:
        """The values of the wanted hashes, with a column for each language."""
        result = np.full((len(wanted), languages), absent)
        first = np.searchsorted(self.hashes, wanted)
        found = np.searchsorted(self.hashes, wanted, "right") - first
        rows = np.repeat(np.arange(len(wanted)), found)
        at = np.arange(len(rows)) + np.repeat(first - np.cumsum(found) + found, found)
        result[rows, self.languages[at]] = self.values[at]
        return result


@dataclass
class LanguageModel:
    """Kneser-Ney terms of every order, the shortest first.

    ``own`` holds a gram's discounted share of its context, ``back`` the weight
    that a context leaves to the next shorter one.
    """

    languages: list[str]
    own: list[Terms]
    back: list[Terms]

    def costs(self, windows: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last of ``ORDER`` characters."""
        chance = np.full((len(windows), len(self.languages)), 1e-5)
        for order in range(1, ORDER + 1):
            tail = np.ascontiguousarray(windows[:, ORDER - order:])
            own = self.own[order - 1].of(_fold(tail), len(self.languages), 0.0)
            back = self.back[order - 1].of(_fold(tail[:, :-1]), len(self.languages), 1.0)
            chance = own + back * chance
        return -np.log2(chance)

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Bits per character of each text under each language; no letter: NaN."""
        result = np.full((len(texts), len(self.languages)), np.nan)
        held: list[tuple[int, np.ndarray]] = []
        size = 0
        for row, text in enumerate(texts):
            codes = _letters(text)
            if len(codes):
                held.append((row, codes))
                size += len(codes)
            if held and (size >= BLOCK or row == len(texts) - 1):
                self._fill(result, held)
                held, size = [], 0
        if held:
            self._fill(result, held)
        return result

    def _fill(self, result: np.ndarray, held: list[tuple[int, np.ndarray]]) -> None:
        codes = np.concatenate([c for _, c in held])
        hashes = np.concatenate([_grams(c, ORDER) for _, c in held])
        counts = np.array([len(c) - ORDER + 1 for _, c in held])
        places = np.arange(len(hashes)) + np.repeat(np.arange(len(held)) * (ORDER - 1), counts)
        ordered = np.sort(hashes)
        distinct = ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
        which = np.searchsorted(distinct, hashes)
        sample = np.empty(len(distinct), np.int64)
        sample[which] = places
        costs = self.costs(codes[sample[:, None] + np.arange(ORDER)])
        begins = np.cumsum(counts) - counts
        for language in range(len(self.languages)):
            sums = np.add.reduceat(costs[:, language][which], begins)
            result[[row for row, _ in held], language] = sums / counts

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """language, score (0 to 1) and entropy of each text."""
        if not self.languages:
            return pd.DataFrame({"language": [UNKNOWN] * len(texts), "score": 0.0,
                                 "entropy": np.nan})
        bits = self.entropies(texts)
        blank = np.isnan(bits[:, 0])
        known = np.where(blank[:, None], 0.0, bits)
        best = known.argmin(axis=1)
        lowest = known[np.arange(len(texts)), best]
        share = 1 / np.exp2(4 * (lowest[:, None] - known)).sum(axis=1)
        return pd.DataFrame({
            "language": np.where(blank, UNKNOWN, np.array(self.languages, object)[best]),
            "score": np.where(blank, 0.0, share), "entropy": np.where(blank, np.nan, lowest)})


def _fold(windows: np.ndarray) -> np.ndarray:
    """Hash of each row of code points, as ``_grams`` makes it."""
    values = np.zeros(len(windows), np.uint64)
    for column in range(windows.shape[1]):
        values = (values + windows[:, column].astype(np.uint64) + np.uint64(1)) * _PRIME
    return values


def _blocks(texts: Iterable[str | None]) -> Iterator[list[np.ndarray]]:
    """Code points of all texts with letters, in lists of about ``BLOCK`` characters."""
    held: list[np.ndarray] = []
    size = 0
    for codes in map(_letters, texts):
        if not len(codes):
            continue
        held.append(codes)
        size += len(codes)
        if size >= BLOCK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of the longest grams by language, block by block."""
    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            for found in _blocks(texts):
                codes = np.concatenate(found)
                hashes = np.concatenate([_grams(c, ORDER) for c in found])
                counts = np.array([len(c) - ORDER + 1 for c in found])
                places = np.arange(len(hashes)) + np.repeat(np.arange(len(found)) * (ORDER - 1),
                                                            counts)
                order = np.argsort(hashes)
                ordered = hashes[order]
                first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
                windows = np.ascontiguousarray(
                    codes[places[order[first]][:, None] + np.arange(ORDER)])
                grams = [row.tobytes().decode("utf-32-le", "replace") for row in windows]
                yield pd.DataFrame({"lang": language, "gram": grams,
                                    "count": np.diff(np.append(first, len(ordered)))})


@F.pandas_udf(LongType())
def _hashes(grams: pd.Series) -> pd.Series:
    """Hash of each gram, as ``_grams`` makes it."""
    sizes = grams.str.len().to_numpy(np.int64)
    hashes = np.zeros(len(grams), np.uint64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        codes = np.frombuffer("".join(grams.iloc[at]).encode("utf-32-le"), np.uint32)
        hashes[at] = _fold(codes.reshape(len(at), size))
    return pd.Series(hashes.view(np.int64))


def _statistics(counts: DataFrame) -> DataFrame:
    """(order, is_context, lang, gram, value): Kneser-Ney terms of every order.

    A shorter gram counts the distinct characters seen before it.
    """
    parts = []
    grams = counts
    for order in range(ORDER, 0, -1):
        context = F.expr(f"left(gram, {order - 1})")
        totals = (grams.groupBy("lang", context.alias("context"))
                  .agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("kinds")))
        own = (grams.withColumn("context", context).join(totals, ["lang", "context"])
               .select(F.lit(order).alias("order"), F.lit(False).alias("is_context"), "lang",
                       "gram", ((F.col("count") - DISCOUNT) / (F.col("total") + STRENGTH)).alias("value")))
        back = totals.select(F.lit(order).alias("order"), F.lit(True).alias("is_context"), "lang",
                             F.col("context").alias("gram"),
                             ((DISCOUNT * F.col("kinds") + STRENGTH)
                              / (F.col("total") + STRENGTH)).alias("value"))
        parts += [own, back]
        grams = (grams.groupBy("lang", F.expr(f"right(gram, {order - 1})").alias("gram"))
                 .agg(F.count(F.lit(1)).alias("count")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def _terms(rows: pd.DataFrame) -> Terms:
    hashes = rows["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Terms(hashes[order], rows["language"].to_numpy()[order],
                 rows["value"].to_numpy()[order])


def train(labelled: DataFrame) -> LanguageModel:
    """A model of every non-null ``lang`` from all texts that carry it.

    Every gram of every text counts and is kept. Grams reach the driver as
    hashes, some 20 bytes for each distinct one of a language; their number
    grows much more slowly than the texts.
    """
    labelled = labelled.filter("lang is not null and text is not null").select("lang", "text")
    counts = reliable_checkpoint(
        labelled.mapInPandas(_count_grams, "lang string, gram string, count bigint")
        .groupBy("lang", "gram").agg(F.sum("count").alias("count")))
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], [], [])
    number = F.array_position(F.lit(languages), F.col("lang")) - 1
    rows = _statistics(counts).select(
        F.col("order").cast("byte"), "is_context", number.cast("short").alias("language"),
        _hashes("gram").alias("hash"), F.col("value").cast("float")).toArrow().to_pandas()
    own, back = ([_terms(rows[(rows["order"] == order) & (rows["is_context"] == is_context)])
                  for order in range(1, ORDER + 1)] for is_context in (False, True))
    return LanguageModel(languages, own, back)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``language``, ``score`` and ``entropy`` of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double, entropy double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(list(texts))

    names = ["language", "score", "entropy"]
    (found,) = unused_names(docs, "found")
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in names]
    return (docs.withColumn(found, predicted("text"))
            .select(*kept, *[F.col(f"{found}.{name}").alias(name) for name in names]))


def text_key() -> list[Column]:
    """Two hashes that stand for ``text`` once the text is left behind."""
    return [F.xxhash64("text").alias("text_a"), F.xxhash64("text", F.lit("key")).alias("text_b")]


def identify(docs: DataFrame, learned: Column | None = None) -> DataFrame:
    """The language of each document, and whether it is accepted.

    Learns from the rows where ``learned`` holds (default: all) and ``lang`` is
    not null. Each text is scored once; only narrow rows are kept, and the
    largest accepted entropy of each language is an aggregate of them: what
    nearly all its distinct training texts need, and a margin. Returns doc_id,
    the text's key (``text_key``), language, score, entropy and accepted.
    """
    label = F.col("lang") if learned is None else F.when(learned, F.col("lang"))
    rows = docs.select("doc_id", label.alias("label"), "text")
    found = reliable_checkpoint(
        score(rows, train(rows.withColumnRenamed("label", "lang")))
        .select("doc_id", "label", *text_key(), "language", "score", "entropy"))
    limits = (found.filter("score > 0 and label is not null").groupBy("label", "text_a", "text_b")
              .agg(F.min("entropy").alias("entropy")).groupBy(F.col("label").alias("language"))
              .agg((F.percentile_approx("entropy", USUAL) + MARGIN).alias("limit")))
    accepted = (F.col("score") > 0) & (F.col("entropy") <= F.col("limit"))
    return (found.join(F.broadcast(limits), "language", "left")
            .select("doc_id", "text_a", "text_b", "language", "score", "entropy",
                    F.coalesce(accepted, F.lit(False)).alias("accepted")))


def keep_known(docs: DataFrame) -> DataFrame:
    """``docs`` without those that ``identify`` rejects.

    Whether a text is accepted depends on the text alone, so the keys of the
    rejected texts are enough to leave them out where they are read.
    """
    key = unused_names(docs, "text_a", "text_b")
    rejected = (identify(docs).filter(~F.col("accepted"))
                .select(*[F.col(old).alias(new) for old, new in zip(("text_a", "text_b"), key)])
                .distinct())
    return (docs.withColumns(dict(zip(key, text_key())))
            .join(broadcast_if_small(rejected), key, "left_anti").drop(*key))
