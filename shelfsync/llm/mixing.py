"""Mixing of sources to target weights by balanced sampling.

Each source has a weight, and the mix holds as many words as the corpus. A
source is repeated at most ``MAX_REPEATS`` times; what it cannot fill goes to
the others by weight. Documents are taken as often as their source's target
asks for. The fraction that remains is an inclusion probability, which the
cube method turns into whole documents: it moves the probabilities of a few
documents at a time so that their sum and the sum of expected words stay as
they are, until all but two documents are decided.

Defined results: a null text has no words; a null source is a source of its
own, the last; sources without words have target 0; repeated rows are sampled
one by one; the same rows always give the same mix.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.llm.rows import ROW_KEY, once_per_key, with_row_key
from shelfsync.session import reliable_checkpoint

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
# Documents sampled together; a larger source is sampled in parts.
PART_DOCS = 50_000
# Fractions nearer than this to 0 or 1 are decided.
NEAR = 1e-9


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sorted by how soon they are full, sources are capped as long as the level
    that the others would reach lies above their cap. One row stands for each
    source, so the windows are as small as the list of sources.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)),
                          (F.row_number().over(named) - 1) % len(WEIGHTS) + 1)
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    rest = filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cap = F.col("source_size") * MAX_REPEATS
    levels = (sources.withColumn("weight", weight).withColumn("full_at", cap / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything))
              .withColumn("level", (F.col("total") - F.coalesce(F.sum(cap).over(before), F.lit(0)))
                          / F.sum("weight").over(rest))
              .withColumn("open", F.col("full_at") > F.col("level")))
    level = F.min(F.when(F.col("open"), F.struct("full_at", "level"))).over(everything)["level"]
    return levels.select("source", "source_size",
                         F.when(F.col("open"), level * F.col("weight")).otherwise(cap)
                         .cast("double").alias("target"))


def settle(chances: np.ndarray, sizes: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Inclusion probabilities moved to 0 or 1, keeping their sum and that of words.

    Three documents at a time move along the direction that changes neither
    sum. At most two stay open; with ``land`` they are decided as well, first
    keeping the words, then by chance.
    """
    chances = chances.astype(float).copy()
    draw = np.random.default_rng(seed).random(2 * len(chances) + 4).tolist()
    values, words = chances.tolist(), sizes.astype(float).tolist()
    waiting = [at for at, value in enumerate(values) if NEAR < value < 1 - NEAR][::-1]
    held: list[int] = []

    def move(rows: list[int], direction: tuple[float, ...]) -> None:
        ahead = min(((1 - values[r]) / d if d > 0 else values[r] / -d)
                    for r, d in zip(rows, direction) if d)
        back = min((values[r] / d if d > 0 else (1 - values[r]) / -d)
                   for r, d in zip(rows, direction) if d)
        step = ahead if draw.pop() * (ahead + back) < back else -back
        for r, d in zip(rows, direction):
            values[r] += step * d
            if not NEAR < values[r] < 1 - NEAR:
                values[r] = float(round(values[r]))

    while True:
        while waiting and len(held) < 3:
            held.append(waiting.pop())
        if len(held) < 3:
            break
        a, b, c = (words[row] for row in held)
        move(held, (1.0, -1.0, 0.0) if a == b == c else (c - b, a - c, b - a))
        held = [row for row in held if 0 < values[row] < 1]
    while land and held:
        a, b = (words[held[0]], words[held[-1]]) if len(held) == 2 else (0.0, 0.0)
        move(held, (b or 1.0, -a if b else 0.0) if len(held) == 2 else (1.0,))
        held = [row for row in held if 0 < values[row] < 1]
    return np.array(values)


def _sampler(columns: list[str], land: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def sample(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([*ROW_KEY], kind="stable").reset_index(drop=True)
        seed = int(rows[ROW_KEY[0]].iloc[0]) & 0x7FFFFFFF
        chance = settle(rows["chance"].to_numpy(), rows["size"].to_numpy(), seed, land)
        return rows.assign(chance=chance)[columns]
    return sample


def mix(docs: DataFrame) -> DataFrame:
    """(row key, doc_id, size, source_size, target, copies) for every document.

    ``copies`` is how often the mix takes the document. Texts are only
    counted; what is shuffled is one narrow row for each document.
    """
    sized = with_row_key(docs).select(*ROW_KEY, "doc_id", "source",
                                      word_count(F.col("text")).alias("size"))
    sized = reliable_checkpoint(sized)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.lit(1)).alias("docs"))
    targets = (source_targets(totals.drop("docs"))
               .join(totals.select(F.col("source").alias("_source"), "docs"),
                     F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
               .withColumn("source_row", F.xxhash64("source", F.col("source").isNull())))
    repeats = F.least(F.col("target") / F.col("source_size"), F.lit(float(MAX_REPEATS)))
    planned = (sized.withColumn("source_row", F.xxhash64("source", F.col("source").isNull()))
               .drop("source").join(targets.drop("source"), "source_row")
               .withColumn("repeats", F.when(F.col("source_size") > 0, repeats).otherwise(0.0))
               .withColumn("whole", F.floor(F.col("repeats") + NEAR))
               .withColumn("chance", F.greatest(F.col("repeats") - F.col("whole"), F.lit(0.0)))
               .withColumn("part", F.pmod(F.col(ROW_KEY[1]), F.ceil(F.col("docs") / PART_DOCS)))
               .select(*ROW_KEY, "doc_id", "size", "source_size", "target", "whole", "chance",
                       "source_row", "part"))
    columns, schema = planned.columns, planned.schema
    flown = reliable_checkpoint(planned.groupBy("source_row", "part")
                                .applyInPandas(_sampler(columns, False), schema))
    open_now = (F.col("chance") > 0) & (F.col("chance") < 1)
    landed = (flown.filter(open_now).groupBy("source_row")
              .applyInPandas(_sampler(columns, True), schema))
    return (flown.filter(~open_now).unionByName(landed)
            .select(*ROW_KEY, "doc_id", "size", "source_size", "target",
                    (F.col("whole") + F.round("chance")).cast("int").alias("copies")))


def apply_mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    copies = reliable_checkpoint(
        mix(docs).groupBy(*ROW_KEY).agg(F.sum("copies").cast("int").alias("_copies"),
                                        F.count(F.lit(1)).alias("_rows")))
    taken = with_row_key(docs).join(copies.filter("_copies > 0").drop("_rows"), ROW_KEY)
    return (once_per_key(taken, copies.filter("_rows > 1").select(*ROW_KEY))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(*docs.columns))
