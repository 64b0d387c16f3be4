"""Periodic runs of words: stretches that repeat one phrase again and again.

A run is a stretch of words in which every word equals the one a period later,
and which no neighbouring word extends. Its period is the smallest one. Every
run holds a Lyndon root: the longest Lyndon word at some place, under the order
of words or the reverse order, is exactly one period long. So the longest Lyndon
words at all places, found by grouping suffixes as the first phase of a suffix
sort does, name every candidate, and extending each to both sides gives the runs.

Only runs of at least ``REPEATS`` periods and ``LEAST_WORDS`` words count here.

Defined results: a null, empty or blank text has no words and no runs, and
collapses to an empty text; repeated rows each keep their result; an empty table
gives an empty result; other columns are kept, and an input column named like an
added one is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shelfsync.llm.rows import unused_names

# Least number of periods and of words in a run.
REPEATS = 4
LEAST_WORDS = 6
# How often the stretches that may hold runs are narrowed down.
NARROWINGS = 3
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place.

    Suffixes start in one group for each first rank. Groups are taken from the
    highest down. Each member sends one mark to the nearest place before it that
    lies in a lower group; places with equally many marks leave their group for
    a new one just above it, and their Lyndon words grow by the marked ones.
    Links to these nearest places skip all finished ones, so the work grows in
    proportion to the text.
    """
    size = len(ranks)
    length, link = [1] * size, [-2] * size
    order = np.argsort(ranks, kind="stable")
    _, first = np.unique(ranks[order], return_index=True)
    members = [part.tolist() for part in np.split(order, first[1:])] if size else []
    group = np.searchsorted(ranks[order][first], ranks).tolist() if size else []
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    current = len(members) - 1
    top = current
    if size:
        above[top] = -1
    while current >= 0:
        marks: list[list[int]] = []
        grown = 0
        for at in members[current]:
            if group[at] != current:
                continue
            grown = length[at]
            place = at - 1
            while place >= 0 and link[place] != -2:
                place = link[place]
            link[at] = place
            if place >= 0:
                if marks and marks[-1][0] == place:
                    marks[-1][1] += 1
                else:
                    marks.append([place, 1])
        if len(marks) > 1:
            marks.sort(key=lambda mark: -mark[1])
        moved: dict[tuple[int, int], int] = {}
        for place, count in marks:
            old = group[place]
            new = moved.get((old, count))
            if new is None:
                new = moved[old, count] = len(members)
                members.append([])
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
            group[place] = new
            members[new].append(place)
            length[place] += count * grown
        members[current] = []
        current = below[current]
    return np.array(length, np.int64)


def _common(words: np.ndarray, left: int, right: int, step: int) -> int:
    """How many words agree from two places on, forwards (1) or backwards (-1).

    Compares blocks of doubling size, up to an end of the text.
    """
    limit = len(words) - right if step > 0 else left + 1
    done, block = 0, 16
    while done < limit:
        take = min(block, limit - done)
        if step > 0:
            differ = (words[left + done:left + done + take]
                      != words[right + done:right + done + take])
        else:
            differ = (words[left - done - take + 1:left - done + 1]
                      != words[right - done - take + 1:right - done + 1])[::-1]
        if differ.any():
            return done + int(differ.argmax())
        done, block = done + take, block * 2
    return done


def _runs_of(words: np.ndarray) -> set[tuple[int, int, int]]:
    """(start, length, period) of every long run in one stretch of word numbers."""
    found = set()
    places = np.arange(len(words))
    for ranks in (words, words.max(initial=0) - words):
        periods = lyndon_lengths(ranks)
        # A long run has several roots, one behind the other; its first one is enough.
        goes_on = periods[np.minimum(places + periods, len(words) - 1)] == periods
        for at in places[goes_on & (places + periods < len(words))].tolist():
            period = int(periods[at])
            if (at >= period and periods[at - period] == period
                    and (words[at - period:at] == words[at:at + period]).all()):
                continue
            left = _common(words, at - 1, at + period - 1, -1)
            length = left + period + _common(words, at, at + period, 1)
            if length >= max(LEAST_WORDS, REPEATS * period):
                found.add((at - left, length, period))
    return found


def _stretches(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Parts of a text outside which no long run has a word.

    Three neighbouring words of a long run occur in it once for each period but
    the last. So words whose neighbourhood is rarer separate stretches, and each
    stretch is looked at again on its own, a few times.
    """
    size = max(len(hashes) - 2, 0)
    triples = sum(hashes[n:n + size] * _FACTORS[n] for n in range(3))
    places, stretch = np.arange(size), np.zeros(size, np.uint64)
    for _ in range(NARROWINGS):
        _, which, counts = np.unique(triples[places] + stretch * _FACTORS[0],
                                     return_inverse=True, return_counts=True)
        places = places[counts[which] >= REPEATS - 1]
        number = np.cumsum(np.diff(places, prepend=-2) != 1)
        wide = np.bincount(number)[number] >= LEAST_WORDS - 2
        places, stretch = places[wide], number[wide].astype(np.uint64)
    if not len(places):
        return []
    parts = np.split(places, np.flatnonzero(np.diff(places) != 1) + 1)
    return [(int(part[0]), int(part[-1]) + 3) for part in parts]


def find_runs(words: list[bytes]) -> np.ndarray:
    """Rows of (start, length, period) of all long runs, by start and period."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    found: list[tuple[int, int, int]] = []
    for start, end in _stretches(hashes):
        numbers: dict[bytes, int] = {}
        ranks = np.array([numbers.setdefault(word, len(numbers)) for word in words[start:end]])
        found += [(start + at, length, period) for at, length, period in _runs_of(ranks)]
    found.sort(key=lambda run: (run[0], run[2]))
    return np.array(found, np.int64).reshape(-1, 3)


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without what follows the first period of a run."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(change)[:-1] > 0
    return b" ".join([word for word, drop in zip(words, dropped.tolist()) if not drop]
                     if len(runs) else words)


_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


@F.pandas_udf(StructType([StructField("runs", ArrayType(_RUN)),
                          StructField("collapsed", StringType())]))
def _found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        runs, kept = [], []
        for text in texts:
            # Splits at ASCII white space only, as a text's words are defined here.
            words = (text or "").encode().split()
            rows = find_runs(words)
            runs.append([{"start": start, "length": length, "period": period}
                         for start, length, period in rows.tolist()])
            kept.append(collapse(words, rows).decode())
        yield pd.DataFrame({"runs": pd.Series(runs, dtype=object),
                            "collapsed": pd.Series(kept, dtype=object)})


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the text with each phrase said once.

    ``runs`` is sorted by start and period. From ``collapsed``, every word is
    missing that lies in some run behind that run's first period.
    """
    (found,) = unused_names(docs, "found")
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in ("runs", "collapsed")]
    return (docs.withColumn(found, _found("text"))
            .select(*kept, F.col(f"{found}.runs").alias("runs"),
                    F.col(f"{found}.collapsed").alias("collapsed")))


def longest_run(runs: str) -> F.Column:
    """The longest run of a ``runs`` column; ties: the smallest start, then period."""
    ordered = F.array_sort(F.transform(runs, lambda run: F.struct(
        (-run["length"]).alias("least"), run["start"].alias("start"),
        run["period"].alias("period"))))
    first = F.get(ordered, F.lit(0))
    return F.when(F.size(runs) > 0, F.struct(
        first["start"].alias("start"), (-first["least"]).alias("length"),
        first["period"].alias("period")))
