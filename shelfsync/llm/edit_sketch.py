"""Order MinHash fingerprints: sketches that notice edits and moved text.

A text is cut into words and overlapping runs of ``RUN_WORDS`` words. Repeats
of a run are numbered, so that every occurrence counts. Hashes fall into
``BUCKETS`` buckets; the two smallest of each are put back into text order and
hashed as a pair. Likeness is the share of equal pairs. All steps are SQL
functions on arrays within a row; nothing is shuffled.

Defined results: a null or blank text has an empty sketch; two empty sketches
are alike (1), an empty and a filled one are not (0); equal texts have equal
sketches. In stretches of more than ``WORD_CHARS`` characters without a space,
as in Chinese, a word begins at every character, so that an inserted character
changes only the runs around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_WORDS = 3
BUCKETS_LOG2 = 5
WORD_CHARS = 16
# A whole word, or the next characters of a long stretch, of which one is passed.
_WORD = rf"(?<!\S)\S{{1,{WORD_CHARS}}}(?!\S)"
WORDS = rf"(?=({_WORD}|\S{{1,4}}))(?:{_WORD}|\S)"
# Low bits of a packed value that hold the place in the text.
_PLACE_BITS = 28
_PLACE = (1 << _PLACE_BITS) - 1


def _packed(value: Column, place: Column) -> Column:
    return value.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("bigint"))


def _hash(packed: Column) -> Column:
    return F.shiftright(packed, _PLACE_BITS)


def _bucket(packed: Column) -> Column:
    return F.shiftright(packed, 64 - BUCKETS_LOG2)


def with_sketch(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the sketch of column ``text`` as an array of BIGINT.

    Sorting brings equal runs together. The first of a group is found by
    pointers that double their reach each round, and a repeat's hash is changed
    by how often its run came before; so a text of one repeated
    line costs n log n and an ordinary one nothing.
    """
    words, runs, repeats, first, numbered, least = (f"_{name}_{part}" for part in (
        "words", "runs", "repeats", "first", "numbered", "least"))

    def same(values: str, x: Column, i: Column) -> Column:
        return (i > 0) & (_hash(x) == _hash(F.get(F.col(values), i - 1)))

    doubled = F.aggregate(
        F.sequence(F.lit(1), F.ceil(F.log2(F.size(repeats) + F.lit(1))).cast("int")),
        F.transform(repeats, lambda x, i: F.when(same(repeats, x, i), i - 1).otherwise(i)),
        lambda reach, _: F.transform(reach, lambda at: F.get(reach, at)))
    pair_of = F.transform(least, lambda x, i: F.when(
        (i == 0) | (_bucket(F.get(F.col(least), i - 1)) != _bucket(x)), _pair(F.col(least), x, i)))
    steps = {
        words: F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")),
                                    F.lit(WORDS), F.lit(1)),
        runs: F.sort_array(F.transform(words, lambda w, i: _packed(
            F.xxhash64(w, *[F.get(F.col(words), i + k) for k in range(1, RUN_WORDS)]), i))),
        repeats: F.filter(runs, lambda x, i: same(runs, x, i)),
        first: F.when(F.size(repeats) > 0, doubled),
        numbered: F.when(F.size(repeats) == 0, F.col(runs)).otherwise(F.sort_array(F.concat(
            F.filter(runs, lambda x, i: ~same(runs, x, i)),
            F.zip_with(repeats, F.transform(first, lambda start, i: i - start),
                       lambda x, before: _packed(F.xxhash64(_hash(x), before),
                                                 x.bitwiseAND(F.lit(_PLACE))))))),
        least: F.filter(numbered, lambda x, i: (i < 2) | (
            _bucket(F.get(F.col(numbered), i - 2)) != _bucket(x))),
        name: F.array_compact(pair_of),
    }
    made = docs
    for step, value in steps.items():
        made = made.withColumn(step, value)
    return made.drop(words, runs, repeats, first, numbered, least)


def _pair(least: Column, x: Column, i: Column) -> Column:
    """Bucket and hash of the bucket's two smallest runs, in text order."""
    other = F.get(least, i + 1)
    pair = (F.when(F.coalesce(_bucket(other) != _bucket(x), F.lit(True)), F.xxhash64(_hash(x)))
            .when(x.bitwiseAND(F.lit(_PLACE)) < other.bitwiseAND(F.lit(_PLACE)),
                  F.xxhash64(_hash(x), _hash(other)))
            .otherwise(F.xxhash64(_hash(other), _hash(x))))
    rest = (1 << (64 - BUCKETS_LOG2)) - 1
    return x.bitwiseAND(F.lit(~rest)).bitwiseOR(pair.bitwiseAND(F.lit(rest)))


def likeness(left: Column, right: Column) -> Column:
    """Share of buckets in which two sketches are equal, from 0 to 1."""
    most = F.greatest(F.size(left), F.size(right))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / most)


def as_text(sketch: Column) -> Column:
    """A sketch as one string of hex digits."""
    return F.lower(F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
