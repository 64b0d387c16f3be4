"""Identity of rows, for joins when ids repeat or are null, and even ranges of ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["_row_a", "_row_b"]


def unused_names(docs: DataFrame, *wanted: str) -> list[str]:
    """The wanted column names, lengthened until ``docs`` has no such column."""
    taken = {name.lower() for name in docs.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        names.append(name)
        taken.add(name.lower())
    return names


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with two hash columns that never are null and name a row.

    Only rows that repeat both doc_id and text share a key.
    """
    return docs.withColumns({
        ROW_KEY[0]: F.xxhash64("doc_id", "text"),
        ROW_KEY[1]: F.xxhash64("text", F.lit("key"), "doc_id")})


def once_per_key(keyed: DataFrame, repeated: DataFrame) -> DataFrame:
    """``keyed`` with one row for each of the ``repeated`` keys.

    Only rows of repeated keys are shuffled to be compared.
    """
    once = keyed.join(repeated, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)
    return keyed.join(repeated, ROW_KEY, "left_anti").unionByName(once)


def range_of(key: Column, starts: list[int]) -> Column:
    """How many of the ascending ``starts`` are at most ``key``; 0 for null."""
    bounds = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    steps = [F.lit(1 << n) for n in reversed(range(len(starts).bit_length()))]
    return F.aggregate(F.array(*steps), F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step - 1) <= key, at + step).otherwise(at))


def range_starts(rows: DataFrame, key: str, size: Column, most: int) -> list[int]:
    """Ascending ids that cut ``rows`` into ranges of at most ``most`` in total size.

    A fuller range is cut again between its own smallest and largest id until
    it holds one id only, so clumped ids and far outliers make no full range.
    The same rows always give the same cuts, a few for each ``most``.
    """
    starts, settled = [0], False
    while not settled:
        found = (rows.filter(F.col(key).isNotNull()).groupBy(range_of(F.col(key), starts))
                 .agg(F.min(key), F.max(key), F.sum(size)).collect())
        cuts, settled = {low for _, low, _, _ in found}, True
        for _, low, high, held in found:
            if held > most and low < high:
                settled = False
                cuts.update(range(low, high + 1, (high - low) // (4 * -(-held // most)) + 1))
        starts = sorted(cuts) or [0]
    return starts
