"""Aggregations that stay balanced when one group holds most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_counts(df: DataFrame, keys: list, column: str, name: str) -> DataFrame:
    """(keys..., name): distinct values of ``column`` per group, skew-safe.

    ``count(distinct)`` with grouping keys shuffles on the keys alone, so a
    group holding a third of the rows sends all its distinct values to one
    task. Here the distinct (keys, value) pairs are shuffled on the whole
    pair first, then counted per group with partial counts, so no task sees
    more than its share of values. Null values are not counted.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    pairs = (df.select(*key_cols, F.col(column).alias("_value"))
             .filter(F.col("_value").isNotNull()).distinct())
    names = pairs.columns[:-1]
    return pairs.groupBy(*names).agg(F.count(F.lit(1)).alias(name))


def running_sum(df: DataFrame, keys: list[str], order: str, piece: Column, value: str,
                name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` in a row's group up to the row.

    ``piece`` cuts a group into stretches of ``order``, so that a group with very
    many rows is summed by several tasks: each stretch on its own, then the sums
    of all stretches before it. ``df`` is read twice; checkpoint it first.
    """
    df = df.withColumn("_piece", piece)
    before = (df.groupBy(*keys, "_piece").agg(F.sum(value).alias("_sum"))
              .withColumn("_before", F.sum("_sum").over(
                  Window.partitionBy(*keys).orderBy("_piece")) - F.col("_sum")).drop("_sum"))
    within = Window.partitionBy(*keys, "_piece").orderBy(order)
    return (df.join(before, [*keys, "_piece"])
            .withColumn(name, F.sum(value).over(within) + F.col("_before"))
            .drop("_piece", "_before"))
