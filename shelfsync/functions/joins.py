"""Join helpers with a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that is broadcast to every executor.
MAX_BROADCAST_ROWS = 2_000_000



def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows now, counted where they lie."""
    return df.count() <= max_rows


def restrict_to_keys(df: DataFrame, keys: DataFrame, key: str,
                     max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``keys``, filtered before any shuffle.

    When the key set is small it is broadcast and ``df`` is filtered where
    it is scanned, so only matching rows reach later shuffles. A large key
    set leaves ``df`` unchanged; the later join does the filtering.
    """
    wanted = keys.select(key).distinct()
    if is_small(wanted, max_rows):
        return df.join(F.broadcast(wanted), key, "left_semi")
    return df


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The bound is checked each time, so a table that has grown is noticed.
    A larger side is returned unchanged, so the planner falls back
    to a shuffle join (and adaptive execution can still switch at run time).
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
