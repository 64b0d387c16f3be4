"""Approximate nearest neighbours by inner product, with collision counting.

Vectors are projected onto random lines, and each line keeps them sorted. A
query opens a window around its own place on every line and widens all windows
until it is done. Vectors that fall into enough windows are compared exactly.
One more coordinate gives all vectors the same length, so that the largest
inner product is the smallest distance.

Defined results: vectors that are null, empty, zero or hold a null or
non-finite component take no part; vectors are compared only with vectors of
the same number of components; ties go to the smaller id; a query with fewer
candidates than asked for gets all of them; repeated rows count once; an empty
table gives an empty result; columns other than these two are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEAREST = 20
LINES = 32
# Windows that a vector must fall into, and how a window starts and grows, as
# shares of the spread of a line. A window as wide as a vector's distance holds it
# with a chance of 0.68, so the nearest ones reach 19 of 32 lines, and those twice
# as far away rarely do. Small steps keep the last window from growing past that.
COLLISIONS = 19
FIRST_WINDOW, GROWTH, WINDOWS = 0.5, 1.15, 20
# Vectors and queries that meet in one task.
SHARD_VECTORS = 25_000
BLOCK_QUERIES = 2_500

FOUND = "query_id bigint, vec_id bigint, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
           nearest: int = NEAREST) -> tuple[pd.DataFrame, int]:
    """The best matches of each query among ``vectors``, and how many were compared."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    longest = squares.max()
    lines = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, LINES))
    places = vectors @ lines[:-1] + np.sqrt(longest - squares)[:, None] * lines[-1]
    order = np.argsort(places, axis=0, kind="stable")
    centres = queries @ lines[:-1]
    reach = places.std(axis=0).mean() * FIRST_WINDOW * GROWTH ** np.arange(WINDOWS)
    reach[-1] = np.inf
    edges = np.empty((2, LINES, len(queries), WINDOWS), np.int64)
    for line in range(LINES):
        ordered = places[order[:, line], line]
        edges[0, line] = np.searchsorted(ordered, centres[:, line, None] - reach)
        edges[1, line] = np.searchsorted(ordered, centres[:, line, None] + reach, side="right")
    columns = np.ascontiguousarray(order.T)
    found, compared = [], 0
    for row, query in enumerate(queries):
        hits = np.zeros(len(vectors), np.int64)
        waiting = ids != query_ids[row]
        wanted = min(nearest, int(waiting.sum()))
        # The best so far, with all that tie with the last of them.
        best, scores = np.empty(0, np.int64), np.empty(0)
        low = high = edges[0, :, row, 0]
        for window in range(WINDOWS if wanted else 0):
            wider_low, wider_high = edges[0, :, row, window], edges[1, :, row, window]
            fresh = np.concatenate([part for line in range(LINES) for part in (
                columns[line, wider_low[line]:low[line]],
                columns[line, high[line]:wider_high[line]])])
            low, high = wider_low, wider_high
            hits += np.bincount(fresh, minlength=len(vectors))
            check = np.flatnonzero((hits >= COLLISIONS) & waiting)
            waiting[check] = False
            compared += len(check)
            best = np.concatenate([best, check])
            scores = np.concatenate([scores, np.einsum("ij,j->i", vectors[check], query)])
            if len(best) < wanted:
                continue
            worst = np.partition(scores, len(scores) - wanted)[len(scores) - wanted]
            best, scores = best[scores >= worst], scores[scores >= worst]
            if longest + query @ query - 2 * worst <= reach[window] ** 2:
                break
        order_of_best = np.lexsort((ids[best], -scores))[:nearest]
        found.append((np.full(len(order_of_best), query_ids[row]), ids[best[order_of_best]],
                      scores[order_of_best]))
    columns_found = (np.concatenate(part) for part in zip(*found))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns_found))), compared


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint"))


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): the best matches of every query row.

    Every row of ``vectors`` (vec_id, embedding) is a candidate. Shards of
    vectors meet blocks of queries in separate tasks, and only the best
    matches of each pair go on.
    """
    good = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
        F.size("embedding").alias("length"), is_query.alias("asks"),
        F.xxhash64("vec_id", F.col("embedding").cast("array<double>")).alias("part"))
    total, asking = good.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = -(-total // SHARD_VECTORS) or 1, -(-asking // BLOCK_QUERIES) or 1
    part = F.col("part")
    data = (good.withColumn("shard", F.pmod(part, F.lit(shards)))
            .withColumn("block", F.explode(_numbers(blocks))))
    queries = (good.filter("asks").withColumn("block", F.pmod(part, F.lit(blocks)))
               .withColumn("shard", F.explode(_numbers(shards))))

    def meet(some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if some.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        # Repeated rows share a hash, and so their shard and block.
        some, asked = some.drop_duplicates("part"), asked.drop_duplicates("part")
        found, _ = search(np.stack(some["embedding"]), some["vec_id"].to_numpy(),
                          np.stack(asked["embedding"]), asked["vec_id"].to_numpy(), nearest)
        return found

    keys = ["length", "shard", "block"]
    found = data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(meet, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))
