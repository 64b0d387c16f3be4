"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.session import reliable_checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (both.join(lowest, "src").filter(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = (edges.join(lowest, "src").filter(F.col("dst") != F.col("low"))
             .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return moved.unionByName(lowest.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): every linked node with the smallest node it reaches.

    Alternates large-star and small-star steps, which shorten paths, so the
    rounds grow with the logarithm of the longest chain. A node's neighbours
    are only ever aggregated to their minimum, with partial minimums before
    the shuffle; neighbour lists and node pairs are never built. Rows with a
    null end and loops carry no link.
    """
    edges = reliable_checkpoint(
        links.filter(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("src"), F.least(left, right).alias("dst"))
        .distinct())
    mark = _fingerprint(edges)
    while mark[0]:
        edges = reliable_checkpoint(_small_star(_large_star(edges)))
        before, mark = mark, _fingerprint(edges)
        if mark == before:
            break
    roots = edges.select(F.col("dst").alias("node")).distinct()
    return (edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and hash sum of the distinct edges: equal when no edge moved."""
    return tuple(edges.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
