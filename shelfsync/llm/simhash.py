"""SimHash fingerprints and near-duplicate groups found with BK-trees.

Two fingerprints that differ in at most four of 64 bits agree in at least two
of six blocks. Every pair of blocks therefore names shards of fingerprints
that agree there, and each shard is searched with its own BK-tree. Only links
that join groups leave a shard, never all its pairs.

Defined results: a null or blank text has fingerprint zero and is linked like
any other; repeated rows share a fingerprint and so a group; an empty table
gives an empty result; other columns are kept, and an input column named like
an added one is replaced.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.components import connected_components
from shelfsync.llm.rows import ROW_KEY, once_per_key, with_row_key
from shelfsync.session import reliable_checkpoint

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Start and width of the blocks a fingerprint is cut into.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
# Fingerprints in one tree; a fuller shard is cut into several trees.
TREE_SIZE = 20_000
# Rows that one task searches at a time.
GROUP_ROWS = 200_000
# Pairs of fingerprint and tree node compared at a time.
FRONTIER = 2_000_000


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = (np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1).tolist()
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = ends[min(words, len(ends)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, last)),
                         np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        block = hashes[part:part + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a BIGINT column."""
    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")
    return hashed(text)


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of linked rows; a label is the smallest row of its group."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def tree_groups(tree: np.ndarray, prints: np.ndarray, member: np.ndarray,
                radius: int) -> np.ndarray:
    """Smallest linked row of every row, searching one BK-tree per tree id.

    Members build the trees: a child hangs at its parent by their Hamming
    distance. All rows search the tree of their id. Everything below an edge
    of at most ``radius`` is linked to the edge's upper node, so a row that
    matches a node needs only that node's longer edges within its radius.
    Both steps handle one level of all trees at a time.
    """
    labels = np.arange(len(prints))
    nodes = np.flatnonzero(member)
    _, first = np.unique(tree[nodes], return_index=True)
    roots = nodes[first]
    root_of = roots[np.searchsorted(tree[roots], tree)]
    waiting = np.setdiff1d(nodes, roots)
    above = root_of[waiting]
    edges, children = [], []
    while len(waiting):
        distance = np.bitwise_count(prints[waiting] ^ prints[above]).astype(np.int64)
        close = distance <= radius
        _merge(labels, waiting[close], above[close])
        slot, first, which = np.unique(above * 65 + distance, return_index=True,
                                       return_inverse=True)
        edges.append(slot)
        children.append(waiting[first])
        rest = np.ones(len(waiting), bool)
        rest[first] = False
        above = waiting[first][which][rest]
        waiting = waiting[rest]
    if not edges:
        edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    edge, child = np.concatenate(edges), np.concatenate(children)
    order = np.argsort(edge)
    edge, child = edge[order], child[order]
    everyone = np.arange(len(prints))
    frontier = [(everyone[i:i + GROUP_ROWS], root_of[i:i + GROUP_ROWS])
                for i in range(0, len(prints), GROUP_ROWS)]
    while frontier:
        row, node = frontier.pop()
        distance = np.bitwise_count(prints[row] ^ prints[node]).astype(np.int64)
        close = distance <= radius
        _merge(labels, row[close], node[close])
        low = np.maximum(distance - radius, np.where(close, radius + 1, 0))
        begin = np.searchsorted(edge, node * 65 + low)
        count = np.searchsorted(edge, node * 65 + np.minimum(distance + radius, 64),
                                side="right") - begin
        total = np.cumsum(count)
        cut = 0
        while cut < len(row):
            done = total[cut - 1] if cut else 0
            end = max(cut + 1, int(np.searchsorted(total, done + FRONTIER, side="right")))
            some = count[cut:end]
            if some.any():
                offset = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some)
                frontier.append((np.repeat(row[cut:end], some),
                                 child[np.repeat(begin[cut:end], some) + offset]))
            cut = end
    return labels


def _shards(prints: DataFrame) -> DataFrame:
    """(shard, fingerprint): one row for each pair of blocks."""
    block = [F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << width) - 1))
             for start, width in BLOCKS]
    keys = [F.lit(number << 22).cast("bigint").bitwiseOR(F.shiftleft(block[a], 11))
            .bitwiseOR(block[b])
            for number, (a, b) in enumerate(combinations(range(len(BLOCKS)), 2))]
    return prints.select(F.explode(F.array(*keys)).alias("shard"), "fingerprint")


def _links(prints: DataFrame, rows: int, max_bits: int) -> DataFrame:
    """(fingerprint, other): links that connect all fingerprints within ``max_bits``."""
    shards = _shards(prints)
    sizes = shards.groupBy("shard").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    trees = F.ceil(F.col("size") / TREE_SIZE)
    searched = (shards.join(sizes, "shard")
                .withColumn("home", F.pmod(F.xxhash64("fingerprint"), trees))
                .withColumn("tree", F.explode(F.sequence("home", trees - 1)))
                .select("shard", "tree", "fingerprint",
                        (F.col("home") == F.col("tree")).alias("member")))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        ids = group.groupby(["shard", "tree"], sort=False).ngroup().to_numpy()
        with_tree = np.isin(ids, ids[group["member"].to_numpy()])
        ids, group = ids[with_tree], group[with_tree]
        order = np.argsort(ids, kind="stable")
        values = group["fingerprint"].to_numpy()[order]
        labels = tree_groups(ids[order], values.view(np.uint64), group["member"].to_numpy()[order], max_bits)
        moved = labels != np.arange(len(labels))
        return pd.DataFrame({"fingerprint": values[moved], "other": values[labels[moved]]})

    groups = max(1, rows * 15 // GROUP_ROWS)
    return (searched.groupBy(F.pmod(F.xxhash64("shard", "tree"), F.lit(groups)))
            .applyInPandas(search, "fingerprint bigint, other bigint"))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """(row key, doc_id, fingerprint, group, component_id) for every document.

    ``group`` is the smallest fingerprint reachable over links of at most
    ``max_bits`` (up to 4) differing bits, ``component_id`` the smallest doc_id
    there; it is null if all ids of the group are null.
    """
    hashed = reliable_checkpoint(
        with_row_key(docs).select(*ROW_KEY, "doc_id",
                                  fingerprint(F.col("text"), words).alias("fingerprint")))
    prints = reliable_checkpoint(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = (connected_components(_links(prints, prints.count(), max_bits),
                                   "fingerprint", "other")
              .withColumnRenamed("node", "fingerprint"))
    grouped = (prints.join(linked, "fingerprint", "left")
               .withColumn("group", F.coalesce("component", "fingerprint")))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    members = grouped.select("fingerprint", "group").join(smallest, "group")
    return hashed.join(members, "fingerprint")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """One document of every near-duplicate group, with the columns of ``docs``.

    The document with the smallest doc_id stays (null ids come last). Texts are
    read in place: only the row keys of documents to leave out meet them.
    """
    groups = reliable_checkpoint(near_duplicate_groups(docs, words, max_bits))
    first = (groups.groupBy("group")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_KEY)).alias("first"))
             .select(*[F.col(f"first.{key}") for key in ROW_KEY]))
    others = groups.join(first, ROW_KEY, "left_anti").select(*ROW_KEY).distinct()
    kept = with_row_key(docs).join(others, ROW_KEY, "left_anti")
    repeated = (groups.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("copies"))
                .filter("copies > 1").select(*ROW_KEY))
    return once_per_key(kept, repeated).select(*docs.columns)


def hex_digits(value: Column) -> Column:
    """A BIGINT as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
