"""The trie of conversation beginnings: which conversations share their first turns.

Every distinct sequence of first turns is a node. Its members are the
conversations that begin with it. A chat model that keeps the state of shared
beginnings reads each node once, which saves its tokens for all but one member.

Conversations are dealt into shards. A shard holds, for every position and turn,
the set of conversations that have this turn there, as the bits of one number. A
walk from the root intersects the members of a node with these sets; what remains
are the members of a child. Counts and ends of a node are then added up over all
shards. Long conversations are walked in bands of ``BAND`` turns: a hash of all
turns before a band takes the place of the root, so no task needs a whole one.

Defined results: turns are ordered by ``turn`` (null first), role and text; a null
role or text equals an empty one; repeated rows are turns of their own; rows with
a null conv_id belong to no conversation and are left out; a conversation without
turns is a member of the root alone; without any conversation there is no node;
columns other than these four are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
# Turns of a conversation that are walked at a time.
BAND = 64
# Conversations in a shard: the bits of its sets.
SHARD = 4096
# Turns whose places are counted together before they are numbered through.
BLOCK = 1024
_KEY = ["key_a", "key_b"]
_PARENT = ["parent_a", "parent_b"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``position`` from 0, conv_id by conv_id.

    Places are found within blocks of turn numbers first, so that a very long
    conversation is sorted by several tasks.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62)))
    turns = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), block.alias("block"))
    before = (turns.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("count"))
              .withColumn("before", F.sum("count").over(
                  Window.partitionBy("conv_id").orderBy("block")) - F.col("count"))
              .select("conv_id", "block", "before"))
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    return (turns.withColumn("place", F.row_number().over(order) - 1)
            .join(before, ["conv_id", "block"])
            .select("conv_id", (F.col("place") + F.col("before")).alias("position"), "role", "text"))


def _turn_key() -> list[Column]:
    """Two hashes of a turn at its position; combined by XOR they name a beginning."""
    told = [F.col("position"), F.col("role"), F.lit("\n"), F.col("text")]
    return [F.xxhash64(*told), F.xxhash64(F.lit("key"), *reversed(told))]


def _bands(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each band of a conversation: its turns and the key of all before."""
    first, second = _turn_key()
    words = F.size(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    bands = (turns.select("conv_id", "position", F.floor(F.col("position") / BAND).alias("band"),
                          first.alias("a"), second.alias("b"), words.alias("words"))
             .groupBy("conv_id", "band")
             .agg(F.array_sort(F.collect_list(F.struct("position", "a", "b", "words"))).alias("turns"),
                  F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")))
    order = Window.partitionBy("conv_id").orderBy("band")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    empty = (conversations.filter("conv_id is not null").select("conv_id").distinct()
             .join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
             .select("conv_id", *[F.lit(0).cast("bigint").alias(name)
                                  for name in ("band", "enters_a", "enters_b")]))
    return (bands.withColumns({
        "enters_a": F.coalesce(F.bit_xor("a").over(earlier), F.lit(0)),
        "enters_b": F.coalesce(F.bit_xor("b").over(earlier), F.lit(0)),
        "last": F.lead("band").over(order).isNull()}).drop("a", "b")
        .unionByName(empty.withColumn("last", F.lit(True)), allowMissingColumns=True))


def _members(bits: int) -> Iterator[int]:
    """The places of the bits that are set, lowest first."""
    while bits:
        lowest = bits & -bits
        yield lowest.bit_length() - 1
        bits ^= lowest


def walk_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one shard in one band, each with the number and ends of its members.

    ``rows`` are bands of conversations, as ``_bands`` makes them.
    """
    rows = rows.sort_values("conv_id", kind="stable")
    ids, last = rows["conv_id"].tolist(), rows["last"].tolist()
    base = int(rows["band"].iloc[0]) * BAND
    turns = [[] if found is None else [(t["a"], t["b"], t["words"]) for t in found]
             for found in rows["turns"]]
    having: dict[tuple[int, int, int], int] = {}
    ending: dict[int, int] = {}
    waiting: dict[tuple[int, int], int] = {}
    for place, own in enumerate(turns):
        bit = 1 << place
        for at, (a, b, _) in enumerate(own):
            having[at, a, b] = having.get((at, a, b), 0) | bit
        if last[place]:
            ending[len(own)] = ending.get(len(own), 0) | bit
    for place, (a, b) in enumerate(zip(rows["enters_a"].tolist(), rows["enters_b"].tolist())):
        waiting[a, b] = waiting.get((a, b), 0) | 1 << place
    found = []

    def add(depth: int, key: tuple[int, int], parent: tuple[int, int] | None, bits: int,
            words: int) -> None:
        ends = [ids[place] for place in _members(bits & ending.get(depth, 0))]
        found.append((base + depth, *key, *(parent or (None, None)), bits.bit_count(),
                      ids[(bits & -bits).bit_length() - 1], words, ends))

    if base == 0:
        for key, bits in waiting.items():
            add(0, key, None, bits, 0)
    stack = [(0, key, bits) for key, bits in waiting.items()]
    while stack:
        depth, key, bits = stack.pop()
        rest = bits & ~ending.get(depth, 0)
        while rest:
            own = turns[(rest & -rest).bit_length() - 1]
            if depth == len(own):
                # This one goes on in the next band.
                rest &= rest - 1
                continue
            a, b, words = own[depth]
            child = rest & having[depth, a, b]
            rest ^= child
            made = key[0] ^ a, key[1] ^ b
            add(depth + 1, made, key, child, words)
            stack.append((depth + 1, made, child))
    # As objects, whole numbers beside a null keep all their digits.
    return pd.DataFrame(found, dtype=object, columns=["depth", *_KEY, *_PARENT, "n_convs",
                                                      "conv_id", "words", "ends"])


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``saved`` and ``leaves`` summed over all nodes below each.

    In every round a node adds its sums to an ancestor and then looks twice as far
    up, so the rounds grow with the logarithm of the depth.
    """
    sums = reliable_checkpoint(nodes.select(*_KEY, *_PARENT, "saved", "leaves"))
    while sums.filter(F.col(_PARENT[0]).isNotNull()).limit(1).count():
        added = (sums.filter(F.col(_PARENT[0]).isNotNull()).groupBy(*_PARENT)
                 .agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))
                 .withColumnsRenamed(dict(zip(_PARENT, _KEY))))
        higher = sums.select(*[F.col(key).alias(parent) for key, parent in zip(_KEY, _PARENT)],
                             *[F.col(parent).alias(f"next_{parent}") for parent in _PARENT])
        sums = reliable_checkpoint(
            sums.join(added, _KEY, "left").join(higher, _PARENT, "left")
            .select(*_KEY, *[F.col(f"next_{parent}").alias(parent) for parent in _PARENT],
                    (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
                    (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves")))
    return sums.select(*_KEY, "saved", "leaves")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of a conversation, from the empty one on.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name more
    conv_ids, that have no turn. Returns for each node: conv_id, its smallest
    member; depth, its turns; parent_conv_id; n_convs, its members; n_children;
    n_leaves, childless nodes at or below it; saved_tokens, the words that need
    not be read again at or below it; and ends, the members that stop there,
    ascending. Only ``ends`` can be long: it names all copies of a conversation.
    """
    numbered = reliable_checkpoint(numbered_turns(turns))
    bands = reliable_checkpoint(_bands(numbered, numbered if conversations is None else conversations))
    shards = max(1, -(-bands.filter("band = 0").count() // SHARD))
    fields = ("depth bigint, key_a bigint, key_b bigint, parent_a bigint, parent_b bigint, "
              "n_convs bigint, conv_id bigint, words bigint, ends array<bigint>")
    parts = (bands.groupBy("band", F.pmod(F.xxhash64("conv_id"), F.lit(shards)))
             .applyInPandas(walk_shard, fields))
    nodes = reliable_checkpoint(
        parts.groupBy("depth", *_KEY, *_PARENT)
        .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
             F.max("words").alias("words"),
             F.array_sort(F.flatten(F.collect_list("ends"))).alias("ends")))
    shared = F.col("n_convs") > 1
    children = (nodes.filter(F.col(_PARENT[0]).isNotNull()).groupBy(*_PARENT)
                .agg(F.count(F.lit(1)).alias("n_children"), F.count_if(~shared).alias("single"))
                .withColumnsRenamed(dict(zip(_PARENT, _KEY))))
    nodes = nodes.join(children, _KEY, "left").fillna(0, ["n_children", "single"])
    # Below a node with one member lies one leaf, so only shared nodes are summed up.
    below = _subtree_sums(nodes.filter(shared).select(
        *_KEY, *_PARENT, ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("single")).alias("leaves")))
    parents = nodes.filter("n_children > 0").select(
        *[F.col(key).alias(parent) for key, parent in zip(_KEY, _PARENT)],
        F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, _KEY, "left").join(parents, _PARENT, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
                    F.coalesce("saved", F.lit(0)).alias("saved_tokens"), "ends"))
