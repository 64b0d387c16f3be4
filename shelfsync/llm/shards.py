"""Shards of near equal size whose rows are alike in their metadata.

All rows start in one node. A node is cut at the weighted median of the metadata
column in which its rows lie widest apart, and each part is cut again until every
leaf is one shard. A reader that wants one language, source or length then opens
few shards. Only SQL functions are used.

Medians come from weighted counts of at most ``PLACES`` places for each node and
column, so no rows are sorted or moved to find one. Rows at the median's place are
told apart by hashes of their text, and only the copies of a text that repeats too
often by a hash of their row. So equal texts share a shard, unless their copies
together weigh ``WHOLE`` of a shard or more and a cut meets them.

Defined results: null metadata counts as one more value, a null size as 0; rows
that repeat in full stay together; an empty table gives an empty result; other
columns are kept, and an input column named like an added one is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfsync.llm.rows import unused_names
from shelfsync.session import scratch_path

# Places that a metadata column, or a hash, is told apart into.
PLACES = 4096
# Largest share of a shard that the copies of one text may have and surely stay whole.
WHOLE = 0.02


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the shared folder and read again, so each is made once."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _hashed(*columns: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(PLACES)).cast("int")


def _places(rows: DataFrame, dimensions: list[str]) -> Column:
    """The place of a row in each dimension: numbers in order, on a log scale."""
    numeric = [name for name in dimensions if isinstance(rows.schema[name].dataType, NumericType)]
    value = {name: F.col(name).cast("double") for name in numeric}
    finite = {name: F.when(F.abs(column) < float("inf"), column) for name, column in value.items()}
    ends = rows.agg(F.count(F.lit(1)), *[end(finite[name]) for name in numeric
                                         for end in (F.min, F.max)]).first()[1:]
    found = []
    for name in dimensions:
        if name not in numeric:
            found.append(_hashed(F.col(name)))
            continue
        at = 2 * numeric.index(name)
        low, high = ends[at] or 0.0, ends[at + 1] or 0.0
        width = F.log1p(F.lit(high - low)) if high > low else F.lit(1.0)
        share = F.log1p(finite[name] - low) / width
        found.append(F.coalesce(F.floor(share * (PLACES - 1)), F.lit(0)).cast("int"))
    return F.array(*found)


def _together(rows: DataFrame, heavy: float) -> DataFrame:
    """``rows`` with the copies of a text at the place of one of them.

    Texts that weigh ``heavy`` or more are few, by their definition, so they are
    matched in place; no other text has enough copies to burden a task.
    """
    groups = _stored(
        rows.groupBy("same").agg(F.count(F.lit(1)).alias("copies"), F.sum("weight").alias("sum"),
                                 F.min("place").alias("shared"))
        .filter("copies > 1"), "copies").select("same", "shared", (F.col("sum") >= heavy).alias("heavy"))
    few = F.broadcast(groups.filter("heavy").drop("heavy"))
    others = (rows.join(few, "same", "left_anti")
              .join(groups.filter("not heavy").drop("heavy"), "same", "left"))
    return (rows.join(few, "same").withColumn("row_place", _hashed(F.col("row_hash")))
            .unionByName(others.withColumn("row_place", _hashed(F.col("same"))))
            .withColumn("place", F.coalesce("shared", "place")).drop("shared"))


def _cuts(rows: DataFrame, whole: float) -> DataFrame:
    """Where to cut each node that still holds several shards, one row for each.

    A row lies left of the cut if its place in the dimension, then its text's
    place, then its own place is smaller.
    """
    wanted = F.floor(F.col("shards") / 2) / F.col("shards")

    def crossing(counts: DataFrame, group: list[str], by: str, base: Column) -> DataFrame:
        """The value of ``by`` within which the wanted weight is reached."""
        order = Window.partitionBy(*group).orderBy(by)
        return (counts.withColumn("until", base + F.sum("sum").over(order))
                .withColumn("before", F.col("until") - F.col("sum")))

    nodes = rows.filter("shards > 1")
    counts = (nodes.select("node", "shards", F.posexplode("place").alias("dimension", "at"), "weight")
              .groupBy("node", "shards", "dimension", "at").agg(F.sum("weight").alias("sum")))
    whole_node = Window.partitionBy("node", "dimension")
    first = (crossing(counts, ["node", "dimension"], "at", F.lit(0))
             .withColumn("goal", wanted * F.sum("sum").over(whole_node))
             .withColumn("width", F.max("at").over(whole_node) - F.min("at").over(whole_node))
             .filter("until >= goal").groupBy("node", "dimension", "width", "goal")
             .agg(F.min_by(F.struct("at", "before"), "at").alias("cut"))
             .groupBy("node")
             .agg(F.max_by(F.struct("dimension", "goal", "cut"),
                           F.struct("width", -F.col("dimension"))).alias("cut"))
             .select("node", "cut.dimension", "cut.goal", F.col("cut.cut.at").alias("at"),
                     F.col("cut.cut.before").alias("base")))
    inside = (nodes.join(F.broadcast(first), "node")
              .filter(F.get("place", F.col("dimension")) == F.col("at")))
    keys = ["node", "dimension", "goal", "at"]
    second = (crossing(inside.groupBy(*keys, "base", "text_place").agg(F.sum("weight").alias("sum")),
                       keys, "text_place", F.col("base"))
              .filter("until >= goal").groupBy(*keys)
              .agg(F.min_by(F.struct("text_place", "before", "sum"), "text_place").alias("cut"))
              .select(*keys, F.col("cut.text_place").alias("text_at"),
                      F.col("cut.before").alias("base"), F.col("cut.sum").alias("size")))
    inside = (nodes.join(F.broadcast(second.filter(F.col("size") > whole)), "node")
              .filter((F.get("place", F.col("dimension")) == F.col("at"))
                      & (F.col("text_place") == F.col("text_at"))))
    third = (crossing(inside.groupBy("node", "goal", "base", "row_place")
                      .agg(F.sum("weight").alias("sum")), ["node"], "row_place", F.col("base"))
             .filter((F.col("until") + F.col("before")) / 2 >= F.col("goal")).groupBy("node")
             .agg(F.min("row_place").alias("row_at")))
    # A text place that stays whole goes to the side that it leaves more even.
    nearer = F.when(F.col("goal") - F.col("base") > F.col("size") / 2, PLACES).otherwise(0)
    kept_whole = F.when(F.col("size") > whole, PLACES).otherwise(nearer)
    return second.join(third, "node", "left").select(
        "node", "dimension", "at", "text_at", F.coalesce("row_at", kept_whole).alias("row_at"))


def with_shards(docs: DataFrame, size: Column, same: Column, row: Column, dimensions: list[Column],
                shards: int | None = None, shard_bytes: int = 1 << 30) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, a row's place in its shard.

    ``size`` is a row's weight, ``same`` what equal texts share, ``row`` what
    tells rows apart. Without a number of ``shards``, there are as many as
    ``shard_bytes`` asks for. Pass narrow rows: they are written twice.
    """
    names = [name for name in docs.columns if name.lower() not in ("shard", "slot")]
    kept = unused_names(docs, "kept")[0]
    by = [f"dimension_{number}" for number in range(len(dimensions))]
    rows = _stored(docs.select(
        F.struct(*[F.col(f"`{name}`") for name in names]).alias(kept),
        F.coalesce(size.cast("bigint"), F.lit(0)).alias("weight"), F.xxhash64(same).alias("same"),
        _hashed(same, F.lit("text")).alias("text_place"), F.xxhash64(row, same).alias("row_hash"),
        *[column.alias(name) for column, name in zip(dimensions, by)]), "sized")
    total = rows.agg(F.sum("weight")).first()[0] or 0
    shards = shards or max(1, -(-total // shard_bytes))
    whole = WHOLE * total / shards
    # The root is stored with the rows: as a constant, it would leave joins without a key.
    rows = _stored(_together(rows.withColumn("place", _places(rows, by)).drop(*by), max(whole, 1))
                   .withColumns({"node": F.lit(0), "shards": F.lit(shards)}), "placed")
    # A node is named by its first shard. The cuts of a level are fewer than the shards.
    for _ in range((shards - 1).bit_length()):
        cuts = F.broadcast(_stored(_cuts(rows, whole), "cuts"))
        own, cut = F.get("place", F.col("dimension")), F.col("at")
        left = (own < cut) | ((own == cut) & (
            (F.col("text_place") < F.col("text_at"))
            | ((F.col("text_place") == F.col("text_at")) & (F.col("row_place") < F.col("row_at")))))
        half = F.floor(F.col("shards") / 2).cast("int")
        rows = (rows.join(cuts, "node", "left")
                .withColumn("left", F.coalesce(left, F.lit(True)))
                .select(kept, "weight", "place", "text_place", "row_place", "row_hash",
                        F.when(F.col("left"), F.col("node")).otherwise(F.col("node") + half).alias("node"),
                        F.when(F.col("shards") == 1, 1).when(F.col("left"), half)
                        .otherwise(F.col("shards") - half).alias("shards")))
    order = Window.partitionBy("node").orderBy("row_hash")
    return rows.select(f"{kept}.*", F.col("node").alias("shard"),
                       (F.row_number().over(order) - 1).cast("bigint").alias("slot"))
