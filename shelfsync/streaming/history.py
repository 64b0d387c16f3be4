"""The item history as a stream: landing and continuously maintained counts.

Files may arrive in any order, and an overlapping extract may deliver a row
again, always as an identical copy. Every job here

* adds each micro-batch to a partition of its own, without the entries that
  have landed before; repeats share ``recorded_at``, so only that span of the
  landed entries is read,
* keeps its progress in a checkpoint folder, so a stopped job resumes where it
  stopped; a batch that runs again adds only what it had not landed yet,
* keeps counts as additive changes of each batch, computed from the entries
  that the batch landed. A batch that runs again writes its changes anew, and
  the latest finished ones count. Reading a count adds its changes up.

No entry is ever too late, and none is counted twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.model import DEFAULT_POLICY, StatusPolicy, ts_lit
from shelfsync.operators.history import HISTORY_COLUMNS
from shelfsync.sources.catalog import SCHEMAS
from shelfsync.sources.files import FileSystem


def history_stream(spark: SparkSession, source: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the history files under ``source`` with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["item_history"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _unseen(batch: DataFrame, table_dir: str) -> DataFrame:
    """Entries of a batch, each once, that have not landed yet."""
    first, last = batch.agg(F.min("recorded_at"), F.max("recorded_at")).first()
    arrived = F.col("recorded_at")
    span = arrived.isNull() if first is None else (
        arrived.isNull() | arrived.between(F.lit(first), F.lit(last)))
    landed = (batch.sparkSession.read.parquet(table_dir)
              .filter(span).select("history_id"))
    return (batch.select(*HISTORY_COLUMNS).dropDuplicates(["history_id"])
            .join(landed, "history_id", "left_anti").select(*HISTORY_COLUMNS))


def _land(stream: DataFrame, table_dir: str, checkpoint_dir: str,
          after: Callable[[DataFrame, int], None] | None = None) -> None:
    """Land every new entry in ``table_dir``; ``after`` gets what a batch has landed."""
    spark = stream.sparkSession
    # A first, empty partition gives the table its schema.
    (spark.createDataFrame([], SCHEMAS["item_history"]).select(*HISTORY_COLUMNS)
     .write.mode("ignore").parquet(f"{table_dir}/batch_id=-1"))

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{table_dir}/batch_id={batch_id}"
        _unseen(batch, table_dir).write.mode("append").parquet(path)
        if after is not None:
            after(batch.sparkSession.read.parquet(path), batch_id)

    query = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()


def land_history(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Land each distinct history entry once."""
    _land(stream, table_dir, checkpoint_dir)


def landed_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The history entries landed so far."""
    return spark.read.parquet(table_dir).select(*HISTORY_COLUMNS)


def _maintain(stream: DataFrame, changes: Callable[[DataFrame], DataFrame], table_dir: str,
              checkpoint_dir: str) -> None:
    """Land entries and, for each batch, the changes they make to the counts."""
    def write(landed: DataFrame, batch_id: int) -> None:
        changes(landed).write.parquet(
            f"{table_dir}/changes/batch_id={batch_id}/written={time.time_ns():020d}")
    _land(stream, f"{table_dir}/entries", checkpoint_dir, write)


def _changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest finished changes of every batch."""
    root = f"{table_dir}/changes"
    files = FileSystem(spark, root)
    latest = []
    for batch in files.list_names(root):
        done = [name for name in files.list_names(f"{root}/{batch}")
                if files.exists(f"{root}/{batch}/{name}/_SUCCESS")]
        latest += [f"{root}/{batch}/{max(done)}"] if done else []
    return spark.read.parquet(*latest)


def maintain_recovery_events(stream: DataFrame, since, table_dir: str, checkpoint_dir: str,
                             policy: StatusPolicy = DEFAULT_POLICY) -> None:
    """Per item: first exit from a lost status since ``since``, and how many."""
    events = stream.filter(F.col("old_item_status_id").isin(list(policy.lost))
                           & (F.col("changed_at") >= ts_lit(since)))
    _maintain(events, lambda landed: landed.groupBy("item_id").agg(
        F.min("changed_at").alias("first_event_at"), F.count(F.lit(1)).alias("events"),
        F.max("changed_at").alias("last_event_at")), table_dir, checkpoint_dir)


def recovery_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """(item_id, first_event_at, events, last_event_at) as maintained so far.

    Passed to the feeds as ``recent_exits``, it answers the ADD recovery
    test for any since on or after the stream's own, without a history scan.
    """
    return (_changes(spark, table_dir).groupBy("item_id")
            .agg(F.min("first_event_at").alias("first_event_at"),
                 F.sum("events").alias("events"), F.max("last_event_at").alias("last_event_at")))


def maintain_history_windows(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Per day, location and item: changes, updated as rows arrive, late ones too."""
    day = F.to_date("changed_at").alias("day")
    _maintain(stream, lambda landed: landed.groupBy(day, "branch_id", "item_id").agg(
        F.count(F.lit(1)).alias("changes")), table_dir, checkpoint_dir)


def history_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """(window_start, branch_id, changes, items) from the maintained state."""
    current = (_changes(spark, table_dir).groupBy("day", "branch_id", "item_id")
               .agg(F.sum("changes").alias("changes")))
    return (current.groupBy("day", "branch_id")
            .agg(F.sum("changes").cast("bigint").alias("changes"),
                 F.count(F.lit(1)).alias("items"))
            .select(F.col("day").cast("timestamp_ntz").alias("window_start"), "branch_id",
                    "changes", "items"))


def maintain_terminal_transitions(stream: DataFrame, scoped: DataFrame, table_dir: str,
                                  checkpoint_dir: str,
                                  policy: StatusPolicy = DEFAULT_POLICY) -> None:
    """Per tenant, day and item: entries into a terminal status.

    ``scoped`` (item_id, tenant_id) is a static table joined to each batch.
    """
    entering = (policy.is_terminal(F.col("new_item_status_id"))
                & ~policy.is_terminal(F.col("old_item_status_id")))
    owners = scoped.select("item_id", "tenant_id")
    _maintain(stream.filter(entering), lambda landed: (
        landed.join(owners, "item_id")
        .groupBy("tenant_id", F.to_date("changed_at").alias("day"), "item_id")
        .agg(F.count(F.lit(1)).alias("transitions"))), table_dir, checkpoint_dir)


def terminal_transitions(spark: SparkSession, table_dir: str) -> DataFrame:
    current = (_changes(spark, table_dir).groupBy("tenant_id", "day", "item_id")
               .agg(F.sum("transitions").alias("transitions")))
    return (current.groupBy("tenant_id", "day")
            .agg(F.sum("transitions").cast("bigint").alias("transitions"),
                 F.count(F.lit(1)).alias("items")))
