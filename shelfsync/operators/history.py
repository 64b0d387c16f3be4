"""Reports over the item status-change log.

The log may repeat an entry (overlapping extracts); repeats share a
``history_id`` and are identical. Reports that count rows work on distinct
history ids; reports that take a maximum or test existence need no dedupe.
"Latest row" questions use a maximum over a (time, id, value) struct, which
aggregates partially on the map side instead of sorting a whole item's log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.model import DEFAULT_POLICY, StatusPolicy, ts_lit

HISTORY_COLUMNS = ["history_id", "item_id", "action_id", "old_item_status_id",
                   "new_item_status_id", "branch_id", "changed_at", "recorded_at"]


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per distinct history_id, all columns unchanged."""
    return history.dropDuplicates(["history_id"]).select(*HISTORY_COLUMNS)


def _month(col: str) -> F.Column:
    return F.trunc(F.to_date(F.col(col)), "month")


def status_transition_counts(history: DataFrame) -> DataFrame:
    """(month, old_item_status_id, new_item_status_id, transitions).

    Entries are deduplicated on their id first (a balanced shuffle), then
    counted with partial counts, so a common transition is no hot spot.
    """
    return (dedupe_history(history)
            .groupBy(_month("changed_at").alias("month"), "old_item_status_id",
                     "new_item_status_id")
            .agg(F.count(F.lit(1)).alias("transitions")))


def _latest(history: DataFrame) -> DataFrame:
    """Per item, the row with the latest change, ties to the largest id."""
    return (history.groupBy("item_id")
            .agg(F.max(F.struct("changed_at", "history_id", "new_item_status_id"))
                 .alias("last")))


def status_as_of(history: DataFrame, moment) -> DataFrame:
    """(item_id, status_at, changed_at): each item's status at ``moment``."""
    return (_latest(history.filter(F.col("changed_at") <= ts_lit(moment)))
            .select("item_id", F.col("last.new_item_status_id").alias("status_at"),
                    F.col("last.changed_at").alias("changed_at")))


def status_history_mismatch(items: DataFrame, history: DataFrame) -> DataFrame:
    """Items whose current status differs from the last status in their log."""
    last = _latest(history)
    return (items.select("item_id", "item_status_id").join(last, "item_id")
            .filter(~F.col("item_status_id").eqNullSafe(F.col("last.new_item_status_id")))
            .select("item_id", "item_status_id",
                    F.col("last.new_item_status_id").alias("last_status_id"),
                    F.col("last.changed_at").alias("last_changed_at")))


def lost_recovery_cycles(history: DataFrame, policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Items that came back from a lost status two or more times."""
    cycle = (F.col("old_item_status_id").isin(list(policy.lost))
             & F.col("new_item_status_id").isin(list(policy.circulating)))
    return (history.filter(cycle).groupBy("item_id")
            .agg(F.count_distinct("history_id").alias("cycles"),
                 F.max("changed_at").alias("last_cycle_at"))
            .filter(F.col("cycles") >= 2))


def top_branches_by_activity(history: DataFrame, k: int = 5) -> DataFrame:
    """(month, rank, branch_id, changes): the k busiest locations per month.

    Entries are deduplicated on their id before counting, so a busy
    location is counted with partial counts rather than in one task. The
    rank filter lets Spark keep only k rows per month on each map task
    before the shuffle (a partial window group limit).
    """
    counts = (dedupe_history(history)
              .groupBy(_month("changed_at").alias("month"), "branch_id")
              .agg(F.count(F.lit(1)).alias("changes")))
    order = Window.partitionBy("month").orderBy(F.col("changes").desc(), F.col("branch_id"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "branch_id", "changes"))


def _delay_seconds() -> F.Column:
    """Whole seconds from change to arrival, the fraction cut off."""
    micros = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("recorded_at"))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def late_history_rows(history: DataFrame) -> DataFrame:
    """Per change date with late rows: late and all rows, and the largest delay."""
    late = F.col("recorded_at") > F.col("changed_at") + F.expr("INTERVAL 86400 SECONDS")
    return (dedupe_history(history)
            .groupBy(F.to_date("changed_at").alias("change_date"))
            .agg(F.count_if(late).alias("late_rows"),
                 F.count(F.lit(1)).alias("all_rows"),
                 F.max(F.when(late, _delay_seconds())).alias("max_delay_seconds"))
            .filter(F.col("late_rows") > 0))


def missed_by_lookback(history: DataFrame, lookback_days: int = 2,
                       policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Exits from a lost status that no daily run with the look-back sees.

    The run at midnight D sees rows recorded before D and changed on or
    after D minus the look-back; the first run after a row arrives is the
    midnight ending its arrival date, so a row is missed when it changed
    before that midnight minus the look-back.
    """
    first_run = F.date_add(F.to_date("recorded_at"), 1).cast("timestamp_ntz")
    cutoff = first_run - F.expr(f"INTERVAL {lookback_days} DAYS")
    return (history.filter(F.col("old_item_status_id").isin(list(policy.lost))
                           & (F.col("changed_at") < cutoff))
            .dropDuplicates(["history_id"])
            .select("history_id", "item_id", "changed_at", "recorded_at"))
