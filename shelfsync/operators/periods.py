"""When each member system held each title, rebuilt from the status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions.aggregates import distinct_counts, running_sum
from shelfsync.model import DEFAULT_POLICY, StatusPolicy
from shelfsync.session import reliable_checkpoint

_TITLE = ["tenant_id", "title_id"]


def active_spans(scoped: DataFrame, history: DataFrame,
                 policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(tenant_id, title_id, item_id, start, end): when a copy was active.

    A history entry sets the status until the next one of the item. A copy is
    active in a status that is not terminal, and not after its deletion; ``end``
    is null if that lasts. Copies without a record status, or deleted at an unknown
    time, are left out, as are spans without length.
    """
    deleted = F.col("record_status_id") == F.lit(policy.deleted_record_status)
    copies = scoped.filter(F.col("record_status_id").isNotNull()
                           & ~(deleted & F.col("record_status_at").isNull())).select(
        "item_id", *_TITLE, F.when(deleted, F.col("record_status_at")).alias("deleted_at"))
    order = Window.partitionBy("item_id").orderBy("changed_at", "history_id")
    # Dealt by item once: repeats, the next entry and the copy are all found there.
    entries = (history.select("item_id", "history_id", "changed_at", "new_item_status_id")
               .repartition("item_id").dropDuplicates(["item_id", "history_id"])
               .withColumn("next_at", F.lead("changed_at").over(order))
               .filter(~policy.is_terminal(F.col("new_item_status_id"))))
    return (entries.join(copies, "item_id")
            .select(*_TITLE, "item_id", F.col("changed_at").alias("start"),
                    F.least("next_at", "deleted_at").alias("end"))
            .filter(F.col("end").isNull() | (F.col("start") < F.col("end"))))


def title_holding_periods(scoped: DataFrame, history: DataFrame,
                          policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(tenant_id, title_id, held_from, held_to, copies), touching periods joined.

    A sweep over the moments at which copies become active or stop being so: the
    title is held while the running number of active copies is above zero.
    ``held_to`` is exclusive, and null while the title is still held; ``copies``
    counts the copies active at some time in the period. Sums run month by month,
    so a title with a great many copies is not left to one task.
    """
    spans = reliable_checkpoint(active_spans(scoped, history, policy))
    moment = F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("moment")
    moments = reliable_checkpoint(
        spans.select(*_TITLE, moment).select(*_TITLE, "moment.*").filter(F.col("at").isNotNull())
        .groupBy(*_TITLE, "at").agg(F.sum("change").alias("change")))
    month = F.trunc(F.to_date("at"), "month")
    active = reliable_checkpoint(
        running_sum(moments, _TITLE, "at", month, "change", "active")
        .withColumn("opens", ((F.col("active") > 0) & (F.col("active") == F.col("change"))).cast("int")))
    numbered = reliable_checkpoint(running_sum(active, _TITLE, "at", month, "opens", "period"))
    periods = numbered.groupBy(*_TITLE, "period").agg(
        F.min("at").alias("held_from"), F.max(F.when(F.col("active") == 0, F.col("at"))).alias("held_to"))
    # Every span lies within one period, the one that its start belongs to.
    members = (spans.withColumnRenamed("start", "at")
               .join(numbered.select(*_TITLE, "at", "period"), [*_TITLE, "at"]))
    copies = distinct_counts(members, [*_TITLE, "period"], "item_id", "copies")
    return (periods.join(copies, [*_TITLE, "period"])
            .select(*_TITLE, "held_from", "held_to", "copies"))
