"""Per-item and per-title building blocks of the ADD and DELETE decisions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.model import DEFAULT_POLICY, StatusPolicy, ts_lit


class AmbiguousStatus(ValueError):
    """More than one record status carries the deleted name."""


def deleted_status_id(record_statuses: DataFrame,
                      policy: StatusPolicy = DEFAULT_POLICY) -> int | None:
    """The record status id named 'Deleted' (any case), or None.

    The lookup table is a fixed vocabulary; at most two rows are fetched to
    tell "one" from "several".
    """
    rows = (record_statuses
            .filter(F.upper(F.col("name")) == policy.deleted_status_name.upper())
            .select("record_status_id").limit(2).collect())
    if len(rows) > 1:
        raise AmbiguousStatus("several record statuses are named "
                              f"{policy.deleted_status_name!r}")
    return rows[0][0] if rows else None


def deleted_status_column(record_statuses: DataFrame,
                          policy: StatusPolicy = DEFAULT_POLICY) -> Column:
    """The same lookup as a lazy scalar subquery, evaluated once per query.

    Null when no status has the name; the query fails when several do.
    """
    return (record_statuses
            .filter(F.upper(F.col("name")) == policy.deleted_status_name.upper())
            .select("record_status_id").scalar())


def deleted_status_lookup(spark, record_statuses: DataFrame,
                          policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row: ``deleted_status_id``, null when no status has that name."""
    return spark.createDataFrame([(deleted_status_id(record_statuses, policy),)],
                                 "deleted_status_id int")


def mark_terminal(items: DataFrame, policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(item_id, is_terminal) for every item."""
    return items.select("item_id",
                        policy.is_terminal(F.col("item_status_id")).alias("is_terminal"))


def _int_lit(value: int | Column | None) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("int")


def holding_rollup(scoped: DataFrame, since: dt.datetime | str,
                   deleted_id: int | Column | None,
                   policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per (tenant_id, title_id): everything both feeds need from the items.

    One aggregation over all of a tenant's items, with partial aggregation
    before the shuffle, so a title with a huge number of copies reduces to
    one row per map partition. Columns: ``title_first_at`` (earliest
    availability, any item), ``eligible_first_at`` (earliest among copies
    that may drive an ADD), ``active``, ``deleted_in_period``,
    ``terminal``, ``total`` and ``last_deleted_at`` (latest deletion time,
    used by the since-free form of the DELETE feed). ``deleted_id`` is the
    deleted record status, as a value or a scalar-subquery column.
    """
    status, record = F.col("item_status_id"), F.col("record_status_id")
    terminal = policy.is_terminal(status)
    deleted = record == _int_lit(deleted_id)
    return (scoped.groupBy("tenant_id", "title_id").agg(
        F.min("first_available_at").alias("title_first_at"),
        F.min(F.when(is_eligible(policy), F.col("first_available_at")))
        .alias("eligible_first_at"),
        F.count_if(record.isNotNull() & (record != _int_lit(deleted_id)) & ~terminal)
        .alias("active"),
        F.count_if(deleted & (F.col("record_status_at") >= ts_lit(since)))
        .alias("deleted_in_period"),
        F.count_if(terminal).alias("terminal"),
        F.count(F.lit(1)).alias("total"),
        F.max(F.when(deleted, F.col("record_status_at"))).alias("last_deleted_at"),
    ))


def title_holding_rollup(scoped: DataFrame, since, deleted_id: int | Column | None,
                         policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    return holding_rollup(scoped, since, deleted_id, policy).select(
        "tenant_id", "title_id", "active", "deleted_in_period", "terminal", "total")


def delete_candidates(rollup: DataFrame) -> DataFrame:
    """Titles no longer held: nothing active, and recently deleted or all terminal."""
    return (rollup.filter((F.col("active") == 0)
                          & ((F.col("deleted_in_period") > 0)
                             | (F.col("terminal") == F.col("total"))))
            .select("tenant_id", "title_id"))


def repeated_terminal_deletes(rollup: DataFrame) -> DataFrame:
    """Titles re-sent only because every copy is terminal."""
    return (rollup.filter((F.col("active") == 0) & (F.col("deleted_in_period") == 0)
                          & (F.col("terminal") == F.col("total")))
            .select("tenant_id", "title_id", "total"))


def first_availability(scoped: DataFrame) -> DataFrame:
    """(tenant_id, title_id, title_first_at) over all of a tenant's copies."""
    return (scoped.groupBy("tenant_id", "title_id")
            .agg(F.min("first_available_at").alias("title_first_at")))


def is_eligible(policy: StatusPolicy = DEFAULT_POLICY) -> Column:
    """Not an inter-library loan, and a final record; a null fails."""
    return ((F.col("is_ill") == F.lit(False))
            & (F.col("record_status_id") == F.lit(policy.final_record_status)))


def eligible_items(scoped: DataFrame, policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    return scoped.filter(is_eligible(policy)).select("item_id", "tenant_id", "title_id")


def lost_exit(policy: StatusPolicy = DEFAULT_POLICY) -> Column:
    """A history row that leaves a lost, missing or withdrawn status."""
    return F.col("old_item_status_id").isin(list(policy.lost))


def recently_lost_items(history: DataFrame, since,
                        policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(item_id) of items that left a lost status on or after ``since``.

    Both tests apply to the same row, and both reach the parquet scan.
    """
    return (history.filter(lost_exit(policy) & (F.col("changed_at") >= ts_lit(since)))
            .select("item_id").distinct())


def recent_lost_flag(history: DataFrame, since,
                     policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(item_id, recently_lost) for every item in the history."""
    hit = lost_exit(policy) & (F.col("changed_at") >= ts_lit(since))
    return (history.groupBy("item_id")
            .agg(F.coalesce(F.max(hit), F.lit(False)).alias("recently_lost")))


def history_count(history: DataFrame) -> DataFrame:
    """(item_id, history_count): distinct history entries per item."""
    return (history.groupBy("item_id")
            .agg(F.count_distinct("history_id").alias("history_count")))


def new_title_items(scoped: DataFrame, firsts: DataFrame, since) -> DataFrame:
    """Items that are a tenant's first copy of a title, available since ``since``."""
    fresh = scoped.filter(F.col("first_available_at") >= ts_lit(since))
    return (fresh.join(firsts, ["tenant_id", "title_id"])
            .filter(F.col("first_available_at") == F.col("title_first_at"))
            .select("item_id", "tenant_id", "title_id", "first_available_at"))


def recovered_items(scoped: DataFrame, recent_lost: DataFrame,
                    policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Circulating items that left a lost status since the date."""
    return (scoped.filter(F.col("item_status_id").isin(list(policy.circulating)))
            .join(recent_lost, "item_id", "left_semi")
            .select("item_id", "tenant_id", "title_id"))
