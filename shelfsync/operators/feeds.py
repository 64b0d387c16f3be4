"""The ADD and DELETE feeds, for every member system in one pass.

ADD lists, per tenant, the smallest valid number of each title that is new
to the tenant (its first copy became available on or after ``since``) or
that has a copy back in circulation after leaving a lost, missing or
withdrawn status on or after ``since``; only copies that are not loans and
have a final record count, and the title must exist.

DELETE lists every valid number of each title the tenant no longer holds:
no active copy, and either a copy deleted on or after ``since`` or every
copy in a terminal status.

Both feeds read the same per-(tenant, title) rollup, so a consortium run
aggregates the item table once. The *horizon* form below evaluates the
feeds for any number of ``since`` dates from one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.identifiers import format_number
from shelfsync.functions.joins import broadcast_if_small, restrict_to_keys
from shelfsync.model import DEFAULT_POLICY, Catalog, StatusPolicy, ts_lit
from shelfsync.operators.holdings import (deleted_status_column, delete_candidates,
                                          holding_rollup, is_eligible, lost_exit,
                                          recently_lost_items)
from shelfsync.operators.identifiers import canonical_identifier, normalize_identifiers
from shelfsync.operators.scope import scoped_items
from shelfsync.session import reliable_checkpoint

ADD, DELETE = "ADD", "DELETE"
# Largest "recent" side (new copies, recovered items) sent to every executor.
MAX_RECENT_ROWS = 5_000_000
# Horizon of a title that stays in the DELETE feed whatever the date.
FOREVER = dt.datetime(9999, 12, 31, 23, 59, 59)


class FeedInputs:
    """The shared pieces of one run: scoped items, rollup and identifiers."""

    def __init__(self, catalog: Catalog, since, tenant_ids: Iterable[int] | None = None,
                 policy: StatusPolicy = DEFAULT_POLICY, recent_exits: DataFrame | None = None):
        """``recent_exits`` (item_id, last_event_at), when given, replaces the
        history scan of the recovery test; it must cover every exit from a
        lost status since ``since``, as the streamed recovery events do."""
        self.catalog = catalog
        self.since = since
        self.policy = policy
        self.recent_exits = recent_exits
        self.deleted_id = deleted_status_column(catalog.record_statuses, policy)
        self.scoped = scoped_items(catalog.item_records, catalog.org_units, tenant_ids)
        self.rollup = holding_rollup(self.scoped, since, self.deleted_id, policy)

    def persist_rollup(self) -> None:
        """Keep the rollup for reuse within one run; lost blocks are recomputed."""
        self.rollup = self.rollup.persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        self.rollup.unpersist()


def add_titles(inputs: FeedInputs) -> DataFrame:
    """(tenant_id, title_id) that the ADD feed reports, before identifiers."""
    policy, since = inputs.policy, inputs.since
    eligible = inputs.scoped.filter(is_eligible(policy))
    # Some eligible copy is the title's first copy exactly when the earliest
    # eligible availability equals the earliest over all copies, so the new
    # titles come straight from the rollup, with no join back to the items.
    new = (inputs.rollup
           .filter((F.col("eligible_first_at") == F.col("title_first_at"))
                   & (F.col("title_first_at") >= ts_lit(since)))
           .select("tenant_id", "title_id"))
    if inputs.recent_exits is not None:
        exits = (inputs.recent_exits.filter(F.col("last_event_at") >= ts_lit(since))
                 .select("item_id").distinct())
    else:
        exits = recently_lost_items(inputs.catalog.item_history, since, policy)
    # Stored first, so that the history is scanned once for its size and the join.
    lost = broadcast_if_small(reliable_checkpoint(exits), MAX_RECENT_ROWS)
    recovered = (eligible.filter(F.col("item_status_id").isin(list(policy.circulating)))
                 .join(lost, "item_id", "left_semi").select("tenant_id", "title_id"))
    candidates = reliable_checkpoint(new.unionByName(recovered).distinct())
    titles = restrict_to_keys(inputs.catalog.bib_records.select("title_id"), candidates,
                              "title_id", MAX_RECENT_ROWS)
    return candidates.join(titles, "title_id", "left_semi").select("tenant_id", "title_id")


def _feed_rows(titles: DataFrame, numbers: DataFrame) -> DataFrame:
    return (titles.join(numbers, "title_id")
            .select("tenant_id", format_number(F.col("number")).alias("oclc_number"))
            .distinct())


def add_feed_rows(inputs: FeedInputs) -> DataFrame:
    """(tenant_id, oclc_number) of the ADD feed.

    Only the control numbers of candidate titles are parsed and aggregated:
    a daily run's candidates are few, so the identifier table is filtered
    where it is scanned instead of being aggregated whole.
    """
    titles = add_titles(inputs)
    numbers = restrict_to_keys(inputs.catalog.bib_control_numbers, titles, "title_id",
                               MAX_RECENT_ROWS)
    return _feed_rows(titles, canonical_identifier(numbers,
                                                   inputs.policy.add_prefix_case_sensitive))


def delete_feed_rows(inputs: FeedInputs) -> DataFrame:
    """(tenant_id, oclc_number) of the DELETE feed, numbers filtered as for ADD."""
    titles = reliable_checkpoint(delete_candidates(inputs.rollup))
    numbers = restrict_to_keys(inputs.catalog.bib_control_numbers, titles, "title_id",
                               MAX_RECENT_ROWS)
    return _feed_rows(titles, normalize_identifiers(numbers))


def _with_lsn(rows: DataFrame) -> DataFrame:
    return rows.select("tenant_id", F.lit("").alias("lsn"), "oclc_number")


def add_feed(catalog: Catalog, since, tenant_ids=None,
             policy: StatusPolicy = DEFAULT_POLICY,
             recent_exits: DataFrame | None = None) -> DataFrame:
    """(tenant_id, lsn, oclc_number): the ADD feed of every tenant."""
    return _with_lsn(add_feed_rows(FeedInputs(catalog, since, tenant_ids, policy,
                                              recent_exits)))


def delete_feed(catalog: Catalog, since, tenant_ids=None,
                policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(tenant_id, lsn, oclc_number): the DELETE feed of every tenant."""
    return _with_lsn(delete_feed_rows(FeedInputs(catalog, since, tenant_ids, policy)))


def sync_feeds(catalog: Catalog, since, tenant_ids=None,
               policy: StatusPolicy = DEFAULT_POLICY,
               inputs: FeedInputs | None = None,
               operations: Iterable[str] = (ADD, DELETE)) -> DataFrame:
    """(tenant_id, operation, oclc_number): the feeds over one shared rollup.

    Pass ``inputs`` with a persisted rollup to aggregate the items once for
    both feeds (each feed reads different columns of it, so without
    persistence the planner builds it twice).
    """
    inputs = inputs or FeedInputs(catalog, since, tenant_ids, policy)
    makers = {ADD: add_feed_rows, DELETE: delete_feed_rows}
    return reduce(DataFrame.unionByName, [
        makers[operation](inputs).select("tenant_id", F.lit(operation).alias("operation"),
                                         "oclc_number") for operation in sorted(operations)])


def feed_overlap(catalog: Catalog, since, policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(tenant_id, oclc_number) sent in both the ADD and DELETE feed of one run."""
    inputs = FeedInputs(catalog, since, None, policy)
    return add_feed_rows(inputs).join(delete_feed_rows(inputs),
                                      ["tenant_id", "oclc_number"], "inner")


def feed_horizons(catalog: Catalog, earliest_since, tenant_ids=None,
                  policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(tenant_id, operation, oclc_number, horizon) for every ``since`` at once.

    A row is in a feed computed with ``since = S`` exactly when
    ``S <= horizon``. The dates that decide each test do not depend on S:
    a copy counts as new at its own availability date when that date is
    its title's earliest; it counts as recovered up to its latest exit from
    a lost status; a title with nothing active is deleted up to its latest
    deletion, or forever when every copy is terminal. Only horizons on or
    after ``earliest_since`` are returned, and these are exact; the bound
    prunes the history scan, the titles and their identifiers. Replaying a
    month of daily runs therefore costs one pass.
    """
    recent = F.col("horizon") >= ts_lit(earliest_since)
    inputs = FeedInputs(catalog, FOREVER, tenant_ids, policy)
    eligible = inputs.scoped.filter(is_eligible(policy))
    last_lost = broadcast_if_small(reliable_checkpoint(
        catalog.item_history
        .filter(lost_exit(policy) & (F.col("changed_at") >= ts_lit(earliest_since)))
        .groupBy("item_id").agg(F.max("changed_at").alias("last_lost_at"))), MAX_RECENT_ROWS)
    new_h = (inputs.rollup
             .filter(F.col("eligible_first_at") == F.col("title_first_at"))
             .select("tenant_id", "title_id", F.col("title_first_at").alias("horizon"))
             .filter(recent))
    recovered_h = (eligible.filter(F.col("item_status_id").isin(list(policy.circulating)))
                   .join(last_lost, "item_id")
                   .select("tenant_id", "title_id", F.col("last_lost_at").alias("horizon")))
    add_titles_h = reliable_checkpoint(
        new_h.unionByName(recovered_h)
        .groupBy("tenant_id", "title_id").agg(F.max("horizon").alias("horizon")))
    titles = restrict_to_keys(catalog.bib_records.select("title_id"), add_titles_h, "title_id",
                              MAX_RECENT_ROWS)
    add_titles_h = add_titles_h.join(titles, "title_id", "left_semi")
    del_horizon = F.when(
        F.col("active") == 0,
        F.when(F.col("terminal") == F.col("total"), ts_lit(FOREVER))
        .otherwise(F.col("last_deleted_at")))
    del_titles_h = reliable_checkpoint(
        inputs.rollup.select("tenant_id", "title_id", del_horizon.alias("horizon"))
        .filter(recent))

    def numbers(titles: DataFrame) -> DataFrame:
        return restrict_to_keys(catalog.bib_control_numbers, titles, "title_id",
                                MAX_RECENT_ROWS)

    def rows(titles: DataFrame, valid: DataFrame, operation: str) -> DataFrame:
        return (titles.join(valid, "title_id")
                .groupBy("tenant_id",
                         format_number(F.col("number")).alias("oclc_number"))
                .agg(F.max("horizon").alias("horizon"))
                .withColumn("operation", F.lit(operation)))

    smallest = canonical_identifier(numbers(add_titles_h), policy.add_prefix_case_sensitive)
    return (rows(add_titles_h, smallest, ADD)
            .unionByName(rows(del_titles_h, normalize_identifiers(numbers(del_titles_h)), DELETE))
            .select("tenant_id", "operation", "oclc_number", "horizon"))


def feeds_at(horizons: DataFrame, since) -> DataFrame:
    """(tenant_id, operation, oclc_number) of the feeds computed at ``since``."""
    return (horizons.filter(F.col("horizon") >= ts_lit(since))
            .select("tenant_id", "operation", "oclc_number"))


def delete_conflicts(catalog: Catalog, since, policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(tenant_id, oclc_number, held_titles): DELETE rows that hit held titles.

    Feeds are decided per title, so a number shared by a withdrawn title and
    a title the member still holds actively is sent for deletion anyway,
    and the shared catalog drops a holding that is real. ``held_titles``
    counts the member's actively held titles that carry the number.
    """
    inputs = FeedInputs(catalog, since, None, policy)
    held = (inputs.rollup.filter(F.col("active") > 0).select("tenant_id", "title_id")
            .join(normalize_identifiers(catalog.bib_control_numbers), "title_id")
            .select("tenant_id", format_number(F.col("number")).alias("oclc_number"),
                    "title_id"))
    return (delete_feed_rows(inputs).join(held, ["tenant_id", "oclc_number"])
            .groupBy("tenant_id", "oclc_number")
            .agg(F.count_distinct("title_id").alias("held_titles")))
