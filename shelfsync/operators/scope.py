"""Which member system each item belongs to.

A member system (tenant) is an org unit at level 2. Only its direct child
units count as its branches: the system's own row, outreach units below a
branch and units without a parent are outside every feed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.joins import broadcast_if_small
from shelfsync.session import reliable_checkpoint

MEMBER_LEVEL = 2
# Upper bound on org units kept in memory on every executor.
MAX_ORG_UNITS = 1_000_000


def member_systems(org_units: DataFrame) -> DataFrame:
    """(tenant_id): org units at the member-system level."""
    return (org_units.filter(F.col("org_level") == MEMBER_LEVEL)
            .select(F.col("org_id").alias("tenant_id")).distinct())


def tenant_branches(org_units: DataFrame,
                    tenant_ids: Iterable[int] | None = None) -> DataFrame:
    """(tenant_id, branch_id): direct children of each member system."""
    systems = member_systems(org_units)
    if tenant_ids is not None:
        systems = systems.filter(F.col("tenant_id").isin(list(tenant_ids)))
    units = org_units.select(F.col("org_id").alias("branch_id"),
                             F.col("parent_org_id").alias("tenant_id"))
    return units.join(systems, "tenant_id", "left_semi").select("tenant_id", "branch_id")


def scoped_items(items: DataFrame, org_units: DataFrame,
                 tenant_ids: Iterable[int] | None = None) -> DataFrame:
    """Every item column plus the owning ``tenant_id``; other items drop.

    The branch map is a dimension of bounded size, so it is broadcast and
    the item table is never shuffled for this step.
    """
    branches = broadcast_if_small(tenant_branches(org_units, tenant_ids), MAX_ORG_UNITS)
    return items.join(branches, "branch_id", "inner")


def scope_items(items: DataFrame, org_units: DataFrame) -> DataFrame:
    """(item_id, tenant_id, title_id, branch_id) for items at a member branch."""
    return scoped_items(items, org_units).select("item_id", "tenant_id", "title_id",
                                                 "branch_id")


def tenant_scope_changes(prior_items: DataFrame, prior_org_units: DataFrame, items: DataFrame,
                         org_units: DataFrame) -> DataFrame:
    """Items that belonged to one member at an earlier run and to another one now.

    Either the item was assigned to another member's branch or its branch moved.
    Each side is scoped by the organization tree of its own time; only narrow
    rows are joined. ``title_id`` is today's.
    """
    before = scope_items(prior_items, prior_org_units).select(
        "item_id", F.col("tenant_id").alias("from_tenant_id"),
        F.col("branch_id").alias("from_branch_id"))
    now = scope_items(items, org_units).select(
        "item_id", "title_id", F.col("tenant_id").alias("to_tenant_id"),
        F.col("branch_id").alias("to_branch_id"))
    return (before.join(now, "item_id")
            .filter(F.col("from_tenant_id") != F.col("to_tenant_id"))
            .select("item_id", "title_id", "from_tenant_id", "to_tenant_id", "from_branch_id",
                    "to_branch_id").distinct())


def excluded_subunit_items(items: DataFrame, org_units: DataFrame) -> DataFrame:
    """Items no feed can see, with the reason their location is out of scope."""
    units = broadcast_if_small(
        org_units.select(F.col("org_id").alias("branch_id"), "parent_org_id"),
        MAX_ORG_UNITS)
    systems = broadcast_if_small(
        member_systems(org_units).select(F.col("tenant_id").alias("parent_org_id"),
                                         F.lit(True).alias("parent_is_member")),
        MAX_ORG_UNITS)
    located = (items.select("item_id", "branch_id")
               .join(units.withColumn("known", F.lit(True)), "branch_id", "left")
               .join(systems, "parent_org_id", "left"))
    reason = (F.when(F.col("known").isNull(), F.lit("unknown_branch"))
              .when(F.col("parent_org_id").isNull(), F.lit("no_parent"))
              .when(F.col("parent_is_member").isNull(), F.lit("not_member_child")))
    return (located.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("item_id", "branch_id", "parent_org_id", "reason"))


def org_descendants(org_units: DataFrame) -> DataFrame:
    """(ancestor_id, descendant_id, depth): the transitive closure of the tree.

    Breadth-first: each round extends the newest pairs by one link and
    keeps only pairs not seen before, so cycles end and every pair keeps
    its shortest depth. Rounds are bounded by the tree's depth; each
    round's result is checkpointed to the shared checkpoint folder so the
    plan does not grow with the number of rounds.
    """
    links = (org_units.filter(F.col("parent_org_id").isNotNull())
             .select(F.col("parent_org_id").alias("via"), F.col("org_id").alias("child"))
             .distinct())
    links = broadcast_if_small(links, MAX_ORG_UNITS)
    seen = reliable_checkpoint(links.select(F.col("via").alias("ancestor_id"),
                                            F.col("child").alias("descendant_id"),
                                            F.lit(1).alias("depth")))
    frontier = seen
    while frontier.limit(1).count() > 0:
        step = reliable_checkpoint(
            frontier.join(links, frontier["descendant_id"] == links["via"])
            .groupBy("ancestor_id", F.col("child").alias("descendant_id"))
            .agg(F.min(F.col("depth") + 1).alias("depth"))
            .join(seen.select("ancestor_id", "descendant_id"),
                  ["ancestor_id", "descendant_id"], "left_anti"))
        seen = reliable_checkpoint(seen.unionByName(step))
        frontier = step
    return seen
