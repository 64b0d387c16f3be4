"""Collection reports per member system: what is held, added, lost and deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.functions.aggregates import distinct_counts
from shelfsync.functions.identifiers import format_number
from shelfsync.model import DEFAULT_POLICY, StatusPolicy, ts_lit
from shelfsync.operators.identifiers import canonical_identifier, normalize_identifiers

DAY_MICROS = 86_400 * 1_000_000


def _active(policy: StatusPolicy) -> F.Column:
    return policy.is_active(F.col("item_status_id"), F.col("record_status_id"))


def _days_between(start: str, end: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(DAY_MICROS)


def held_copies(scoped: DataFrame, titles: DataFrame,
                policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Copies that make a tenant hold a title: own, final, live, title exists."""
    holding = ((F.col("is_ill") == F.lit(False))
               & (F.col("record_status_id") == F.lit(policy.final_record_status))
               & ~policy.is_terminal(F.col("item_status_id")))
    return (scoped.filter(holding).select("tenant_id", "title_id", "item_id")
            .join(titles.select("title_id"), "title_id", "left_semi"))


def held_titles(scoped: DataFrame, titles: DataFrame,
                policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(tenant_id, title_id) held now."""
    return held_copies(scoped, titles, policy).select("tenant_id", "title_id").distinct()


def full_holdings_snapshot(scoped: DataFrame, titles: DataFrame, control_numbers: DataFrame,
                           policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(tenant_id, oclc_number): every number a tenant should be registered for."""
    return (held_titles(scoped, titles, policy)
            .join(canonical_identifier(control_numbers), "title_id")
            .select("tenant_id", format_number(F.col("number")).alias("oclc_number"))
            .distinct())


def _tenant_sets(held: DataFrame) -> DataFrame:
    """(tenants, titles): how many titles are held by exactly each tenant set.

    The set per title is bounded by the number of member systems, and
    collect_set aggregates partially, so a widely held title costs one
    short list per map partition.
    """
    return (held.groupBy("title_id")
            .agg(F.sort_array(F.collect_set("tenant_id")).alias("tenants"))
            .groupBy("tenants").agg(F.count(F.lit(1)).alias("titles")))


def tenant_overlap(held: DataFrame) -> DataFrame:
    """(tenant_a, tenant_b, shared_titles, titles_a, titles_b).

    Pairs are formed from the distinct tenant sets, weighted by how many
    titles share each set, so the work grows with the number of distinct
    sets (bounded by the titles and by the member count), never with
    pairs of titles or items.
    """
    sets = _tenant_sets(held)
    indexed = sets.select("titles", F.posexplode("tenants").alias("pos_a", "tenant_a"),
                          "tenants")
    pairs = (indexed.select("titles", "tenant_a", F.posexplode("tenants")
                            .alias("pos_b", "tenant_b"), "pos_a")
             .filter(F.col("pos_b") > F.col("pos_a")))
    shared = (pairs.groupBy("tenant_a", "tenant_b")
              .agg(F.sum("titles").alias("shared_titles")))
    sizes = held.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("titles"))
    size_a = sizes.select(F.col("tenant_id").alias("tenant_a"),
                          F.col("titles").alias("titles_a"))
    size_b = sizes.select(F.col("tenant_id").alias("tenant_b"),
                          F.col("titles").alias("titles_b"))
    return (shared.join(size_a, "tenant_a").join(size_b, "tenant_b")
            .select("tenant_a", "tenant_b", F.col("shared_titles").cast("bigint"),
                    "titles_a", "titles_b"))


def unique_holdings(scoped: DataFrame, titles: DataFrame,
                    policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(title_id, tenant_id, copies): titles held by exactly one tenant."""
    per_tenant = (held_copies(scoped, titles, policy)
                  .groupBy("title_id", "tenant_id").agg(F.count(F.lit(1)).alias("copies")))
    return (per_tenant.groupBy("title_id")
            .agg(F.count(F.lit(1)).alias("holders"),
                 F.max(F.struct("tenant_id", "copies")).alias("only"))
            .filter(F.col("holders") == 1)
            .select("title_id", F.col("only.tenant_id").alias("tenant_id"),
                    F.col("only.copies").alias("copies")))


def collection_profile(scoped: DataFrame, policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per (tenant_id, material_type_id): items, active, loans, deleted, titles."""
    keys = ["tenant_id", "material_type_id"]
    counts = scoped.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_if(_active(policy)).alias("active_count"),
        F.count_if(F.col("is_ill") == F.lit(True)).alias("ill_count"),
        F.count_if(F.col("record_status_id") == F.lit(policy.deleted_record_status))
        .alias("deleted_count"))
    titles = distinct_counts(scoped, keys, "title_id", "title_count")
    return (counts.join(titles, [counts[k].eqNullSafe(titles[k]) for k in keys], "left")
            .select(*[counts[k] for k in keys], "item_count", "active_count", "ill_count",
                    "deleted_count", F.coalesce("title_count", F.lit(0)).alias("title_count")))


def top_titles_by_copies(scoped: DataFrame, k: int = 10,
                         policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(tenant_id, rank, title_id, copies): each tenant's k most-held titles."""
    copies = (scoped.filter(_active(policy)).groupBy("tenant_id", "title_id")
              .agg(F.count(F.lit(1)).alias("copies")))
    order = Window.partitionBy("tenant_id").orderBy(F.col("copies").desc(), F.col("title_id"))
    return (copies.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("tenant_id", F.col("rank").cast("int"), "title_id", "copies"))


def acquisitions_by_month(firsts: DataFrame) -> DataFrame:
    """(tenant_id, month, new_titles) from the first availability per title."""
    return (firsts.filter(F.col("title_first_at").isNotNull())
            .groupBy("tenant_id", F.trunc(F.to_date("title_first_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_titles")))


def withdrawals_by_month(scoped: DataFrame, policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(tenant_id, month, deleted_items, deleted_titles) by deletion month."""
    deleted = scoped.filter((F.col("record_status_id") == F.lit(policy.deleted_record_status))
                            & F.col("record_status_at").isNotNull())
    month = F.trunc(F.to_date("record_status_at"), "month").alias("month")
    items = deleted.groupBy("tenant_id", month).agg(F.count(F.lit(1)).alias("deleted_items"))
    titles = distinct_counts(deleted, ["tenant_id", month], "title_id", "deleted_titles")
    return (items.join(titles, ["tenant_id", "month"], "left")
            .select("tenant_id", "month", "deleted_items",
                    F.coalesce("deleted_titles", F.lit(0)).alias("deleted_titles")))


def item_lifecycle_durations(scoped: DataFrame,
                             policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per tenant: deleted copies and their mean, min and max life in days."""
    deleted = scoped.filter((F.col("record_status_id") == F.lit(policy.deleted_record_status))
                            & F.col("first_available_at").isNotNull()
                            & F.col("record_status_at").isNotNull())
    life = _days_between("first_available_at", "record_status_at")
    return (deleted.select("tenant_id", life.alias("life")).groupBy("tenant_id")
            .agg(F.count(F.lit(1)).alias("deleted_items"), F.avg("life").alias("mean_days"),
                 F.min("life").alias("min_days"), F.max("life").alias("max_days")))


def dormant_items(scoped: DataFrame, history: DataFrame, cutoff,
                  policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Active copies available before ``cutoff`` and not checked out since."""
    checkouts = (history.filter(F.col("new_item_status_id") == F.lit(policy.checked_out_status))
                 .groupBy("item_id").agg(F.max("changed_at").alias("last_checkout_at")))
    candidates = scoped.filter(_active(policy)
                               & (F.col("first_available_at") < ts_lit(cutoff)))
    return (candidates.select("tenant_id", "item_id", "title_id")
            .join(checkouts, "item_id", "left")
            .filter(F.col("last_checkout_at").isNull()
                    | (F.col("last_checkout_at") < ts_lit(cutoff)))
            .select("tenant_id", "item_id", "title_id", "last_checkout_at"))


def recovery_rate_by_tenant(scoped: DataFrame, history: DataFrame,
                            policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per tenant: items ever lost, those that came back, and the share."""
    lost = list(policy.lost)
    flags = (history.filter(F.col("new_item_status_id").isin(lost)
                            | F.col("old_item_status_id").isin(lost))
             .groupBy("item_id").agg(
                 F.max(F.col("new_item_status_id").isin(lost)).alias("was_lost"),
                 F.max(F.col("old_item_status_id").isin(lost)
                       & F.col("new_item_status_id").isin(list(policy.circulating)))
                 .alias("came_back")))
    per_item = scoped.select("item_id", "tenant_id").join(flags, "item_id")
    return (per_item.groupBy("tenant_id").agg(
        F.count_if(F.col("was_lost")).alias("lost_items"),
        F.count_if(F.col("was_lost") & F.col("came_back")).alias("recovered_items"))
        .filter(F.col("lost_items") > 0)
        .withColumn("rate", F.col("recovered_items") / F.col("lost_items")))


def unmatched_titles(rollup: DataFrame, control_numbers: DataFrame) -> DataFrame:
    """(tenant_id, title_id, active_items): held titles with no valid number."""
    return (rollup.filter(F.col("active") > 0)
            .join(normalize_identifiers(control_numbers).select("title_id"),
                  "title_id", "left_anti")
            .select("tenant_id", "title_id", F.col("active").alias("active_items")))
