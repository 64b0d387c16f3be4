"""Fast estimates and samples for planning and spot checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsync.model import DEFAULT_POLICY, StatusPolicy, ts_lit
from shelfsync.operators.collection import _days_between, _tenant_sets

# Relative standard deviation of the distinct-count sketch (HyperLogLog++);
# 0.005 keeps hash collisions negligible for a few hundred titles.
SKETCH_RSD = 0.005
# Rank accuracy of the quantile sketch: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_titles(scoped: DataFrame) -> DataFrame:
    """(tenant_id, titles_estimate): distinct titles per tenant by sketch."""
    return (scoped.groupBy("tenant_id")
            .agg(F.approx_count_distinct("title_id", SKETCH_RSD).cast("double")
                 .alias("titles_estimate")))


def approx_daily_distinct_items(history: DataFrame) -> DataFrame:
    """(change_date, items_estimate): distinct items changed per day.

    Days are many and mostly small, where a sketch's hash collisions show
    as whole-item errors, so the count is exact: distinct (day, item)
    pairs first, shuffled on the pair so a busy day spreads over many
    tasks, then one partial count per day and map task.
    """
    pairs = history.select(F.to_date("changed_at").alias("change_date"), "item_id").distinct()
    return (pairs.groupBy("change_date")
            .agg(F.count(F.lit(1)).cast("double").alias("items_estimate")))


def approx_item_age_quantiles(scoped: DataFrame, run_date,
                              policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(tenant_id, p50_days, p90_days) of active copies' ages by sketch."""
    active = scoped.filter(policy.is_active(F.col("item_status_id"), F.col("record_status_id"))
                           & F.col("first_available_at").isNotNull())
    age = _days_between("first_available_at", "run_at")
    ages = active.withColumn("run_at", ts_lit(run_date)).select("tenant_id", age.alias("age"))
    quantiles = F.percentile_approx("age", [0.5, 0.9], QUANTILE_ACCURACY)
    return (ages.groupBy("tenant_id").agg(quantiles.alias("q"))
            .select("tenant_id", F.col("q")[0].alias("p50_days"),
                    F.col("q")[1].alias("p90_days")))


def approx_tenant_similarity(held: DataFrame) -> DataFrame:
    """(tenant_a, tenant_b, jaccard_estimate) for tenants holding titles.

    Computed from the per-title tenant sets: one shuffle of held pairs, the
    same cost as a per-tenant sketch, and no estimation error at all.
    """
    sets = _tenant_sets(held)
    indexed = sets.select("titles", F.posexplode("tenants").alias("pos_a", "tenant_a"),
                          "tenants")
    pairs = (indexed.select("titles", "tenant_a",
                            F.posexplode("tenants").alias("pos_b", "tenant_b"), "pos_a")
             .filter(F.col("pos_b") > F.col("pos_a")))
    shared = pairs.groupBy("tenant_a", "tenant_b").agg(F.sum("titles").alias("shared"))
    sizes = held.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n"))
    a = sizes.select(F.col("tenant_id").alias("tenant_a"), F.col("n").alias("n_a"))
    b = sizes.select(F.col("tenant_id").alias("tenant_b"), F.col("n").alias("n_b"))
    # Pairs with nothing shared still get a row; the tenant list is one
    # row per member system, a small dimension.
    tenants = sizes.select(F.sort_array(F.collect_list("tenant_id")).alias("ids"))
    every_pair = (tenants.select(F.posexplode("ids").alias("pos_a", "tenant_a"), "ids")
                  .select("tenant_a", "pos_a", F.posexplode("ids").alias("pos_b", "tenant_b"))
                  .filter(F.col("pos_b") > F.col("pos_a")).select("tenant_a", "tenant_b"))
    shared_or_zero = (every_pair.join(shared, ["tenant_a", "tenant_b"], "left")
                      .join(a, "tenant_a").join(b, "tenant_b"))
    s = F.coalesce(F.col("shared"), F.lit(0))
    return shared_or_zero.select(
        "tenant_a", "tenant_b",
        (s / (F.col("n_a") + F.col("n_b") - s)).cast("double").alias("jaccard_estimate"))


def feed_audit_sample(feed: DataFrame, k: int = 25, seed: int = 7) -> DataFrame:
    """Exactly min(k, n) rows of each tenant's feed, uniform, repeatable by seed.

    Each row's rank key is a seeded hash of the row itself, so the choice
    does not depend on partitioning or order. The rank filter lets Spark
    keep at most k rows per tenant on each map task before the shuffle.
    """
    key = F.xxhash64(F.lit(seed), "tenant_id", "oclc_number")
    order = Window.partitionBy("tenant_id").orderBy(key, "oclc_number")
    return (feed.withColumn("_pick", F.row_number().over(order))
            .filter(F.col("_pick") <= k).drop("_pick"))
