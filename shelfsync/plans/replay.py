"""Replaying the daily sync over many run dates.

Every job here reads the feed *horizons* (see ``operators.feeds``): one pass
over the catalog gives, per feed row, the latest ``since`` at which it is
still listed. A run date R uses ``since`` = midnight of R minus the
look-back, so a row with horizon h is in R's feed exactly when
R <= date(h + look-back). Replaying a month of runs is then a filter, not a
month of full jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.model import (DEFAULT_POLICY, Catalog, StatusPolicy, date_lit,
                             default_since, to_date, ts_lit)
from shelfsync.operators.feeds import ADD, DELETE, feed_horizons
from shelfsync.operators.scope import member_systems
from shelfsync.plans.sync import tenant_operations
from shelfsync.sources.files import FileSystem


def _last_run_date(horizon: F.Column, last: dt.date, lookback_days: int) -> F.Column:
    """The last run date up to ``last`` whose feed still lists the row."""
    return F.when(horizon >= ts_lit(default_since(last, lookback_days)), date_lit(last)) \
        .otherwise(F.date_add(F.to_date(horizon), lookback_days))


def backfill_feeds(catalog: Catalog, tenants: DataFrame, first, last,
                   lookback_days: int = 2, policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(run_date, tenant_id, operation, row_count) for every run date in range."""
    first_d, last_d = to_date(first), to_date(last)
    horizons = feed_horizons(catalog, default_since(first_d, lookback_days), policy=policy)
    counts = (horizons
              .withColumn("last_run", _last_run_date(F.col("horizon"), last_d, lookback_days))
              .filter(F.col("last_run") >= date_lit(first_d))
              .groupBy("tenant_id", "operation", "last_run")
              .agg(F.count(F.lit(1)).alias("n")))
    runs = (tenant_operations(tenants).select("tenant_id", "operation")
            .withColumn("run_date", F.explode(F.sequence(date_lit(first_d), date_lit(last_d)))))
    return (runs.join(counts, ["tenant_id", "operation"], "left")
            .groupBy("run_date", "tenant_id", "operation")
            .agg(F.sum(F.when(F.col("last_run") >= F.col("run_date"), F.col("n"))
                       .otherwise(F.lit(0))).cast("bigint").alias("row_count")))


def lookback_comparison(catalog: Catalog, run_date, lookbacks=(2, 7),
                        policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(tenant_id, lookback_days, add_rows, delete_rows) for each look-back."""
    sinces = {days: default_since(run_date, days) for days in lookbacks}
    horizons = feed_horizons(catalog, min(sinces.values()), policy=policy)
    listed = {days: F.col("horizon") >= ts_lit(since) for days, since in sinces.items()}
    counted = horizons.groupBy("tenant_id").agg(*[
        F.count_if((F.col("operation") == operation) & listed[days]).alias(f"{operation}_{days}")
        for days in listed for operation in (ADD, DELETE)])
    per_lookback = F.explode(F.array(*[
        F.struct(F.lit(days).cast("int").alias("lookback_days"),
                 *[F.coalesce(f"{operation}_{days}", F.lit(0)).cast("bigint").alias(name)
                   for operation, name in ((ADD, "add_rows"), (DELETE, "delete_rows"))])
        for days in listed]))
    return (member_systems(catalog.org_units).join(counted, "tenant_id", "left")
            .select("tenant_id", per_lookback.alias("counts")).select("tenant_id", "counts.*"))


def feed_delta(catalog: Catalog, first_run, second_run, lookback_days: int = 2,
               policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(tenant_id, operation, oclc_number, change) between two runs' feeds."""
    s1 = default_since(first_run, lookback_days)
    s2 = default_since(second_run, lookback_days)
    horizons = feed_horizons(catalog, min(s1, s2), policy=policy)
    in1 = F.col("horizon") >= ts_lit(s1)
    in2 = F.col("horizon") >= ts_lit(s2)
    return (horizons.filter(in1 != in2)
            .select("tenant_id", "operation", "oclc_number",
                    F.when(in2, F.lit("added")).otherwise(F.lit("dropped")).alias("change")))


REGISTERED_SCHEMA = "tenant_id int, oclc_number string, added_on date"
APPLIED_SCHEMA = "run_date date, folder string"


def apply_feed_run(registered: DataFrame, adds: DataFrame, deletes: DataFrame,
                   run_date) -> DataFrame:
    """One run applied to the registered set: upsert ADD rows, then remove DELETE rows."""
    keys = ["tenant_id", "oclc_number"]
    upserted = (registered.join(adds.select(*keys), keys, "left_anti")
                .unionByName(adds.select(*keys).withColumn("added_on", date_lit(run_date))))
    return upserted.join(deletes.select(*keys), keys, "left_anti")


def feed_run_events(horizons: DataFrame, first, last, lookback_days: int = 2) -> DataFrame:
    """(tenant_id, oclc_number, last_add, last_delete) over run dates first..last.

    For each number, the last run date in the range whose ADD feed lists it
    and the last whose DELETE feed lists it (null when none does). Applying
    the runs in order leaves a number registered exactly when its last ADD
    comes after its last DELETE, so these two dates carry the whole replay.
    """
    first_d, last_d = to_date(first), to_date(last)
    last_run = _last_run_date(F.col("horizon"), last_d, lookback_days)
    listed = horizons.withColumn("last_run", F.when(last_run >= date_lit(first_d), last_run))
    return (listed.filter(F.col("last_run").isNotNull())
            .groupBy("tenant_id", "oclc_number")
            .agg(F.max(F.when(F.col("operation") == ADD, F.col("last_run"))).alias("last_add"),
                 F.max(F.when(F.col("operation") == DELETE, F.col("last_run")))
                 .alias("last_delete")))


def fold_feed_runs(registered: DataFrame, events: DataFrame) -> DataFrame:
    """The registered set after applying runs in date order, in one pass.

    Equal to applying ``apply_feed_run`` date by date: a number touched by
    the runs ends registered when its last ADD is later than its last
    DELETE (a run listing it in both removes it), with ``added_on`` that
    ADD's date; untouched numbers keep their row.
    """
    keys = ["tenant_id", "oclc_number"]
    kept = registered.join(events.select(*keys), keys, "left_anti")
    added = (events.filter(F.col("last_add").isNotNull()
                           & (F.col("last_delete").isNull()
                              | (F.col("last_add") > F.col("last_delete"))))
             .select(*keys, F.col("last_add").alias("added_on")))
    return kept.unionByName(added)


def _applied_runs(spark: SparkSession, store: str) -> dict[dt.date, str]:
    """Applied run dates and the folder that holds the set after each stretch of them."""
    path = f"{store}/applied"
    if not FileSystem(spark, store).exists(path):
        return {}
    return {r.run_date: r.folder for r in spark.read.schema(APPLIED_SCHEMA).parquet(path).collect()}


def _record_runs(spark: SparkSession, store: str, days: list[dt.date], folder: str) -> None:
    (spark.createDataFrame([(day, folder) for day in days], APPLIED_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{store}/applied"))


def registered_holdings_merge(spark: SparkSession, catalog: Catalog, first, last,
                              store_dir: str, lookback_days: int = 2,
                              policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """The registered set after the runs of ``first`` to ``last``, kept in a ledger.

    ``<store>/registered`` holds one folder for each stretch of run dates
    applied together, ``<store>/applied`` lists the dates with the folder that
    holds the set after them. A stretch counts once its dates are listed, so a
    run that stopped between the two writes is simply repeated. Dates already
    applied are skipped; new ones must follow the latest. A range that ends
    before the latest applied date returns the set as it was then.
    """
    store = store_dir.rstrip("/")
    first_d, last_d = to_date(first), to_date(last)
    applied = _applied_runs(spark, store)
    latest = max(applied, default=None)
    days = [first_d + dt.timedelta(days=n) for n in range((last_d - first_d).days + 1)]
    todo = [d for d in days if d not in applied]
    if todo and latest is not None and todo[0] < latest:
        raise ValueError(f"run date {todo[0]} comes before the applied {latest}")
    # The newest stored set that holds no later run than the last one asked for.
    ends: dict[str, dt.date] = {}
    for day, folder in applied.items():
        ends[folder] = max(day, ends.get(folder, day))
    stored = max(((end, folder) for folder, end in ends.items() if end <= last_d), default=None)
    current = (spark.read.parquet(f"{store}/registered/{stored[1]}") if stored
               else spark.createDataFrame([], REGISTERED_SCHEMA))
    missing = sorted(d for d in {*applied, *todo}
                     if d <= last_d and (stored is None or d > stored[0]))
    if not missing:
        return current.select("tenant_id", "oclc_number", "added_on")
    horizons = feed_horizons(catalog, default_since(missing[0], lookback_days), policy=policy)
    after = fold_feed_runs(current, feed_run_events(horizons, missing[0], missing[-1],
                                                    lookback_days))
    if not todo:
        return after.select("tenant_id", "oclc_number", "added_on")
    folder = f"{todo[0]}-to-{todo[-1]}-{uuid.uuid4().hex}"
    after.write.parquet(f"{store}/registered/{folder}")
    _record_runs(spark, store, todo, folder)
    return (spark.read.parquet(f"{store}/registered/{folder}")
            .select("tenant_id", "oclc_number", "added_on"))


def holdings_drift(registered: DataFrame, snapshot: DataFrame) -> DataFrame:
    """(tenant_id, oclc_number, drift): 'missing' if held only, 'stale' if registered only."""
    keys = ["tenant_id", "oclc_number"]
    missing = snapshot.select(*keys).join(registered.select(*keys), keys, "left_anti") \
        .withColumn("drift", F.lit("missing"))
    stale = registered.select(*keys).join(snapshot.select(*keys), keys, "left_anti") \
        .withColumn("drift", F.lit("stale"))
    return missing.unionByName(stale)


def holdings_corrections(before: DataFrame, now: DataFrame, adds: DataFrame,
                         deletes: DataFrame) -> DataFrame:
    """(tenant_id, oclc_number, operation): gains and losses that no feed reported.

    ``before`` and ``now`` are the numbers held at an earlier run and today,
    ``adds`` and ``deletes`` the feeds since then. Purged, moved or relinked copies
    change what a member holds without a feed row; these rows make up for it.
    """
    keys = ["tenant_id", "oclc_number"]

    def missed(held: DataFrame, other: DataFrame, feed: DataFrame, operation: str) -> DataFrame:
        return (held.select(*keys).join(other, keys, "left_anti").join(feed, keys, "left_anti")
                .withColumn("operation", F.lit(operation)))

    return missed(now, before, adds, ADD).unionByName(missed(before, now, deletes, DELETE))
