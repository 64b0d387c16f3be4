"""The retained item table: every copy ever seen, purged ones kept as deleted.

A circulation system purges deleted copies after a while. The DELETE feed needs
them, so each new extract is merged into a table that keeps them. Every merge
writes a whole new version into a folder of its own; only then the small file
``CURRENT`` is replaced, in one step, to name it. A merge that stops at any point
leaves the earlier version in use, and repeating it is safe. One merge runs at a
time. Earlier versions stay until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.model import DEFAULT_POLICY, StatusPolicy, to_date, ts_lit
from shelfsync.sources.catalog import SCHEMAS
from shelfsync.sources.files import FileSystem

ITEM_COLUMNS = SCHEMAS["prior_items"].fieldNames()
CURRENT = "CURRENT"


def merge_items(retained: DataFrame, extract: DataFrame, run_date,
                policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per item of either table.

    An item of the extract is taken from there whole. One that only the retained
    table has was purged: unless it was deleted before, it counts as deleted at
    midnight of the run date. Merging the same extract again changes nothing.
    """
    fresh = extract.select(*ITEM_COLUMNS)
    purged = retained.select(*ITEM_COLUMNS).join(fresh.select("item_id"), "item_id", "left_anti")
    deleted = F.lit(policy.deleted_record_status)
    known = F.col("record_status_id").eqNullSafe(deleted)
    return fresh.unionByName(purged.withColumns({
        "record_status_id": deleted.cast("int"),
        "record_status_at": F.when(known, F.col("record_status_at"))
                             .otherwise(ts_lit(to_date(run_date)))}))


def retained_items(spark: SparkSession, store: str) -> DataFrame | None:
    """The current version of the retained table, or None before the first merge."""
    files = FileSystem(spark, store)
    pointer = f"{store.rstrip('/')}/{CURRENT}"
    if not files.exists(pointer):
        return None
    return (spark.read.schema(SCHEMAS["prior_items"])
            .parquet(f"{store.rstrip('/')}/{files.read_text(pointer).strip()}"))


def merge_into_store(spark: SparkSession, store: str, extract: DataFrame, run_date,
                     first: DataFrame | None = None,
                     policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Merge an extract into the retained table below ``store``; returns the result.

    ``first`` is the retained table to start from while the store has none.
    """
    store = store.rstrip("/")
    retained = retained_items(spark, store)
    if retained is None:
        retained = first if first is not None else extract.limit(0)
    version = f"version-{to_date(run_date):%Y%m%d}-{uuid.uuid4().hex}"
    merge_items(retained, extract, run_date, policy).write.parquet(f"{store}/{version}")
    FileSystem(spark, store).write_text(f"{store}/{CURRENT}", version)
    return retained_items(spark, store)
