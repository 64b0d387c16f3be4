"""The consortium sync: both feeds for every member, their files and a manifest.

A run computes the ADD and DELETE feeds of all valid tenants in one Spark
job, writes one file per enabled tenant and operation (a header-only file
when the feed is empty), and writes a manifest of what each file holds and
whether it is ready to deliver. Files are written before the manifest and
each file is moved into place whole, so a stopped run can be resumed and a
same-day rerun replaces the same files.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsync.model import (DEFAULT_POLICY, Catalog, StatusPolicy, date_lit, default_since,
                             run_stamp, to_datetime, ts_lit)
from shelfsync.operators.feeds import ADD, DELETE, FeedInputs, feed_horizons, sync_feeds
from shelfsync.operators.identifiers import invalid_identifiers
from shelfsync.plans.custom import run_feed_query
from shelfsync.session import reliable_checkpoint, scratch_path
from shelfsync.sources.files import (STAGING_PREFIX, FileSystem, csv_line,
                                     write_named_text_files)
from shelfsync.sources.settings import load_tenants, present, rejected_settings

FEED_HEADER = "LSN,OCLC_Number"
FILE_SUFFIX = {ADD: "NewOCLCRecords.csv", DELETE: "DeleteOCLCRecords.csv"}
# A feed that was never delivered starts here.
FIRST_LOAD = dt.datetime(2005, 1, 1)
# Files that the rejects of a run are spread over.
REJECT_FILES = 4
MANIFEST_SCHEMA = ("tenant_id int, operation string, file_name string, "
                   "destination_path string, row_count bigint, status string")


class DuplicateFileName(ValueError):
    """Two enabled operations would write the same feed file."""


def _operations(tenants: DataFrame) -> DataFrame:
    """Each tenant row once per enabled operation, tenant columns carried along."""
    ops = F.explode(F.array(
        F.struct(F.lit(ADD).alias("operation"), F.col("add_collection_id").alias("collection_id")),
        F.struct(F.lit(DELETE).alias("operation"),
                 F.col("delete_collection_id").alias("collection_id")))).alias("op")
    return (tenants.select("*", ops).select("*", "op.operation", "op.collection_id").drop("op")
            .filter(present(F.col("collection_id"))))


def tenant_operations(tenants: DataFrame) -> DataFrame:
    """(tenant_id, operation, collection_id) for each enabled feed."""
    return _operations(tenants).select("tenant_id", "operation", "collection_id")


def _with_file_names(ops: DataFrame, run_date) -> DataFrame:
    suffix = F.when(F.col("operation") == ADD, F.lit(FILE_SUFFIX[ADD])) \
        .otherwise(F.lit(FILE_SUFFIX[DELETE]))
    name = F.concat_ws(".", "collection_id", "filename_prefix", F.lit(run_stamp(run_date)),
                       suffix)
    directory = F.col("remote_dir")
    destination = F.when(directory.isNotNull(), F.concat(
        directory, F.when(directory.endswith("/"), F.lit("")).otherwise(F.lit("/")), name))
    return ops.withColumn("file_name", name).withColumn("destination_path", destination)


def file_names(tenants: DataFrame, run_date) -> DataFrame:
    """(tenant_id, operation, file_name, destination_path) per enabled feed.

    A projection of the tenant rows: no join, so planning a run's files
    costs no shuffle beyond loading the tenants.
    """
    return _with_file_names(_operations(tenants), run_date).select(
        "tenant_id", "operation", "file_name", "destination_path")


def check_unique_file_names(names: DataFrame) -> None:
    """Fail when two enabled operations map to one file name."""
    clashes = (names.groupBy("file_name").count().filter(F.col("count") > 1)
               .select("file_name").limit(5).collect())
    if clashes:
        raise DuplicateFileName(", ".join(r.file_name for r in clashes))


def feed_row_counts(tenants: DataFrame, feeds: DataFrame) -> DataFrame:
    """(tenant_id, operation, row_count) per enabled feed, zero included."""
    counts = feeds.groupBy("tenant_id", "operation").agg(F.count(F.lit(1)).alias("row_count"))
    return (tenant_operations(tenants).select("tenant_id", "operation")
            .join(counts, ["tenant_id", "operation"], "left")
            .select("tenant_id", "operation",
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")))


def delivery_status(deliver: bool = True) -> F.Column:
    """First match wins: disabled, no_destination, empty, ready."""
    no_destination = ((F.col("has_credentials") == F.lit(False))
                      | ~present(F.col("remote_dir")))
    status = (F.when(no_destination, F.lit("no_destination"))
              .when(F.col("row_count") == 0, F.lit("empty"))
              .otherwise(F.lit("ready")))
    return F.lit("disabled") if not deliver else status


def delivery_manifest(tenants: DataFrame, feeds: DataFrame, run_date,
                      deliver: bool = True) -> DataFrame:
    """The manifest rows of a run, computed without writing any file.

    Two operations with one file name fail it, as they fail the run.
    """
    check_unique_file_names(file_names(tenants, run_date))
    counts = feeds.groupBy("tenant_id", "operation").agg(F.count(F.lit(1)).alias("n"))
    return (_with_file_names(_operations(tenants), run_date)
            .join(counts, ["tenant_id", "operation"], "left")
            .withColumn("row_count", F.coalesce("n", F.lit(0)).cast("bigint"))
            .select("tenant_id", "operation", "file_name", "destination_path", "row_count",
                    delivery_status(deliver).alias("status")))


def feed_lines(feeds: DataFrame, names: DataFrame) -> DataFrame:
    """(file_id, line_no, line): header, then feed numbers in binary order.

    ``names`` is (file_id, tenant_id, operation), one row per file. The
    header row makes every file present, also when its feed is empty.
    """
    rows = (feeds.join(names, ["tenant_id", "operation"])
            .select("file_id", F.lit(1).alias("kind"), F.col("oclc_number").alias("value")))
    headers = names.select("file_id", F.lit(0).alias("kind"), F.lit("").alias("value"))
    order = Window.partitionBy("file_id").orderBy("kind", "value")
    return (rows.unionByName(headers)
            .select("file_id", F.row_number().over(order).alias("line_no"),
                    F.when(F.col("kind") == 0, F.lit(FEED_HEADER))
                    .otherwise(F.concat(F.lit(","), F.col("value"))).alias("line")))


@dataclass
class SyncResult:
    """What a run wrote: the manifest rows and every file's lines.

    ``leftovers`` names what a resumed run found in its folder and didn't write.
    """

    manifest: DataFrame
    lines: DataFrame
    manifest_file: str
    leftovers: tuple[str, ...] = ()


def manifest_file_name(run_date, tenant_id: int | None = None) -> str:
    scope = "" if tenant_id is None else f".tenant-{tenant_id}"
    return f"manifest.{run_stamp(run_date)}{scope}.json"


def replaced_lines(spark: SparkSession, catalog: Catalog, query: str,
                   files: list[tuple[int, int]], since) -> DataFrame:
    """(file_id, line_no, line) of one operation's files from a replacement query.

    ``files`` is (file_id, tenant_id). A query that names ``:tenant_id`` runs once
    for each tenant. One that does not must return a column ``tenant_id``; it runs
    once for all, and each tenant's file gets its rows without that column. Lines
    keep the query's order.
    """
    if ":tenant_id" in query:
        results = [(run_feed_query(spark, catalog, query, tenant, since)
                    .select(F.lit(file_id).alias("file_id"), "*"), [file_id])
                   for file_id, tenant in files]
    else:
        ids = F.broadcast(spark.createDataFrame(files, "file_id int, tenant_id int"))
        numbered = (run_feed_query(spark, catalog, query, None, since)
                    .withColumn("file_order", F.monotonically_increasing_id())
                    .join(ids, "tenant_id").drop("tenant_id"))
        results = [(numbered.select("file_id", *[c for c in numbered.columns if c != "file_id"]),
                    [file_id for file_id, _ in files])]
    parts = []
    for result, file_ids in results:
        own = "file_order" in result.columns
        place = F.col("file_order") if own else F.monotonically_increasing_id()
        columns = [name for name in result.columns[1:] if name != "file_order"]
        parts.append(result.select("file_id", (place + 1).alias("place"),
                                   csv_line(*columns).alias("line")))
        parts.append(spark.createDataFrame([(n, 0, ",".join(columns)) for n in file_ids],
                                           "file_id int, place bigint, line string"))
    lines = reduce(DataFrame.unionByName, parts)
    order = Window.partitionBy("file_id").orderBy("place")
    return lines.select("file_id", F.row_number().over(order).alias("line_no"), "line")


def consortium_sync(spark: SparkSession, catalog: Catalog, since, run_date, out_dir: str,
                    tenant_id: int | None = None, deliver: bool = True,
                    policy: StatusPolicy = DEFAULT_POLICY,
                    queries: dict[str, str] | None = None,
                    feeds: DataFrame | None = None) -> SyncResult:
    """Run the sync for all valid tenants, or for one, and write its files.

    The tenant list is bounded by the settings file, so it is collected to
    plan the file names; the feeds themselves never leave the executors.
    ``since`` loses its time of day. ``queries`` replaces the feed of an operation
    ('ADD' or 'DELETE') by the result of a query text (see ``plans.custom``),
    whatever its columns; ``feeds`` (tenant_id, operation, oclc_number) replaces the
    standard feeds by rows computed elsewhere. Settings entries and identifiers that a run for all
    tenants passes over are written beside the feed files, before the manifest.
    """
    out, queries = out_dir.rstrip("/"), queries or {}
    start = to_datetime(since)
    since = dt.datetime(start.year, start.month, start.day)
    tenants = load_tenants(catalog.member_settings)
    if tenant_id is not None:
        tenants = tenants.filter(F.col("tenant_id") == F.lit(tenant_id))
    info = (_with_file_names(_operations(tenants), run_date)
            .select("tenant_id", "operation", "file_name", "destination_path",
                    "has_credentials", "remote_dir").collect())
    info.sort(key=lambda r: (r.tenant_id, r.operation))
    seen = Counter(r.file_name for r in info)
    clashes = sorted(name for name, n in seen.items() if n > 1)
    if clashes:
        raise DuplicateFileName(", ".join(clashes[:5]))
    lines, counts = _run_lines(spark, catalog, since, info, queries, feeds, policy)
    write_named_text_files(spark, lines, {i: r.file_name for i, r in enumerate(info)}, out)
    manifest_rows = []
    for i, r in enumerate(info):
        row_count = counts.get(i, 0)
        # The same rule as delivery_status, on the collected (bounded) rows.
        if not deliver:
            status = "disabled"
        elif r.has_credentials is False or not r.remote_dir:
            status = "no_destination"
        elif row_count == 0:
            status = "empty"
        else:
            status = "ready"
        manifest_rows.append((r.tenant_id, r.operation, r.file_name, r.destination_path,
                              row_count, status))
    manifest = spark.createDataFrame(manifest_rows, MANIFEST_SCHEMA)
    if manifest_rows:
        # With no enabled feed (no valid tenant, or an unknown one) nothing
        # is written at all.
        if tenant_id is None:
            _write_rejects(spark, catalog, out, run_stamp(run_date))
        _write_manifest(spark, manifest_rows, out, manifest_file_name(run_date, tenant_id))
    named = lines.join(F.broadcast(spark.createDataFrame(
        [(i, r.file_name) for i, r in enumerate(info)], "file_id int, file_name string")),
        "file_id").select("file_name", F.col("line_no").cast("int"), "line")
    return SyncResult(manifest, named, f"{out}/{manifest_file_name(run_date, tenant_id)}")


def _run_lines(spark: SparkSession, catalog: Catalog, since, info: list, queries: dict[str, str],
               feeds: DataFrame | None, policy: StatusPolicy) -> tuple[DataFrame, dict[int, int]]:
    """(file_id, line_no, line) of every file, stored once, and each file's row count."""
    if not info:
        return spark.createDataFrame([], "file_id int, line_no int, line string"), {}
    parts = []
    standard = [(i, r.tenant_id, r.operation) for i, r in enumerate(info)
                if r.operation not in queries]
    for operation, query in queries.items():
        files = [(i, r.tenant_id) for i, r in enumerate(info) if r.operation == operation]
        if files:
            parts.append(replaced_lines(spark, catalog, query, files, since))
    inputs = FeedInputs(catalog, since, sorted({tenant for _, tenant, _ in standard}), policy)
    path = scratch_path(spark, "feed-lines")
    inputs.persist_rollup()
    try:
        if standard:
            if feeds is None:
                feeds = sync_feeds(catalog, since, inputs=inputs,
                                   operations={operation for *_, operation in standard})
            plan = spark.createDataFrame(standard, "file_id int, tenant_id int, operation string")
            parts.append(feed_lines(feeds, F.broadcast(plan)))
        reduce(DataFrame.unionByName, parts).write.parquet(path)
    finally:
        inputs.release()
    lines = spark.read.parquet(path)
    counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n")).collect()
    return lines, {r.file_id: r.n - 1 for r in counts}


MANIFEST_FIELDS = ["tenant_id", "operation", "file_name", "destination_path", "row_count",
                   "status"]


def reject_report(settings: DataFrame, control_numbers: DataFrame) -> DataFrame:
    """(kind, key, value, reason): settings entries and control numbers passed over."""
    numbers = invalid_identifiers(control_numbers).select(
        F.lit("identifier").alias("kind"), F.col("title_id").cast("string").alias("key"),
        F.col("control_number").alias("value"),
        F.lit("prefixed control number is not a whole number that fits BIGINT")
        .alias("reason"))
    return rejected_settings(settings).unionByName(numbers)


def _write_rejects(spark: SparkSession, catalog: Catalog, out_dir: str, stamp: str) -> None:
    """One JSON object per reject; the report holds no credentials.

    Rejects grow with the catalog, so they are dealt to ``REJECT_FILES`` files by a
    hash. A rerun replaces each of them.
    """
    rejects = reject_report(catalog.member_settings, catalog.bib_control_numbers)
    fields = rejects.columns
    number = F.pmod(F.xxhash64(*fields), F.lit(REJECT_FILES)).cast("int")
    order = Window.partitionBy("file_id").orderBy("line")
    lines = rejects.select(number.alias("file_id"), F.to_json(F.struct(*fields)).alias("line"))
    # A blank first line keeps each file present; JSON readers pass over it.
    every = spark.range(REJECT_FILES).select(F.col("id").cast("int").alias("file_id"),
                                             F.lit("").alias("line"))
    write_named_text_files(
        spark, lines.unionByName(every).withColumn("line_no", F.row_number().over(order)),
        {n: f"rejects.{stamp}.{n}.json" for n in range(REJECT_FILES)}, out_dir)


def _write_manifest(spark: SparkSession, rows: list[tuple], out_dir: str, name: str) -> None:
    """One JSON object per manifest row, written last and moved into place whole."""
    texts = [json.dumps(dict(zip(MANIFEST_FIELDS, row)), ensure_ascii=False) for row in rows]
    lines = spark.createDataFrame([(0, n + 1, text) for n, text in enumerate(texts)],
                                  "file_id int, line_no int, line string")
    write_named_text_files(spark, lines, {0: name}, out_dir)


def initial_sync(spark: SparkSession, catalog: Catalog, tenant_id: int, since, run_date,
                 out_dir: str, policy: StatusPolicy = DEFAULT_POLICY) -> SyncResult:
    """Onboard one tenant: the consortium run for that tenant only.

    Only that tenant's items are scanned past the branch filter, and only its
    files are written.
    """
    return consortium_sync(spark, catalog, since, run_date, out_dir, tenant_id=tenant_id,
                           policy=policy)


def scheduled_sync(spark: SparkSession, catalog: Catalog, run_at, out_dir: str,
                   lookback_days: int = 2, policy: StatusPolicy = DEFAULT_POLICY):
    """The scheduled run: derive ``since`` from the run time, then sync.

    Returns the result and the derived ``since``.
    """
    since = default_since(run_at, lookback_days)
    result = consortium_sync(spark, catalog, since, to_datetime(run_at).date(), out_dir,
                             policy=policy)
    return result, since


def catch_up_dates(operations: DataFrame, deliveries: DataFrame, run_date) -> DataFrame:
    """(tenant_id, operation, since_at): how far back each feed file must reach.

    ``deliveries`` logs (tenant_id, operation, run_date) of files that reached the
    shared catalog. A feed goes on where its latest delivered run before this one
    ended, one day before that run's date; without one it is a first full load.
    """
    latest = (deliveries.filter(F.col("run_date") < date_lit(run_date))
              .groupBy("tenant_id", "operation").agg(F.max("run_date").alias("delivered")))
    since = F.date_sub("delivered", 1).cast("timestamp_ntz")
    return (operations.select("tenant_id", "operation")
            .join(latest, ["tenant_id", "operation"], "left")
            .select("tenant_id", "operation", F.coalesce(since, ts_lit(FIRST_LOAD)).alias("since_at")))


def catch_up_sync(spark: SparkSession, catalog: Catalog, deliveries: DataFrame, run_date,
                  out_dir: str, policy: StatusPolicy = DEFAULT_POLICY) -> SyncResult:
    """One run in which every feed file reaches back to that feed's last delivery.

    All dates are answered from one pass (see ``operators.feeds.feed_horizons``).
    The manifest also has each row's ``since_at``.
    """
    dates = reliable_checkpoint(catch_up_dates(
        tenant_operations(load_tenants(catalog.member_settings)), deliveries, run_date))
    earliest = dates.agg(F.min("since_at")).first()[0] or to_datetime(run_date)
    # The dates are as few as the feed files.
    due = (feed_horizons(catalog, earliest, policy=policy)
           .join(F.broadcast(dates), ["tenant_id", "operation"])
           .filter(F.col("horizon") >= F.col("since_at"))
           .select("tenant_id", "operation", "oclc_number"))
    result = consortium_sync(spark, catalog, earliest, run_date, out_dir, policy=policy, feeds=due)
    manifest = result.manifest.join(dates, ["tenant_id", "operation"]).select(
        "tenant_id", "operation", "since_at", "file_name", "destination_path", "row_count", "status")
    return replace(result, manifest=manifest)


def resume_sync(spark: SparkSession, catalog: Catalog, since, run_date, out_dir: str,
                policy: StatusPolicy = DEFAULT_POLICY) -> SyncResult:
    """Finish a stopped run: its feed files, rejects and manifest end complete.

    The run is repeated. Every file is replaced whole by rename, so partial and
    missing ones are made good, and the manifest comes last. Files of this run
    date that the run doesn't write, and staging folders of stopped runs, are
    named in ``leftovers`` and stay where they are: the library deletes nothing
    that another run has made.
    """
    result = consortium_sync(spark, catalog, since, run_date, out_dir, policy=policy)
    written = {r.file_name for r in result.manifest.select("file_name").collect()}
    stamp = f".{run_stamp(run_date)}."
    leftovers = [name for name in FileSystem(spark, out_dir).list_names(out_dir)
                 if name.startswith(STAGING_PREFIX)
                 or (stamp in name and name.endswith(tuple(FILE_SUFFIX.values()))
                     and name not in written)]
    return replace(result, leftovers=tuple(sorted(leftovers)))
