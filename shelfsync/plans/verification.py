"""Checking written feed files against their manifest before delivery.

Files are read back as lines by Spark, so a large one is split over many tasks and
none is loaded whole. Line lengths and the stored file size together show what a
line reader hides: a byte-order mark and a last line without an end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.plans.sync import FEED_HEADER, MANIFEST_SCHEMA
from shelfsync.sources.files import FileSystem

FEED_FILE_END = "OCLCRecords.csv"
_ROW_RE = r"^,\(OCoLC\)-?(0|[1-9][0-9]*)\r\z"
_MARK = "﻿"


def _file_facts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(file_name, line_ends, marked, malformed, header) of every file with a byte."""
    lines = (spark.read.option("lineSep", "\n").text(paths)
             .select(F.element_at(F.split("_metadata.file_path", "/"), -1).alias("stored_name"),
                     F.col("_metadata.file_size").alias("size"),
                     F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
                     .alias("place"), "value"))
    bad = ~F.col("value").rlike(_ROW_RE)
    facts = lines.groupBy("stored_name", "size").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(bad).alias("bad_rows"),
        F.count_if(~F.col("value").endswith("\r")).alias("bad_ends"),
        F.sum(F.octet_length("value") + 1).alias("bytes"), F.min_by("value", "place").alias("first"))
    # Bytes that the reader left out: three of a mark, or one line end too many counted.
    hidden = F.col("size") - F.col("bytes")
    unended = hidden.isin(-1, 2)
    first_is_bad = (~F.col("first").rlike(_ROW_RE)).cast("int")
    return facts.select(
        F.url_decode(F.replace("stored_name", F.lit("+"), F.lit("%2B"))).alias("file_name"),
        (F.col("lines") - unended.cast("int")).alias("line_ends"),
        ((hidden >= 2) | F.col("first").startswith(_MARK)).alias("marked"),
        (unended | (F.col("bad_ends") > 0) | (F.col("bad_rows") > first_is_bad)).alias("malformed"),
        (F.rtrim("first", F.lit("\r")) == FEED_HEADER).alias("header"))


def verify_files(spark: SparkSession, out_dir: str, manifest_file: str) -> DataFrame:
    """(file_name, expected_rows, found_rows, verdict) of every feed file of a run.

    Covers the files that the manifest names and all others in the folder that end
    like a feed file. Verdicts, the first that applies: missing, unlisted,
    bad_format (a byte-order mark, a line without CR LF, a malformed row),
    bad_header, bad_count, ok. Nothing is written.
    """
    out = out_dir.rstrip("/")
    manifest = (spark.read.schema(MANIFEST_SCHEMA).option("mode", "FAILFAST").json(manifest_file)
                .select("file_name", F.col("row_count").alias("expected_rows"),
                        F.lit(True).alias("listed")))
    listed = {row.file_name for row in manifest.select("file_name").collect()}
    stored = [name for name in FileSystem(spark, out).list_names(out)
              if name in listed or name.endswith(FEED_FILE_END)]
    found = spark.createDataFrame([(name, True) for name in stored], "file_name string, stored boolean")
    if stored:
        found = found.join(_file_facts(spark, [f"{out}/{name}" for name in stored]), "file_name", "left")
    else:
        found = found.withColumns({"line_ends": F.lit(0), **dict.fromkeys(
            ("marked", "malformed", "header"), F.lit(False))})
    rows = F.when(F.col("stored"), F.greatest(F.coalesce("line_ends", F.lit(0)) - 1, F.lit(0)))
    verdict = (F.when(F.col("stored").isNull(), "missing").when(F.col("listed").isNull(), "unlisted")
               .when(F.col("marked") | F.col("malformed"), "bad_format")
               .when(~F.coalesce("header", F.lit(False)), "bad_header")
               .when(F.col("found_rows") != F.col("expected_rows"), "bad_count").otherwise("ok"))
    return (manifest.join(found, "file_name", "full")
            .withColumn("found_rows", rows.cast("bigint"))
            .select("file_name", "expected_rows", "found_rows", verdict.alias("verdict")))
