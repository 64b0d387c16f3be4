"""Operators over the control-number index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.aggregates import distinct_counts
from shelfsync.functions.components import connected_components
from shelfsync.functions.identifiers import (compatibility_form, has_prefix, parse_number,
                                           repaired_number)
from shelfsync.session import reliable_checkpoint


def normalize_identifiers(control_numbers: DataFrame) -> DataFrame:
    """(title_id, number): one row per valid number of each title.

    Parsing is a projection on the scan; the only shuffle is the final
    distinct, which Spark pre-aggregates on the map side.
    """
    return (control_numbers
            .select("title_id", parse_number(F.col("control_number")).alias("number"))
            .filter(F.col("number").isNotNull() & F.col("title_id").isNotNull())
            .distinct())


def canonical_identifier(control_numbers: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """(title_id, number): the numerically smallest valid number per title."""
    return (control_numbers
            .select("title_id",
                    parse_number(F.col("control_number"), case_sensitive).alias("number"))
            .filter(F.col("number").isNotNull() & F.col("title_id").isNotNull())
            .groupBy("title_id").agg(F.min("number").alias("number")))


def invalid_identifiers(control_numbers: DataFrame) -> DataFrame:
    """(title_id, control_number): prefixed values that fail validation."""
    return (control_numbers
            .filter(has_prefix(F.col("control_number"))
                    & parse_number(F.col("control_number")).isNull())
            .select("title_id", "control_number").distinct())


def identifier_format_profile(control_numbers: DataFrame) -> DataFrame:
    """(format_class, row_count, title_count) over every row, repeats included."""
    value = F.col("control_number")
    format_class = (F.when(value.isNull(), F.lit("null"))
                    .when(parse_number(value).isNotNull(), F.lit("valid"))
                    .when(has_prefix(value), F.lit("invalid_prefixed"))
                    .otherwise(F.lit("other")))
    classified = control_numbers.select(format_class.alias("format_class"), "title_id")
    rows = classified.groupBy("format_class").agg(F.count(F.lit(1)).alias("row_count"))
    titles = distinct_counts(classified, ["format_class"], "title_id", "title_count")
    return (rows.join(titles, "format_class", "left")
            .select("format_class", "row_count",
                    F.coalesce("title_count", F.lit(0)).alias("title_count")))


def shared_identifiers(control_numbers: DataFrame) -> DataFrame:
    """(number, title_count, title_ids): numbers carried by several titles.

    Titles per number are counted first; only numbers with two or more
    titles gather their id lists, so a list is as long as one number's
    sharing, never a whole table.
    """
    pairs = normalize_identifiers(control_numbers)
    counts = (pairs.groupBy("number").agg(F.count(F.lit(1)).alias("title_count"))
              .filter(F.col("title_count") >= 2))
    return (pairs.join(counts, "number", "left_semi")
            .groupBy("number")
            .agg(F.count(F.lit(1)).alias("title_count"),
                 F.sort_array(F.collect_list("title_id")).alias("title_ids")))


def identifier_spelling_variants(control_numbers: DataFrame) -> DataFrame:
    """(number, spelling_count, title_count): numbers with several raw spellings."""
    valid = (control_numbers
             .select("title_id", "control_number",
                     parse_number(F.col("control_number")).alias("number"))
             .filter(F.col("number").isNotNull()))
    spellings = distinct_counts(valid, ["number"], "control_number", "spelling_count")
    titles = distinct_counts(valid, ["number"], "title_id", "title_count")
    return (spellings.filter(F.col("spelling_count") >= 2)
            .join(titles, "number").select("number", "spelling_count", "title_count"))


def bib_clusters(control_numbers: DataFrame) -> DataFrame:
    """(title_id, cluster_id, cluster_size): titles linked by shared numbers.

    Each title is linked to the smallest title of each of its numbers, so a
    number shared by a huge group costs one link per title and no title pairs
    are ever formed. The clusters are the connected components of these links.
    """
    pairs = reliable_checkpoint(normalize_identifiers(control_numbers))
    smallest = pairs.groupBy("number").agg(F.min("title_id").alias("first_title"))
    linked = connected_components(pairs.join(smallest, "number"), "title_id", "first_title")
    labels = (pairs.select("title_id").distinct()
              .join(linked.withColumnRenamed("node", "title_id"), "title_id", "left")
              .select("title_id", F.coalesce("component", "title_id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select("title_id", F.col("label").alias("cluster_id"), "cluster_size"))


def identifier_repairs(control_numbers: DataFrame, held: DataFrame) -> DataFrame:
    """(title_id, control_number, number, members_gained): malformed values put right.

    ``held`` is (tenant_id, title_id), one row for each title a member holds.
    ``members_gained`` counts the members that could report the title with the
    number; it is 0 if the title has a valid number already. Only malformed values
    pass through Python.
    """
    malformed = (control_numbers
                 .filter(F.col("control_number").isNotNull() & F.col("title_id").isNotNull()
                         & parse_number(F.col("control_number")).isNull())
                 .select("title_id", "control_number").distinct())
    repairs = reliable_checkpoint(
        malformed.withColumn("plain", compatibility_form("control_number"))
        .select("title_id", "control_number", repaired_number(F.col("plain")).alias("number"))
        .filter(F.col("number").isNotNull()))
    lacking = (repairs.select("title_id").distinct()
               .join(normalize_identifiers(control_numbers), "title_id", "left_anti"))
    gained = (held.join(lacking, "title_id", "left_semi")
              .groupBy("title_id").agg(F.count(F.lit(1)).alias("members_gained")))
    return (repairs.join(gained, "title_id", "left")
            .select("title_id", "control_number", "number",
                    F.coalesce("members_gained", F.lit(0)).alias("members_gained")))
