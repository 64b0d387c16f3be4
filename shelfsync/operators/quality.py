"""Checks on the landed catalog that explain rows missing from the feeds."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsync.model import DEFAULT_POLICY, Catalog, StatusPolicy


def _missing(left: DataFrame, key: str, right: DataFrame, right_key: str) -> DataFrame:
    return left.join(right.select(F.col(right_key).alias(key)), key, "left_anti")


def catalog_integrity_report(catalog: Catalog) -> DataFrame:
    """(check_name, violations) for the six checks, zero included."""
    items = catalog.item_records
    checks = [
        ("item_title_missing",
         _missing(items.select("title_id"), "title_id", catalog.bib_records, "title_id")),
        ("item_branch_unknown",
         _missing(items.select("branch_id"), "branch_id", catalog.org_units, "org_id")),
        ("item_status_unknown",
         _missing(items.select("item_status_id").filter(F.col("item_status_id").isNotNull()),
                  "item_status_id", catalog.item_statuses, "item_status_id")),
        ("item_record_status_unknown",
         _missing(items.select("record_status_id")
                  .filter(F.col("record_status_id").isNotNull()),
                  "record_status_id", catalog.record_statuses, "record_status_id")),
        ("history_item_unknown",
         _missing(catalog.item_history.select("history_id", "item_id").distinct(),
                  "item_id", items, "item_id")),
        ("control_number_title_missing",
         _missing(catalog.bib_control_numbers.select("title_id").distinct(),
                  "title_id", catalog.bib_records, "title_id")),
    ]
    counted = [df.agg(F.count(F.lit(1)).alias("violations"))
               .select(F.lit(name).alias("check_name"), "violations") for name, df in checks]
    result = counted[0]
    for df in counted[1:]:
        result = result.unionByName(df)
    return result


def active_items_on_deleted_titles(items: DataFrame, titles: DataFrame,
                                   policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Live copies attached to a deleted title record."""
    deleted_titles = titles.filter(
        F.col("record_status_id") == F.lit(policy.deleted_record_status)).select("title_id")
    live = policy.is_active(F.col("item_status_id"), F.col("record_status_id"))
    return (items.filter(live).join(deleted_titles, "title_id", "left_semi")
            .select("item_id", "title_id", "branch_id", "item_status_id"))


def item_null_profile(items: DataFrame) -> DataFrame:
    """(column_name, null_count, row_count) for every column of the item table."""
    counts = items.agg(F.count(F.lit(1)).alias("__rows"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in items.columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in items.columns)
    return counts.selectExpr(
        f"stack({len(items.columns)}, {stacked}) as (column_name, null_count)",
        "__rows as row_count")


def duplicate_barcodes(items: DataFrame) -> DataFrame:
    """(barcode, item_count, item_ids): barcodes on two or more items."""
    tagged = items.filter(F.col("barcode").isNotNull()).select("barcode", "item_id")
    repeated = (tagged.groupBy("barcode").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") >= 2))
    return (tagged.join(repeated, "barcode", "left_semi").groupBy("barcode")
            .agg(F.count(F.lit(1)).alias("item_count"),
                 F.sort_array(F.collect_list("item_id")).alias("item_ids")))


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


@F.pandas_udf(T.StringType())
def fold_text(values: pd.Series) -> pd.Series:
    """NFKC, full case folding, outer white space removed, inner runs collapsed."""
    return values.map(_fold, na_action="ignore")


def duplicate_title_candidates(titles: DataFrame) -> DataFrame:
    """(title_id, group_id, group_size): records whose title and author match.

    Only the text folding runs in Python (Arrow batches); grouping is a
    Spark aggregation, and group ids are joined back instead of windowed,
    so one very common title does not land whole in one sorted task.
    """
    keyed = titles.select("title_id", fold_text(F.col("title")).alias("t"),
                          fold_text(F.col("author")).alias("a"))
    groups = (keyed.groupBy("t", "a")
              .agg(F.min("title_id").alias("group_id"),
                   F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") >= 2))
    return (keyed.join(groups, [keyed["t"].eqNullSafe(groups["t"]),
                                keyed["a"].eqNullSafe(groups["a"])])
            .select("title_id", "group_id", "group_size"))
