"""Declared-schema reads and landing of the catalog tables."""

import pytest
from pyspark.sql import functions as F

from shelfsync.sources.catalog import SchemaMismatch, land_catalog, read_table


def _write(spark, root, name, df):
    df.coalesce(1).write.parquet(f"{root}/{name}.parquet")


def test_missing_or_mistyped_column_fails(spark, tmp_path):
    root = str(tmp_path)
    _write(spark, root, "record_statuses",
           spark.createDataFrame([(1,)], "record_status_id int"))
    with pytest.raises(SchemaMismatch, match="missing column name"):
        read_table(spark, root, "record_statuses")
    _write(spark, root, "item_statuses",
           spark.createDataFrame([("x", "In")], "item_status_id string, name string"))
    with pytest.raises(SchemaMismatch, match="item_status_id"):
        read_table(spark, root, "item_statuses")


def test_narrower_integers_are_widened(spark, tmp_path):
    root = str(tmp_path)
    _write(spark, root, "bib_control_numbers",
           spark.createDataFrame([(7, "(OCoLC)1", 0)],
                                 "title_id int, control_number string, tag_sequence int"))
    table = read_table(spark, root, "bib_control_numbers")
    assert dict(table.dtypes)["title_id"] == "bigint"
    assert table.first().title_id == 7


def test_landing_keeps_distinct_rows_and_quarantines_null_keys(spark, tmp_path):
    from conftest import golden_catalog
    root = str(tmp_path / "raw")
    catalog = golden_catalog(spark)
    tables = {"org_units": catalog.org_units, "item_statuses": catalog.item_statuses,
              "record_statuses": catalog.record_statuses, "bib_records": catalog.bib_records,
              "bib_control_numbers": catalog.bib_control_numbers,
              "item_records": catalog.item_records}
    # Repeated and null-key history rows, made up for the test.
    history = catalog.item_history
    history = history.unionByName(history.limit(2)).unionByName(
        history.limit(1).withColumn("history_id", F.lit(None).cast("bigint")))
    tables["item_history"] = history
    for name, df in tables.items():
        _write(spark, root, name, df)
    counts = {r.table_name: r for r in land_catalog(spark, root, str(tmp_path / "out")).collect()}
    h = counts["item_history"]
    assert (h.rows_read, h.rows_landed, h.rows_quarantined) == (9, 6, 1)
    landed = spark.read.parquet(str(tmp_path / "out" / "landed" / "item_history"))
    assert landed.count() == landed.select("history_id").distinct().count() == 6
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine" / "item_history")).count() == 1
