"""What a run reports, and checks that must notice changed tables."""

import json
from pathlib import Path

import pytest
from conftest import RUN_DATE, SINCE, golden_catalog
from pyspark.sql import functions as F

from shelfsync.functions.components import connected_components
from shelfsync.functions.joins import is_small
from shelfsync.plans import sync
from shelfsync.sources.catalog import SchemaMismatch, read_table


def test_run_writes_rejects_without_credentials(spark, out_dir):
    sync.consortium_sync(spark, golden_catalog(spark), SINCE, RUN_DATE, out_dir)
    text = "".join(path.read_text() for path in Path(out_dir).glob("rejects.*.json"))
    rows = [json.loads(line) for line in text.splitlines() if line]
    assert {(r["kind"], r["key"]) for r in rows} == {("tenant", "40"), ("identifier", "17")}
    assert "p40" not in text and "u40" not in text


def test_a_removed_column_is_noticed_at_the_next_read(spark, sf001, tmp_path):
    root = str(tmp_path)
    table = read_table(spark, sf001, "record_statuses")
    table.write.parquet(f"{root}/record_statuses.parquet")
    assert read_table(spark, root, "record_statuses").count() == table.count()
    table.drop("name").write.mode("overwrite").parquet(f"{root}/record_statuses.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "record_statuses")


def test_a_grown_table_is_no_longer_small(spark, tmp_path):
    path = str(tmp_path / "grows")
    spark.range(5).write.parquet(path)
    assert is_small(spark.read.parquet(path), 5)
    spark.range(5).write.mode("append").parquet(path)
    assert not is_small(spark.read.parquet(path), 5)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(2001, 2300).select(F.col("id").alias("a"), F.lit(2000).alias("b"))
    odd = spark.createDataFrame([(5000, 5000), (6000, None)], "a bigint, b bigint")
    found = connected_components(chain.union(star).union(odd), "a", "b").collect()
    assert {(r.node, r.component) for r in found} == \
        {(n, 0) for n in range(1001)} | {(n, 2000) for n in range(2000, 2300)}
