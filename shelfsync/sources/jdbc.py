"""Reading the catalog straight from the circulation database over JDBC.

Large tables are read in parallel slices of their numeric key; the slice
bounds come from one pushed-down MIN/MAX query. Small tables are read in one
piece. Every table is projected and cast to its declared schema, and a
missing column fails the job, as with parquet. Separate JDBC reads are not
one snapshot of a live database, so land the tables (``land_catalog``) first
when the source keeps changing during a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.model import Catalog
from shelfsync.sources.catalog import CATALOG_TABLES, SCHEMAS

# Tables read in key slices, and the key that slices them.
SLICED = {"item_records": "item_id", "item_history": "history_id",
          "bib_records": "title_id", "bib_control_numbers": "title_id"}


def read_jdbc_table(spark: SparkSession, url: str, name: str, source: str,
                    properties: dict[str, str], slices: int = 64) -> DataFrame:
    """One table as declared; ``source`` is the table (or subquery) to read."""
    reader_args = dict(url=url, table=source, properties=properties)
    key = SLICED.get(name)
    if key and slices > 1:
        bounds = spark.read.jdbc(
            url=url, properties=properties,
            table=f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source}) bounds").first()
        if bounds is not None and bounds["lo"] is not None:
            reader_args.update(column=key, lowerBound=int(bounds["lo"]),
                               upperBound=int(bounds["hi"]) + 1, numPartitions=slices)
    raw = spark.read.jdbc(**reader_args)
    declared = SCHEMAS[name]
    lowered = {c.lower(): c for c in raw.columns}
    renamed = raw.select([F.col(lowered[f.name.lower()]).alias(f.name)
                          for f in declared.fields if f.name.lower() in lowered])
    missing = [f.name for f in declared.fields if f.name.lower() not in lowered]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    return renamed.select([F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in declared.fields])


def load_catalog_jdbc(spark: SparkSession, url: str, sources: dict[str, str],
                      properties: dict[str, str], slices: int = 64) -> Catalog:
    """The catalog from a database; ``sources`` maps each table to its source."""
    frames = {name: read_jdbc_table(spark, url, name, sources[name], properties, slices)
              for name in CATALOG_TABLES}
    settings = None
    if "member_settings" in sources:
        settings = read_jdbc_table(spark, url, "member_settings", sources["member_settings"],
                                   properties, 1)
    return Catalog(member_settings=settings, **frames)
