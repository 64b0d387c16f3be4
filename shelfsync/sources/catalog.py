"""Reading and landing the catalog tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsync.model import Catalog

_I, _L, _S, _D, _B, _TS = (T.IntegerType(), T.LongType(), T.StringType(),
                          T.DoubleType(), T.BooleanType(), T.TimestampNTZType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in cols])


# Declared schemas of the catalog tables; the first column is the row key.
SCHEMAS: dict[str, T.StructType] = {
    "org_units": _schema(("org_id", _I), ("parent_org_id", _I), ("org_level", _I),
                         ("org_code", _S), ("org_name", _S)),
    "item_statuses": _schema(("item_status_id", _I), ("name", _S)),
    "record_statuses": _schema(("record_status_id", _I), ("name", _S)),
    "bib_records": _schema(("title_id", _L), ("title", _S), ("author", _S),
                           ("publication_year", _I), ("record_status_id", _I),
                           ("created_at", _TS), ("modified_at", _TS)),
    "bib_control_numbers": _schema(("title_id", _L), ("control_number", _S),
                                   ("tag_sequence", _I)),
    "item_records": _schema(("item_id", _L), ("title_id", _L), ("branch_id", _I),
                            ("barcode", _S), ("call_number", _S),
                            ("material_type_id", _I), ("price", _D),
                            ("first_available_at", _TS), ("item_status_id", _I),
                            ("record_status_id", _I), ("record_status_at", _TS),
                            ("is_ill", _B), ("created_at", _TS), ("modified_at", _TS)),
    "item_history": _schema(("history_id", _L), ("item_id", _L), ("action_id", _I),
                            ("old_item_status_id", _I), ("new_item_status_id", _I),
                            ("branch_id", _I), ("changed_at", _TS), ("recorded_at", _TS)),
    "member_settings": _schema(("organization_id", _S), ("organization_name", _S),
                               ("filename_prefix", _S), ("sftp_username", _S),
                               ("sftp_password", _S), ("sftp_remote_directory", _S),
                               ("collection_id_add", _S), ("collection_id_del", _S)),
}

# What an earlier run landed, with the columns the feeds use.
SCHEMAS["prior_org_units"] = SCHEMAS["org_units"]
SCHEMAS["prior_items"] = _schema(
    ("item_id", _L), ("title_id", _L), ("branch_id", _I), ("first_available_at", _TS),
    ("item_status_id", _I), ("record_status_id", _I), ("record_status_at", _TS), ("is_ill", _B))

CATALOG_TABLES = ("org_units", "item_statuses", "record_statuses", "bib_records",
                  "bib_control_numbers", "item_records", "item_history")

# Types a stored column may have and still be read as the declared type.
_WIDENS = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.FloatType(), T.IntegerType(), T.LongType()),
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it as another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _check(name: str, stored: T.StructType, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in stored.fields}
    for col in declared.fields:
        if col.name not in found:
            raise SchemaMismatch(f"{name}: missing column {col.name}")
        kind = found[col.name]
        if kind != col.dataType and kind not in _WIDENS.get(col.dataType, ()):
            raise SchemaMismatch(
                f"{name}.{col.name}: stored as {kind.simpleString()}, "
                f"declared {col.dataType.simpleString()}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table as declared, failing on a missing or mistyped column.

    Only the footer is inspected for the check; the scan itself stays lazy
    so filters and projections still reach the parquet reader.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    raw = spark.read.parquet(path)
    _check(name, raw.schema, declared)
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in declared.fields])


def load_catalog(spark: SparkSession, root: str, with_settings: bool = True) -> Catalog:
    """All catalog tables below ``root`` (one parquet dataset per table)."""
    frames = {name: read_table(spark, root, name) for name in CATALOG_TABLES}
    settings = read_table(spark, root, "member_settings") if with_settings else None
    return Catalog(member_settings=settings, **frames)


def land_catalog(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Land every catalog table: distinct rows kept, null-key rows set aside.

    Writes ``<out_dir>/landed/<table>`` and ``<out_dir>/quarantine/<table>``
    and returns one row of counts per table. ``rows_landed`` is read back
    from the written table, so the counts describe what was stored.
    """
    out = out_dir.rstrip("/")
    counts = []
    for name in CATALOG_TABLES:
        table = read_table(spark, root, name)
        key = table.columns[0]
        totals = table.agg(F.count(F.lit(1)).alias("read"),
                           F.count_if(F.col(key).isNull()).alias("bad")).first()
        table.filter(F.col(key).isNull()).write.mode("errorifexists").parquet(
            f"{out}/quarantine/{name}")
        table.filter(F.col(key).isNotNull()).distinct().write.mode(
            "errorifexists").parquet(f"{out}/landed/{name}")
        landed = spark.read.parquet(f"{out}/landed/{name}").count()
        counts.append((name, int(totals["read"]), landed, int(totals["bad"])))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_landed bigint, "
                "rows_quarantined bigint")
