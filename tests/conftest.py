"""Shared fixtures: one local session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest

from shelfsync.model import Catalog
from shelfsync.session import build_session
from shelfsync.sources.catalog import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session("shelfsync-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) \
            and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfsync-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


def frame(spark, name: str, rows: list[dict]):
    """A table of the declared schema from dicts; absent columns are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


OLD = dt.datetime(2020, 1, 1)
BEFORE = dt.datetime(2024, 3, 9, 23, 59, 59)
AT = dt.datetime(2024, 3, 10)
AFTER = dt.datetime(2024, 3, 11)
SINCE = AT
RUN_DATE = dt.date(2024, 3, 12)

# A small invented catalog with one item per edge case of the feed rules:
# (item, title, branch, first available, item status, record status,
#  record status date, loan).
GOLDEN_ITEMS = [
    (1, 1, 11, AT, 1, 1, OLD, False), (2, 2, 11, OLD, 1, 1, OLD, False),
    (3, 2, 12, AFTER, 1, 1, OLD, False), (4, 2, 21, AFTER, 1, 1, OLD, False),
    (5, 3, 11, AFTER, 1, 1, OLD, True), (6, 4, 11, AFTER, 1, 2, OLD, False),
    (7, 5, 11, OLD, 1, 4, OLD, False), (8, 5, 11, AFTER, 1, 1, OLD, False),
    (9, 6, 11, OLD, 2, 1, OLD, False), (10, 7, 11, OLD, 1, 1, OLD, False),
    (11, 8, 11, OLD, 1, 1, OLD, False), (12, 9, 11, AFTER, 11, 1, OLD, False),
    (13, 10, 11, OLD, 1, 4, AT, False), (14, 11, 11, OLD, 1, 4, BEFORE, False),
    (15, 12, 11, OLD, 7, 1, OLD, False), (16, 12, 12, OLD, 20, 4, OLD, False),
    (17, 13, 11, OLD, 1, 4, OLD, False), (18, 13, 11, OLD, 10, 1, OLD, False),
    (19, 14, 11, OLD, 1, 4, AFTER, False), (20, 14, 11, OLD, 1, 1, OLD, True),
    (21, 15, 11, AFTER, 11, 1, OLD, False), (22, 16, 11, AFTER, 1, 1, OLD, False),
    (23, 17, 11, AFTER, 1, 1, OLD, False), (24, 18, 12, AFTER, 1, 1, OLD, False),
    (25, 19, 111, AFTER, 1, 1, OLD, False), (26, 20, 11, None, 1, 1, OLD, False),
    (27, 21, 11, OLD, None, 1, OLD, False), (28, 21, 11, OLD, 1, 4, AFTER, False),
    (29, 22, 11, OLD, 13, 1, OLD, False), (30, 23, 11, OLD, 1, 4, AFTER, False),
    (31, 24, 11, OLD, 1, None, OLD, False), (32, 24, 11, OLD, 1, 4, AFTER, False),
]

GOLDEN_NUMBERS = {6: ["(ocolc)106"], 10: ["(OCoLC)110", "(OCoLC)00910"],
                  12: ["(OCoLC) 112"], 16: ["(OCoLC)1000", "(OCoLC)0099", "(DLC)5"],
                  17: ["(OCoLC)ocm117", "(OCoLC)", "(OCoLC)11.7", "x"],
                  18: ["(OCoLC)101"], 23: ["(OCoLC)102"]}

# Invented member settings; the credentials are made up for the test.
GOLDEN_SETTINGS = [
    dict(organization_id="10", organization_name="North", filename_prefix="north",
         sftp_username="u10", sftp_password="p10", sftp_remote_directory="/in/north",
         collection_id_add="1010", collection_id_del="2010"),
    dict(organization_id="20", organization_name="South", filename_prefix="south",
         sftp_username=None, sftp_password=None, sftp_remote_directory="/in/south/",
         collection_id_add="1020", collection_id_del="2020"),
    dict(organization_id="30", organization_name="East", filename_prefix="east",
         sftp_username="u30", sftp_password="p30", sftp_remote_directory="/in/east",
         collection_id_add="1030", collection_id_del=None),
    dict(organization_id="40", organization_name="West", filename_prefix=None,
         sftp_username="u40", sftp_password="p40", sftp_remote_directory="/in/west",
         collection_id_add="1040", collection_id_del="2040"),
]


def golden_catalog(spark, with_deleted_status: bool = True) -> Catalog:
    orgs = [dict(org_id=1, parent_org_id=None, org_level=1),
            *[dict(org_id=t, parent_org_id=1, org_level=2) for t in (10, 20, 30)],
            dict(org_id=11, parent_org_id=10, org_level=3),
            dict(org_id=12, parent_org_id=10, org_level=3),
            dict(org_id=21, parent_org_id=20, org_level=3),
            dict(org_id=111, parent_org_id=11, org_level=4)]
    for row in orgs:
        row.update(org_code=f"O{row['org_id']}", org_name=f"Unit {row['org_id']}")
    statuses = [dict(record_status_id=1, name="Final"),
                dict(record_status_id=2, name="Provisional")]
    if with_deleted_status:
        statuses.append(dict(record_status_id=4, name="Deleted"))
    items = [dict(item_id=i, title_id=t, branch_id=b, first_available_at=fa, item_status_id=s,
                  record_status_id=r, record_status_at=ra, is_ill=ill, material_type_id=1,
                  created_at=OLD, modified_at=OLD)
             for i, t, b, fa, s, r, ra, ill in GOLDEN_ITEMS]
    history = [dict(history_id=n, item_id=i, action_id=1, old_item_status_id=o,
                    new_item_status_id=1, branch_id=11, changed_at=c, recorded_at=c)
               for n, (i, o, c) in enumerate([(9, 10, AT), (10, 7, BEFORE), (10, 1, AFTER),
                                              (11, 8, AFTER), (26, 11, AFTER),
                                              (29, 7, AFTER)], start=1)]
    numbers = [dict(title_id=t, control_number=v, tag_sequence=k)
               for t in range(1, 25)
               for k, v in enumerate(GOLDEN_NUMBERS.get(t, [f"(OCoLC){100 + t}"]))]
    titles = [dict(title_id=t, title=f"Title {t}", record_status_id=1, created_at=OLD)
              for t in range(1, 25) if t != 15]
    return Catalog(
        org_units=frame(spark, "org_units", orgs),
        item_statuses=frame(spark, "item_statuses",
                            [dict(item_status_id=s, name=f"S{s}") for s in range(1, 22)]),
        record_statuses=frame(spark, "record_statuses", statuses),
        bib_records=frame(spark, "bib_records", titles),
        bib_control_numbers=frame(spark, "bib_control_numbers", numbers),
        item_records=frame(spark, "item_records", items),
        item_history=frame(spark, "item_history", history),
        member_settings=frame(spark, "member_settings", GOLDEN_SETTINGS),
    )
