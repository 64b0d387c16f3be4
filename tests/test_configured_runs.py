"""Runs from a settings file with replaced feeds, and verification of written files."""

import datetime as dt
import json
from pathlib import Path

import pytest
from conftest import RUN_DATE, SINCE, golden_catalog

from shelfsync.plans import sync
from shelfsync.plans.verification import verify_files

BY_TENANT = """SELECT i.item_id, i.price, i.title_id FROM {item_records} i
JOIN {org_units} b ON i.branch_id = b.org_id AND b.parent_org_id = :tenant_id
WHERE i.first_available_at >= CAST(:since AS TIMESTAMP_NTZ) ORDER BY i.item_id DESC"""
FOR_ALL = """SELECT b.parent_org_id AS tenant_id, i.item_id, i.price, i.title_id FROM {item_records} i
JOIN {org_units} b ON i.branch_id = b.org_id
WHERE i.first_available_at >= CAST(:since AS TIMESTAMP_NTZ) ORDER BY i.item_id DESC"""
NORTH = ["item_id,price,title_id"] + [f"{item},,{title}" for item, title in (
    (24, 18), (23, 17), (22, 16), (21, 15), (12, 9), (8, 5), (6, 4), (5, 3), (3, 2), (1, 1))]


def test_one_member_gets_no_rejects_of_others(spark, out_dir):
    sync.initial_sync(spark, golden_catalog(spark), 10, SINCE, RUN_DATE, out_dir)
    assert sorted(p.name for p in Path(out_dir).iterdir()) == [
        "1010.north.20240312.NewOCLCRecords.csv", "2010.north.20240312.DeleteOCLCRecords.csv",
        "manifest.20240312.tenant-10.json"]


def test_every_verdict(spark, tmp_path):
    # Feed files made up for the test, most of them deliberately damaged.
    head, row = b"LSN,OCLC_Number\r\n", b",(OCoLC)12\r\n"
    files = {"ok": (1, head + row), "ok empty": (0, head), "ok ü+%20": (2, head + row * 2),
             "gone": (3, None), "mark": (1, b"\xef\xbb\xbf" + head + row),
             "mark, cut": (1, b"\xef\xbb\xbf" + head + row[:-2]), "unix": (1, (head + row).replace(b"\r", b"")),
             "cut": (1, head + row[:-2]), "cut cr": (1, head + row[:-1]), "blank row": (2, head + row + b"\r\n"),
             "no prefix": (1, head + b",12\r\n"), "decimal": (1, head + b",(OCoLC)1.5\r\n"),
             "no header": (1, row * 2), "nothing": (0, b""), "short": (5, head + row),
             "long": (0, head + row)}
    expected = {}
    verdicts = dict(ok="ok", gone="missing", no="bad_header", nothing="bad_header", short="bad_count",
                    long="bad_count")
    for name, (count, content) in files.items():
        full = f"{name}.NewOCLCRecords.csv"
        verdict = "bad_format" if name == "no prefix" else verdicts.get(name.split()[0], "bad_format")
        found = None if content is None else max(content.count(b"\n") - 1, 0)
        expected[full] = (count, found, verdict)
        if content is not None:
            (tmp_path / full).write_bytes(content)
    (tmp_path / "manifest.json").write_text("".join(
        json.dumps(dict(file_name=name, row_count=count)) + "\n"
        for name, (count, *_) in expected.items()), encoding="utf-8")
    (tmp_path / "stray.OCLCRecords.csv").write_bytes(head + row)
    (tmp_path / "notes.txt").write_text("no feed")
    expected["stray.OCLCRecords.csv"] = (None, 1, "unlisted")
    before = {p.name: (p.read_bytes(), p.stat().st_mtime_ns) for p in tmp_path.iterdir()}
    found = verify_files(spark, str(tmp_path), str(tmp_path / "manifest.json")).collect()
    assert {r.file_name: (r.expected_rows, r.found_rows, r.verdict) for r in found} == expected
    assert len(found) == len(expected)
    assert {p.name: (p.read_bytes(), p.stat().st_mtime_ns) for p in tmp_path.iterdir()} == before


def test_catching_up_equals_a_run_for_each_date(spark, tmp_path):
    catalog = golden_catalog(spark)
    log = [(10, "ADD", dt.date(2024, 3, 11)), (10, "ADD", dt.date(2024, 3, 2)),
           (10, "ADD", dt.date(2024, 3, 12)), (10, "DELETE", dt.date(2024, 3, 12)),
           (20, "ADD", dt.date(2024, 3, 9)), (20, "ADD", dt.date(2024, 3, 9)), (77, "ADD", dt.date(2024, 1, 1))]
    deliveries = spark.createDataFrame(log, "tenant_id int, operation string, run_date date")
    result = sync.catch_up_sync(spark, catalog, deliveries, RUN_DATE, str(tmp_path / "caught-up"))
    rows = {(r.tenant_id, r.operation): r for r in result.manifest.collect()}
    since = {(10, "ADD"): dt.datetime(2024, 3, 10), (20, "ADD"): dt.datetime(2024, 3, 8)}
    assert {key: r.since_at for key, r in rows.items()} == {
        key: since.get(key, dt.datetime(2005, 1, 1)) for key in rows} and len(rows) == 5
    for date in sorted({r.since_at for r in rows.values()}):
        folder = tmp_path / str(date.date())
        plain = sync.consortium_sync(spark, catalog, date, RUN_DATE, str(folder)).manifest.collect()
        for row in plain:
            caught = rows[row.tenant_id, row.operation]
            if caught.since_at == date:
                assert row == caught[:2] + caught[3:]
                assert (folder / row.file_name).read_bytes() == \
                    (tmp_path / "caught-up" / row.file_name).read_bytes()
