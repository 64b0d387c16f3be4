"""The feed rules on a hand-built catalog where every outcome is known."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import RUN_DATE, SINCE, golden_catalog
from shelfsync.operators import feeds
from shelfsync.plans import sync

ADD_10 = ["101", "106", "109", "120", "99"]
DELETE_10 = ["102", "109", "110", "112", "115", "124", "910"]


def numbers(df, tenant):
    return sorted(r.oclc_number.replace("(OCoLC)", "") for r in
                  df.filter(F.col("tenant_id") == tenant).collect())


@pytest.fixture(scope="module")
def catalog(spark):
    return golden_catalog(spark)


def test_add_feed(catalog):
    got = feeds.add_feed(catalog, SINCE)
    assert numbers(got, 10) == sorted(ADD_10)
    assert numbers(got, 20) == ["102"]
    assert numbers(got, 30) == []
    assert {r.lsn for r in got.collect()} == {""}


def test_delete_feed(catalog):
    got = feeds.delete_feed(catalog, SINCE)
    assert numbers(got, 10) == sorted(DELETE_10)
    assert numbers(got, 20) == []


def test_without_deleted_status_only_terminal_titles(spark):
    got = feeds.delete_feed(golden_catalog(spark, with_deleted_status=False), SINCE)
    assert numbers(got, 10) == ["109", "112", "115"]


def test_horizons_match_direct_feeds(catalog):
    import datetime as dt
    horizons = feeds.feed_horizons(catalog, dt.datetime(2019, 1, 1)).cache()
    for since in [dt.datetime(2019, 1, 1), BEFORE_MIDNIGHT, SINCE, dt.datetime(2024, 3, 11),
                  dt.datetime(2024, 3, 12)]:
        at = feeds.feeds_at(horizons, since)
        direct = feeds.sync_feeds(catalog, since)
        assert sorted(map(tuple, at.collect())) == sorted(map(tuple, direct.collect())), since


BEFORE_MIDNIGHT = SINCE.replace(day=9)


def test_consortium_sync_files_and_manifest(spark, catalog, out_dir):
    result = sync.consortium_sync(spark, catalog, SINCE, RUN_DATE, out_dir)
    manifest = {(r.tenant_id, r.operation): r for r in result.manifest.collect()}
    assert set(manifest) == {(10, "ADD"), (10, "DELETE"), (20, "ADD"), (20, "DELETE"),
                             (30, "ADD")}
    assert manifest[(10, "ADD")].file_name == "1010.north.20240312.NewOCLCRecords.csv"
    assert manifest[(10, "DELETE")].file_name == "2010.north.20240312.DeleteOCLCRecords.csv"
    assert [manifest[k].status for k in sorted(manifest)] == \
        ["ready", "ready", "no_destination", "no_destination", "empty"]
    assert manifest[(20, "ADD")].destination_path == \
        "/in/south/1020.south.20240312.NewOCLCRecords.csv"
    assert manifest[(10, "ADD")].row_count == 5 and manifest[(10, "DELETE")].row_count == 7
    folder = Path(out_dir)
    add_10 = (folder / "1010.north.20240312.NewOCLCRecords.csv").read_bytes()
    assert add_10 == ("LSN,OCLC_Number\r\n" + "".join(
        f",(OCoLC){n}\r\n" for n in ADD_10)).encode()
    assert (folder / "1020.south.20240312.NewOCLCRecords.csv").read_bytes() == \
        b"LSN,OCLC_Number\r\n,(OCoLC)102\r\n"
    assert (folder / "2020.south.20240312.DeleteOCLCRecords.csv").read_bytes() == \
        b"LSN,OCLC_Number\r\n"
    assert (folder / "1030.east.20240312.NewOCLCRecords.csv").read_bytes() == \
        b"LSN,OCLC_Number\r\n"
    feed_files = {p.name for p in folder.iterdir() if p.name.endswith(".csv")}
    assert feed_files == {r.file_name for r in manifest.values()}
    assert not [p for p in folder.iterdir() if p.name.startswith(".")]
    lines = result.lines.filter(F.col("file_name") == manifest[(10, "ADD")].file_name) \
        .orderBy("line_no").collect()
    assert [r.line for r in lines] == add_10.decode().split("\r\n")[:-1]


def test_rerun_overwrites_and_resume_repairs(spark, catalog, out_dir):
    first = sync.consortium_sync(spark, catalog, SINCE, RUN_DATE, out_dir)
    folder = Path(out_dir)
    before = {p.name: p.read_bytes() for p in folder.iterdir()}
    sync.consortium_sync(spark, catalog, SINCE, RUN_DATE, out_dir)
    assert {p.name: p.read_bytes() for p in folder.iterdir()} == before
    # Simulate a stopped run: a truncated file, a missing file, no manifest
    # and a leftover staging folder.
    names = sorted(n for n in before if n.endswith(".csv"))
    (folder / names[0]).write_bytes(before[names[0]][:5])
    (folder / names[1]).unlink()
    (folder / first.manifest_file.rsplit("/", 1)[1]).unlink()
    (folder / ".staging-stopped" / "file_id=0").mkdir(parents=True)
    (folder / ".staging-stopped" / "file_id=0" / "part-0.txt").write_text("LSN")
    resumed = sync.resume_sync(spark, catalog, SINCE, RUN_DATE, out_dir)
    # What another run made is named, not deleted; all else is as before.
    assert resumed.leftovers == (".staging-stopped",)
    assert (folder / ".staging-stopped" / "file_id=0" / "part-0.txt").read_text() == "LSN"
    assert {p.name: p.read_bytes() for p in folder.iterdir() if p.is_file()} == before
    assert {p.name for p in folder.iterdir() if p.is_dir()} == {".staging-stopped"}
    assert sorted(map(tuple, resumed.manifest.collect())) == \
        sorted(map(tuple, first.manifest.collect()))


def test_initial_sync_is_one_tenant_of_the_run(spark, catalog, tmp_path):
    whole = sync.consortium_sync(spark, catalog, SINCE, RUN_DATE, str(tmp_path / "all"))
    parts = []
    for tenant in (10, 20, 30, 40, 99):
        one = sync.initial_sync(spark, catalog, tenant, SINCE.replace(hour=13), RUN_DATE,
                                str(tmp_path / f"t{tenant}"))
        rows = one.manifest.collect()
        assert all(r.tenant_id == tenant for r in rows)
        parts += rows
    assert sorted(map(tuple, parts)) == sorted(map(tuple, whole.manifest.collect()))
    for unknown in ("t40", "t99"):
        assert not (tmp_path / unknown).exists() or not list((tmp_path / unknown).iterdir())


def test_duplicate_file_names_fail(spark, catalog, out_dir):
    from conftest import GOLDEN_SETTINGS, frame
    twice = [dict(s) for s in GOLDEN_SETTINGS[:1]] * 1 + [
        dict(GOLDEN_SETTINGS[0], organization_id="30", organization_name="Also north")]
    catalog.member_settings = frame(spark, "member_settings", twice)
    try:
        with pytest.raises(sync.DuplicateFileName):
            sync.consortium_sync(spark, catalog, SINCE, RUN_DATE, out_dir)
    finally:
        catalog.member_settings = frame(spark, "member_settings", GOLDEN_SETTINGS)


def test_case_sensitive_add_prefix(spark, catalog):
    from shelfsync.model import StatusPolicy
    strict = StatusPolicy(add_prefix_case_sensitive=True)
    got = feeds.add_feed(catalog, SINCE, policy=strict)
    assert numbers(got, 10) == sorted(n for n in ADD_10 if n != "106")
    assert numbers(feeds.delete_feed(catalog, SINCE, policy=strict), 10) == sorted(DELETE_10)
