"""Holding periods, the retained item table, repairs and corrections on hand-made rows."""

import datetime as dt
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from conftest import frame, golden_catalog
from shelfsync import jobs
from shelfsync.operators import collection, feeds, identifiers, periods, scope
from shelfsync.plans import replay, retained


def day(n, hour=0):
    return dt.datetime(2024, 1, n, hour)


ITEM = "tenant_id int, title_id bigint, item_id bigint, record_status_id int, record_status_at timestamp_ntz"


def test_periods_by_hand(spark):
    copies = [(1, 5, 1, 1, None), (1, 5, 2, 1, None), (1, 5, 3, 4, day(9)), (1, 5, 4, 4, None),
              (1, 5, 5, None, None), (2, 5, 6, 1, None), (2, 6, 7, 4, day(3)), (2, 7, 8, 1, None)]
    entries = [
        (1, 1, 1, day(1)), (2, 1, 7, day(3)),      # active from the 1st to the 3rd
        (3, 2, 1, day(3)), (4, 2, 10, day(4)),     # touches the first copy's span
        (5, 2, 2, day(6)), (6, 2, 11, day(6)),     # no length: the larger id decides
        (7, 3, 1, day(8)), (8, 3, 3, day(8, 5)),   # ends with its deletion on the 9th
        (9, 1, 1, day(8, 12)), (10, 1, 9, day(10)), (11, 1, None, day(12)),
        (12, 4, 1, day(1)), (13, 5, 1, day(1)),    # deleted at an unknown time; no status
        (14, 6, 8, day(1)), (15, 6, 1, day(2)),    # still active
        (16, 7, 1, day(3)),                        # deleted before it began
        (17, 99, 1, day(1))]                       # not an item of any member
    history = frame(spark, "item_history", [
        dict(history_id=h, item_id=i, new_item_status_id=s, changed_at=at)
        for h, i, s, at in entries + entries[:9]])
    found = periods.title_holding_periods(spark.createDataFrame(copies, ITEM), history)
    assert sorted(map(tuple, found.collect()), key=lambda row: row[:3]) == [
        (1, 5, day(1), day(4), 2), (1, 5, day(8), day(10), 2), (1, 5, day(12), None, 1),
        (2, 5, day(2), None, 1)]


def items(spark, *rows):
    return frame(spark, "prior_items", [
        dict(item_id=i, title_id=i, branch_id=1, record_status_id=r, record_status_at=at)
        for i, r, at in rows])


def read(table):
    return sorted((r.item_id, r.record_status_id, r.record_status_at) for r in table.collect())


def plain_repair(value):
    text = unicodedata.normalize("NFKC", value).strip()
    if not re.match(r"\(oclc\)|\(ocolc\)", text, re.I | re.A) or text[:7].lower() != "(ocolc)":
        return None
    rest = re.sub(r"^(ocm|ocn|on)", "", text[7:].lstrip(), flags=re.I | re.A)
    number = int(rest) if re.fullmatch("[0-9]+", rest) else 0
    return number if 0 < number < 2 ** 63 else None


def test_repairs_by_hand_and_by_plain_code(spark, sf001):
    values = {"(OCoLC)ocm00012": 12, "（ＯＣｏＬＣ）１２": 12, "　(ocolc)\tON7\n": 7, "(OCoLC)12": None,
              "(OCoLC)ocm 12": None, "(OCoLC)0": None, "(OCoLC)1.5": None, "ocm12": None,
              "(OCoLC)ocn" + "9" * 19: None, "(OCoLC)on" + "0" * 30 + "5": 5, "(OCoLC)ocmocn5": None}
    rows = [dict(title_id=n, control_number=value) for n, value in enumerate(values)] * 2
    rows += [dict(title_id=0, control_number=None), dict(title_id=1, control_number="(OCoLC)3")]
    held = spark.createDataFrame([(1, 0), (2, 0), (1, 1)], "tenant_id int, title_id bigint")
    found = identifiers.identifier_repairs(frame(spark, "bib_control_numbers", rows), held).collect()
    assert {r.control_number: r.number for r in found} == {k: v for k, v in values.items() if v}
    assert len(found) == 4 and {r.title_id: r.members_gained for r in found} == {0: 2, 1: 0, 2: 0, 9: 0}
    numbers = jobs._numbers(spark, sf001)
    valid = {(r.title_id, r.number) for r in identifiers.normalize_identifiers(numbers).collect()}
    good = {(r.title_id, r.control_number) for r in numbers.filter(
        identifiers.parse_number(F.col("control_number")).isNotNull()).collect()}
    raw = {(r.title_id, r.control_number) for r in numbers.collect() if r.control_number is not None}
    expected = {(t, v): plain_repair(v) for t, v in raw - good if plain_repair(v)}
    repairs = jobs.identifier_repairs(spark, sf001).collect()
    assert {(r.title_id, r.control_number): r.number for r in repairs} == expected and expected
    assert all(r.members_gained == 0 for r in repairs if r.title_id in {t for t, _ in valid})


def test_corrections_by_hand(spark):
    schema = "tenant_id int, oclc_number string"
    made = replay.holdings_corrections(*[spark.createDataFrame([(1, n) for n in numbers], schema)
                                         for numbers in ("abcd", "cdefg", "e", "a")])
    assert sorted(map(tuple, made.collect())) == [(1, "b", "DELETE"), (1, "f", "ADD"), (1, "g", "ADD")]


def test_equal_catalogs_need_no_corrections(spark):
    cat = golden_catalog(spark)
    held = collection.full_holdings_snapshot(scope.scoped_items(cat.item_records, cat.org_units),
                                             cat.bib_records, cat.bib_control_numbers)
    since = "2024-03-10"
    assert held.count() and replay.holdings_corrections(
        held, held, feeds.add_feed(cat, since), feeds.delete_feed(cat, since)).count() == 0
