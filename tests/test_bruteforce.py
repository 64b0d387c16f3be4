"""Queries without a SQL statement, against plain-Python versions."""

import re
import unicodedata

from shelfsync import jobs
from shelfsync.operators import identifiers, quality
from shelfsync.plans import replay
from shelfsync.sources.catalog import read_table

NUMBER = re.compile(r"\([Oo][Cc][Oo][Ll][Cc]\) *([+-]?[0-9]+) *")


def _number(text):
    if text is None:
        return None
    match = NUMBER.fullmatch(text)
    if not match:
        return None
    value = int(match.group(1))
    return value if -2**63 <= value < 2**63 else None


def test_clusters_equal_union_find(spark, sf001):
    rows = read_table(spark, sf001, "bib_control_numbers").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_title = {}
    for r in rows:
        n = _number(r.control_number)
        if n is None or r.title_id is None:
            continue
        parent.setdefault(r.title_id, r.title_id)
        if n in first_title:
            a, b = find(r.title_id), find(first_title[n])
            parent[max(a, b)] = min(a, b)
        else:
            first_title[n] = r.title_id
    members = {}
    for t in parent:
        members.setdefault(find(t), []).append(t)
    expected = {t: (min(ts), len(ts)) for ts in members.values() for t in ts}
    got = {r.title_id: (r.cluster_id, r.cluster_size) for r in jobs.bib_clusters(spark, sf001).collect()}
    assert got == expected


def test_clusters_follow_chains(spark):
    # Invented control numbers: 1-2 share 10, 2-3 share 20 (another spelling), 4 alone.
    rows = [(1, "(OCoLC)10"), (2, "(ocolc)0010"), (2, "(OCoLC)20"), (3, "(OCoLC) 20 "),
            (4, "(OCoLC)30"), (5, "(OCoLC)ocm10"), (5, None)]
    df = spark.createDataFrame(rows, "title_id bigint, control_number string")
    got = sorted(tuple(r) for r in identifiers.bib_clusters(df).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]


def _fold(text):
    return None if text is None else " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def test_duplicate_titles_equal_direct_grouping(spark, sf001):
    rows = read_table(spark, sf001, "bib_records").collect()
    groups = {}
    for r in rows:
        groups.setdefault((_fold(r.title), _fold(r.author)), []).append(r.title_id)
    expected = {t: (min(ids), len(ids)) for ids in groups.values() if len(ids) > 1 for t in ids}
    got = {r.title_id: (r.group_id, r.group_size)
           for r in jobs.duplicate_title_candidates(spark, sf001).collect()}
    assert got == expected


def test_duplicate_title_laws(spark):
    # Invented titles: case, full-width letters and spacing fold together; accents do not.
    rows = [(1, "The Cat", None), (2, "  the   CAT ", None), (3, "Ｔｈｅ Ｃａｔ", None),
            (4, "The Cát", None), (5, "The Cat", "Ann"), (6, "the cat", "ANN")]
    df = spark.createDataFrame(rows, "title_id bigint, title string, author string")
    got = sorted(tuple(r) for r in quality.duplicate_title_candidates(df).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 2), (6, 5, 2)]


def test_identifier_rejects_equal_direct_check(spark, sf001):
    rows = read_table(spark, sf001, "bib_control_numbers").collect()
    expected = {(str(r.title_id), r.control_number) for r in rows
                if r.control_number is not None and r.control_number[:7].upper() == "(OCOLC)"
                and _number(r.control_number) is None}
    got = {(r.key, r.value) for r in jobs.reject_report(spark, sf001).collect()
           if r.kind == "identifier"}
    assert got == expected


def test_drift_is_the_difference_of_two_sets(spark):
    registered = spark.createDataFrame([(1, "(OCoLC)1", None), (1, "(OCoLC)2", None)],
                                       replay.REGISTERED_SCHEMA)
    snapshot = spark.createDataFrame([(1, "(OCoLC)2"), (2, "(OCoLC)3")],
                                     "tenant_id int, oclc_number string")
    got = sorted(tuple(r) for r in replay.holdings_drift(registered, snapshot).collect())
    assert got == [(1, "(OCoLC)1", "stale"), (2, "(OCoLC)3", "missing")]
