"""Validation and parsing of control numbers."""

import pytest
from pyspark.sql import functions as F

from shelfsync.functions.identifiers import format_number, has_prefix, parse_number
from shelfsync.operators.identifiers import canonical_identifier, normalize_identifiers

CASES = [
    ("(OCoLC)12", 12), ("(OCoLC)0012", 12), ("(ocolc)12", 12), ("(OCoLC) 12 ", 12),
    ("(OCoLC)+12", 12), ("(OCoLC)-12", -12),
    ("(OCoLC)9223372036854775807", 9223372036854775807),
    ("(OCoLC)9223372036854775808", None), ("(OCoLC)12.5", None), ("(OCoLC)1e5", None),
    ("(OCoLC)$5", None), ("(OCoLC)+", None), ("(OCoLC)ocm12", None), ("(OCoLC)", None),
    (" (OCoLC)12", None), ("(DLC)12", None), ("x", None), (None, None),
    ("(OCoLC)12\n", None), ("(OCoLC)\t12", None), ("(OCoLC)1 2", None),
    ("(OCoLC)1-2", None), ("(OCoLC)１２", None), ("(OCoLC)٣", None),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(v,) for v, _ in CASES], "v string")
    got = [r.n for r in df.select(parse_number(F.col("v")).alias("n")).collect()]
    assert got == [n for _, n in CASES]


def test_prefix_and_format(spark):
    df = spark.createDataFrame([("(oCoLc)x",), ("(DLC)1",), (None,)], "v string")
    assert [r.p for r in df.select(has_prefix(F.col("v")).alias("p")).collect()] == \
        [True, False, False]
    one = spark.createDataFrame([(-7,)], "n bigint").select(format_number(F.col("n")).alias("s"))
    assert one.first().s == "(OCoLC)-7"


def test_normalize_and_canonical(spark):
    rows = [(1, "(OCoLC)1000"), (1, "(OCoLC)0099"), (1, "(ocolc)99 "), (1, "(DLC)5"),
            (2, "(OCoLC)ocm5"), (3, "(OCoLC)7"), (3, "(OCoLC)7")]
    df = spark.createDataFrame(rows, "title_id bigint, control_number string")
    assert sorted(tuple(r) for r in normalize_identifiers(df).collect()) == \
        [(1, 99), (1, 1000), (3, 7)]
    assert sorted(tuple(r) for r in canonical_identifier(df).collect()) == [(1, 99), (3, 7)]


@pytest.mark.parametrize("spelling", ["(OCOLC)42", "(ocolc) 42", "(OcOlC)00042  "])
def test_prefix_case_and_padding_do_not_matter(spark, spelling):
    df = spark.createDataFrame([(spelling,)], "v string")
    assert df.select(parse_number(F.col("v")).alias("n")).first().n == 42
