"""Each query against the SQL statement of its result, on the sf0.01 tables."""

import decimal

import duckdb
import pytest

from shelfsync import jobs, oracles

TABLES = ["org_units", "item_statuses", "record_statuses", "member_settings", "bib_records",
          "bib_control_numbers", "item_records", "item_history",
          "prior_items", "prior_org_units"]


def _norm(value):
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{sf001}/{table}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(oracles.available()))
def test_query_matches_sql(spark, duck, sf001, name):
    result = duck.execute(oracles.available()[name])
    expected_cols = [d[0] for d in result.description]
    expected = _rows(result.fetchall())
    got = getattr(jobs, name)(spark, sf001)
    assert got.columns == expected_cols
    assert _rows(got.collect()) == expected
