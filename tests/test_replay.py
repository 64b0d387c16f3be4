"""Multi-date jobs against brute force: one full feed run per date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import golden_catalog
from shelfsync.model import default_since
from shelfsync.operators import feeds
from shelfsync.plans import replay

FIRST, LAST = dt.date(2024, 3, 8), dt.date(2024, 3, 14)


def _days():
    day = FIRST
    while day <= LAST:
        yield day
        day += dt.timedelta(days=1)


def test_registered_merge_equals_sequential_application(spark, tmp_path):
    catalog = golden_catalog(spark)
    expected = {}
    for day in _days():
        run = feeds.sync_feeds(catalog, default_since(day)).collect()
        for r in run:
            if r.operation == "ADD":
                expected[(r.tenant_id, r.oclc_number)] = day
        for r in run:
            if r.operation == "DELETE":
                expected.pop((r.tenant_id, r.oclc_number), None)
    store = str(tmp_path / "store")
    got = replay.registered_holdings_merge(spark, catalog, FIRST, LAST, store)
    assert {(r.tenant_id, r.oclc_number): r.added_on for r in got.collect()} == expected
    again = replay.registered_holdings_merge(spark, catalog, FIRST, LAST, store)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))


def test_feed_delta_and_lookback(spark):
    catalog = golden_catalog(spark)
    r1, r2 = dt.date(2024, 3, 12), dt.date(2024, 3, 13)
    one = {tuple(r) for r in feeds.sync_feeds(catalog, default_since(r1)).collect()}
    two = {tuple(r) for r in feeds.sync_feeds(catalog, default_since(r2)).collect()}
    delta = {(r.tenant_id, r.operation, r.oclc_number): r.change
             for r in replay.feed_delta(catalog, r1, r2).collect()}
    assert delta == {**{k: "added" for k in two - one}, **{k: "dropped" for k in one - two}}
    rows = replay.lookback_comparison(catalog, r1).collect()
    assert {(r.tenant_id, r.lookback_days) for r in rows} == \
        {(t, d) for t in (10, 20, 30) for d in (2, 7)}
    by = {(r.tenant_id, r.lookback_days): (r.add_rows, r.delete_rows) for r in rows}
    for tenant in (10, 20, 30):
        assert by[(tenant, 2)][0] <= by[(tenant, 7)][0]
        assert by[(tenant, 2)][1] <= by[(tenant, 7)][1]


def test_ledger_in_two_steps_equals_one_step_and_daily_application(spark, tmp_path):
    catalog = golden_catalog(spark)
    middle = dt.date(2024, 3, 11)
    split_store = str(tmp_path / "split")
    replay.registered_holdings_merge(spark, catalog, FIRST, middle, split_store)
    two_steps = replay.registered_holdings_merge(spark, catalog, FIRST, LAST, split_store)
    one_step = replay.registered_holdings_merge(spark, catalog, FIRST, LAST,
                                                str(tmp_path / "whole"))
    daily = spark.createDataFrame([], replay.REGISTERED_SCHEMA)
    for day in _days():
        run = feeds.sync_feeds(catalog, default_since(day))
        daily = replay.apply_feed_run(daily, run.filter(F.col("operation") == "ADD"),
                                      run.filter(F.col("operation") == "DELETE"), day)
    expected = sorted(map(tuple, daily.collect()))
    assert sorted(map(tuple, two_steps.collect())) == expected
    assert sorted(map(tuple, one_step.collect())) == expected
    applied = spark.read.parquet(str(tmp_path / "split" / "applied"))
    assert sorted(r.run_date for r in applied.collect()) == list(_days())


def test_ledger_survives_a_stop_between_its_writes(spark, tmp_path, monkeypatch):
    catalog, store = golden_catalog(spark), str(tmp_path / "store")
    record = replay._record_runs

    def stop(*args):
        raise OSError("stopped")

    monkeypatch.setattr(replay, "_record_runs", stop)
    with pytest.raises(OSError):
        replay.registered_holdings_merge(spark, catalog, FIRST, LAST, store)
    monkeypatch.setattr(replay, "_record_runs", record)
    got = replay.registered_holdings_merge(spark, catalog, FIRST, LAST, store)
    whole = replay.registered_holdings_merge(spark, catalog, FIRST, LAST, str(tmp_path / "whole"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect())) != []


def test_ledger_returns_the_set_of_an_earlier_range(spark, tmp_path):
    catalog, middle = golden_catalog(spark), dt.date(2024, 3, 10)
    store = str(tmp_path / "store")
    later = replay.registered_holdings_merge(spark, catalog, FIRST, LAST, store)
    earlier = replay.registered_holdings_merge(spark, catalog, FIRST, middle, store)
    alone = replay.registered_holdings_merge(spark, catalog, FIRST, middle, str(tmp_path / "one"))
    assert sorted(map(tuple, earlier.collect())) == sorted(map(tuple, alone.collect()))
    assert sorted(map(tuple, earlier.collect())) != sorted(map(tuple, later.collect()))


def test_horizons_are_exact_and_start_at_the_earliest_date(spark):
    catalog, earliest = golden_catalog(spark), dt.datetime(2024, 3, 6)
    horizons = feeds.feed_horizons(catalog, earliest)
    assert horizons.filter(F.col("horizon") < F.lit(earliest)).count() == 0
    whole = feeds.feed_horizons(catalog, dt.datetime(1990, 1, 1))
    assert sorted(map(tuple, horizons.collect())) == sorted(
        tuple(r) for r in whole.collect() if r.horizon >= earliest)
