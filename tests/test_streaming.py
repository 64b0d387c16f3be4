"""Streams over history files that arrive in batches, with restarts."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfsync.operators import history as batch
from shelfsync.sources.catalog import read_table
from shelfsync.streaming import history as streams


@pytest.fixture(scope="module")
def arrivals(spark, sf001, tmp_path_factory):
    """The sf0.01 history split into arrival-ordered files, repeats included."""
    source = tmp_path_factory.mktemp("arrivals")
    rows = read_table(spark, sf001, "item_history")
    ordered = rows.withColumn("_slot", F.ntile(6).over(
        __import__("pyspark.sql").sql.Window.orderBy("recorded_at", "history_id")))
    for slot in range(1, 7):
        part = ordered.filter(F.col("_slot") == slot).drop("_slot")
        part.coalesce(1).write.parquet(str(source / f"batch{slot}"))
    return rows, str(source)


def _stream(spark, source, slots, incoming, age=lambda slot: 0):
    """Copy the arrived batches into the incoming folder and stream it.

    ``age`` gives the seconds by which a batch's file is older than the first.
    """
    incoming = Path(incoming)
    incoming.mkdir(exist_ok=True)
    for slot in slots:
        part = next(Path(source, f"batch{slot}").glob("part-*.parquet"))
        target = incoming / f"batch{slot}.parquet"
        if not target.exists():
            shutil.copyfile(part, target)
            os.utime(target, (1_700_000_000 - age(slot),) * 2)
    return streams.history_stream(spark, str(incoming), max_files_per_trigger=1)


@pytest.mark.parametrize("age", [lambda slot: -slot, lambda slot: 0, lambda slot: slot],
                         ids=["ascending", "equal", "reversed"])
def test_landing_survives_restart(spark, arrivals, tmp_path, age):
    rows, source = arrivals
    table, ckpt, inbox = str(tmp_path / "t"), str(tmp_path / "c"), str(tmp_path / "in")
    streams.land_history(_stream(spark, source, [1, 2, 3], inbox, age), table, ckpt)
    streams.land_history(_stream(spark, source, [1, 2, 3, 4, 5, 6], inbox, age), table, ckpt)
    streams.land_history(_stream(spark, source, [1, 2, 3, 4, 5, 6], inbox), table, ckpt)
    landed = streams.landed_history(spark, table)
    assert landed.count() == landed.select("history_id").distinct().count()
    assert sorted(map(tuple, landed.collect())) == \
        sorted(map(tuple, batch.dedupe_history(rows).collect()))


def test_a_batch_that_runs_again_changes_nothing(spark, arrivals, tmp_path):
    rows, source = arrivals
    table, inbox = str(tmp_path / "t"), str(tmp_path / "in")
    for checkpoint in ("first", "lost"):
        streams.land_history(_stream(spark, source, [1, 2], inbox), table,
                             str(tmp_path / checkpoint))
    landed = streams.landed_history(spark, table)
    assert landed.count() == landed.select("history_id").distinct().count() > 0


def test_windows_and_recoveries_match_batch(spark, arrivals, tmp_path):
    rows, source = arrivals
    w_table, w_ckpt = str(tmp_path / "w"), str(tmp_path / "wc")
    r_table, r_ckpt = str(tmp_path / "r"), str(tmp_path / "rc")
    since = "2024-06-01"
    inbox = str(tmp_path / "in")
    for slots in ([1, 2], [1, 2, 3, 4, 5, 6]):
        streams.maintain_history_windows(_stream(spark, source, slots, inbox), w_table, w_ckpt)
        streams.maintain_recovery_events(_stream(spark, source, slots, inbox), since,
                                         r_table, r_ckpt)
    dedup = batch.dedupe_history(rows)
    expected = (dedup.groupBy(F.to_date("changed_at").cast("timestamp_ntz").alias("window_start"),
                              "branch_id")
                .agg(F.count(F.lit(1)).alias("changes"),
                     F.count_distinct("item_id").alias("items")))
    assert sorted(map(tuple, streams.history_windows(spark, w_table).collect())) == \
        sorted(map(tuple, expected.collect()))
    lost = dedup.filter(F.col("old_item_status_id").isin(7, 10, 11)
                        & (F.col("changed_at") >= F.lit("2024-06-01").cast("timestamp_ntz")))
    expected_r = lost.groupBy("item_id").agg(F.min("changed_at"), F.count(F.lit(1)))
    got_r = streams.recovery_events(spark, r_table).select("item_id", "first_event_at", "events")
    assert sorted(map(tuple, got_r.collect())) == sorted(map(tuple, expected_r.collect()))


def test_terminal_transitions_match_batch(spark, sf001, arrivals, tmp_path):
    from shelfsync import jobs
    rows, source = arrivals
    table, ckpt, inbox = str(tmp_path / "t"), str(tmp_path / "c"), str(tmp_path / "in")
    scoped = jobs._scoped(spark, sf001)
    for slots in ([1, 2, 3], [1, 2, 3, 4, 5, 6]):
        streams.maintain_terminal_transitions(_stream(spark, source, slots, inbox), scoped,
                                              table, ckpt)
    terminal = [7, 8, 9, 10, 11, 16, 20, 21]
    entering = (F.col("new_item_status_id").isin(terminal)
                & ~F.coalesce(F.col("old_item_status_id").isin(terminal), F.lit(False)))
    expected = (batch.dedupe_history(rows).filter(entering)
                .join(scoped.select("item_id", "tenant_id"), "item_id")
                .groupBy("tenant_id", F.to_date("changed_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("transitions"),
                     F.count_distinct("item_id").alias("items")))
    assert sorted(map(tuple, streams.terminal_transitions(spark, table).collect())) == \
        sorted(map(tuple, expected.collect()))


def test_streamed_exits_feed_the_add_recovery_test(spark, sf001, arrivals, tmp_path):
    from shelfsync.operators import feeds
    from shelfsync.sources.catalog import load_catalog
    rows, source = arrivals
    table, ckpt = str(tmp_path / "r"), str(tmp_path / "rc")
    streams.maintain_recovery_events(_stream(spark, source, [1, 2, 3, 4, 5, 6],
                                             str(tmp_path / "in")),
                                     "2024-06-01", table, ckpt)
    exits = streams.recovery_events(spark, table)
    catalog = load_catalog(spark, sf001)
    for since in ("2024-06-01", "2024-12-29"):
        from_stream = feeds.add_feed(catalog, since, recent_exits=exits)
        from_history = feeds.add_feed(catalog, since)
        assert sorted(map(tuple, from_stream.collect())) == \
            sorted(map(tuple, from_history.collect()))
