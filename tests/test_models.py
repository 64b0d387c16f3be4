"""The loss-risk model and the DELETE forecast against plain versions and on unseen months."""

import datetime as dt
import random

import pytest
from conftest import frame
from pyspark.sql import functions as F

from shelfsync import jobs
from shelfsync.model import DEFAULT_POLICY
from shelfsync.operators import models


def test_loss_model_ranks_better_than_age(spark, data_root):
    found = jobs.loss_risk_accuracy(spark, str(data_root / "sf0.1")).first()
    assert found.lost >= 3000 and found.auc >= found.newest_first_auc > 0.55


def test_scores_use_nothing_later(spark, sf001):
    scoped, history = jobs._scoped(spark, sf001), jobs._history(spark, sf001)
    rows = models.loss_risk_evaluation(scoped, history, "2024-01-01", "2025-01-01").collect()
    assert len({r.item_id for r in rows}) == len(rows) and {r.was_lost for r in rows} == {True, False}
    assert all(0 <= r.score <= 1 for r in rows)
    # What was recorded later, repeated rows and today's item columns make no difference.
    known = history.filter(F.col("recorded_at") <= F.lit("2024-01-01").cast("timestamp_ntz"))
    changed = scoped.withColumns({"item_status_id": F.lit(7), "modified_at": F.col("created_at")})
    again = models.loss_risk_evaluation(changed, known.union(known), "2024-01-01", "2025-01-01")
    scores = {r.item_id: r.score for r in again.collect()}
    common = [r for r in rows if r.item_id in scores]
    assert len(common) > 0.99 * len(rows)
    assert all(scores[r.item_id] == pytest.approx(r.score, abs=1e-9) for r in common)


def test_scores_cover_active_copies(spark, sf001):
    scores = jobs.loss_risk_model(spark, sf001)
    got = scores.collect()
    assert got and all(0.0 <= r.risk_score <= 1.0 for r in got)
    assert len({r.item_id for r in got}) == len(got)
    active = jobs._scoped(spark, sf001).filter(
        DEFAULT_POLICY.is_active(F.col("item_status_id"), F.col("record_status_id")))
    assert {r.item_id for r in got} == {r.item_id for r in active.select("item_id").collect()}


def test_accuracy_equals_all_pairs(spark):
    pick = random.Random(5)
    rows = [(pick.choice([None, *range(12)]), pick.random() < 0.3) for _ in range(300)]
    table = spark.createDataFrame(rows, "place int, hit boolean")
    value = {None: -1}
    pairs = [(value.get(a, a), value.get(b, b)) for a, hit in rows if hit for b, other in rows if not other]
    expected = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in pairs) / len(pairs)
    piece = F.coalesce(F.floor(F.col("place") / 5), F.lit(-1))
    assert models.ranking_accuracy(table, "place", piece, "hit") == pytest.approx(expected)
    assert models.ranking_accuracy(table.filter("hit"), "place", piece, "hit") is None


def test_volumes_by_hand(spark):
    def at(month):
        return dt.datetime(2024, month, 5)
    # (item, title, item status, record status, deleted at)
    items = [(1, 1, 1, 4, at(2)), (2, 1, 1, 4, at(3)), (3, 2, 1, 4, at(3)), (4, 2, 1, 1, None),
             (5, 3, 7, 1, None), (6, 3, 11, 4, at(3)), (7, 4, 1, 4, None), (8, 5, 7, None, None)]
    scoped = spark.createDataFrame(
        [(1, *row) for row in items], "tenant_id int, item_id bigint, title_id bigint, "
        "item_status_id int, record_status_id int, record_status_at timestamp_ntz")
    rollup = scoped.groupBy("tenant_id", "title_id").agg(
        F.count_if((F.col("record_status_id") != 4) & ~F.col("item_status_id").isin(7, 11)).alias("active"),
        F.count_if(F.col("item_status_id").isin(7, 11)).alias("terminal"), F.count("item_id").alias("total"))
    history = frame(spark, "item_history", [dict(history_id=n, item_id=i, changed_at=at(m)) for n, (i, m)
                                            in enumerate([(5, 1), (5, 6), (6, 4), (1, 9), (8, 7)])])
    numbers = frame(spark, "bib_control_numbers", [
        dict(title_id=t, control_number=f"(OCoLC){n}") for t, n in
        [(1, 10), (1, 11), (2, 20), (3, 11), (3, 30), (4, 40), (5, 50), (5, 50)]])
    found = models.delete_volumes(scoped, rollup, history, numbers).collect()
    # March: numbers 10 and 11 of title 1, 11 and 30 of title 3; June: title 3, July: title 5.
    assert {(r.month.month, r.rows) for r in found} == {(2, 2), (3, 3), (6, 2), (7, 1)}


def test_forecasts_by_plain_code_and_bar(spark, sf001):
    pick = random.Random(6)
    months = [dt.date(2023 + n // 12, n % 12 + 1, 1) for n in range(24)]
    rows = {(t, m): pick.randrange(40) for t in (1, 2) for m in months if pick.random() < 0.8}
    orgs = frame(spark, "org_units", [dict(org_id=t, org_level=2) for t in (1, 2, 3)])
    volumes = spark.createDataFrame([(t, m, n) for (t, m), n in rows.items()],
                                    "tenant_id int, month date, rows bigint")
    found = models.forecast_backtest(volumes, orgs, months[12], months[23]).collect()
    assert len(found) == 36
    for r in found:
        now = months.index(r.month)
        recent = [rows.get((r.tenant_id, m), 0) for m in months[now - 6:now]]
        pool = [sum(rows.get((t, m), 0) for t in (1, 2) for m in months[low:low + 6])
                for low in (now - 6, now - 12)]
        growth = ((pool[0] + 1) / (pool[1] + 1)) ** (1 / 6)
        assert r.forecast_rows == pytest.approx(sum(recent) / 6 * growth ** 3.5)
        assert (r.actual_rows, r.previous_rows) == (rows.get((r.tenant_id, r.month), 0),
                                                    rows.get((r.tenant_id, months[now - 1]), 0))
        assert r.error == pytest.approx(r.forecast_rows - r.actual_rows)
    ahead = models.withdrawal_forecast(volumes, orgs, months[23]).collect()
    assert {r.month for r in ahead} == {dt.date(2025, m, 1) for m in (1, 2, 3)} and len(ahead) == 9
    errors = jobs.withdrawal_forecast_errors(spark, sf001).first()
    assert errors.actual_rows >= 400 and errors.forecast_error <= errors.previous_month_error
