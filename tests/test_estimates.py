"""Estimates within their stated error, samples exact in size and repeatable."""

from pyspark.sql import functions as F

from shelfsync import jobs
from shelfsync.operators import estimates
from shelfsync.sources.catalog import read_table


def test_distinct_estimates_within_five_percent(spark, sf001):
    exact = {r.tenant_id: r.n for r in jobs.scope_items(spark, sf001).groupBy("tenant_id")
             .agg(F.count_distinct("title_id").alias("n")).collect()}
    for r in jobs.approx_distinct_titles(spark, sf001).collect():
        assert abs(r.titles_estimate - exact[r.tenant_id]) <= 0.05 * exact[r.tenant_id]
    history = read_table(spark, sf001, "item_history")
    exact_daily = {r.d: r.n for r in history.groupBy(F.to_date("changed_at").alias("d"))
                   .agg(F.count_distinct("item_id").alias("n")).collect()}
    for r in jobs.approx_daily_distinct_items(spark, sf001).collect():
        assert abs(r.items_estimate - exact_daily[r.change_date]) <= 0.05 * exact_daily[r.change_date]


def test_similarity_matches_overlap(spark, sf001):
    overlap = {(r.tenant_a, r.tenant_b): r for r in jobs.tenant_overlap(spark, sf001).collect()}
    for r in jobs.approx_tenant_similarity(spark, sf001).collect():
        assert 0.0 <= r.jaccard_estimate <= 1.0
        o = overlap.get((r.tenant_a, r.tenant_b))
        if o is not None:
            exact = o.shared_titles / (o.titles_a + o.titles_b - o.shared_titles)
            assert abs(r.jaccard_estimate - exact) <= 0.1 * exact + 1e-12
        else:
            assert r.jaccard_estimate < 0.2


def test_age_quantiles_are_ranks_of_real_ages(spark, sf001):
    import bisect
    import datetime as dt
    got = {r.tenant_id: r for r in jobs.approx_item_age_quantiles(spark, sf001).collect()}
    terminal = {7, 8, 9, 10, 11, 16, 20, 21}
    ages = {}
    run = dt.datetime(2025, 1, 1)
    for r in jobs._scoped(spark, sf001).collect():
        live = (r.record_status_id is not None and r.record_status_id != 4
                and r.item_status_id not in terminal)
        if live and r.first_available_at is not None:
            ages.setdefault(r.tenant_id, []).append(
                (run - r.first_available_at).total_seconds() / 86400)
    assert set(got) == set(ages)
    for tenant, values in ages.items():
        values.sort()
        n = len(values)
        for q, reported in ((0.5, got[tenant].p50_days), (0.9, got[tenant].p90_days)):
            low = bisect.bisect_left(values, reported - 1e-9)
            high = bisect.bisect_right(values, reported + 1e-9)
            assert high > low, "reported value is not an actual age"
            assert low - 0.01 * n - 1 <= q * n <= high + 0.01 * n + 1


def test_audit_sample_size_membership_and_seed(spark, sf001):
    feed = jobs.add_feed(spark, sf001)
    sizes = {r.tenant_id: r["count"] for r in feed.groupBy("tenant_id").count().collect()}
    one = estimates.feed_audit_sample(feed, k=3, seed=11)
    counts = {r.tenant_id: r["count"] for r in one.groupBy("tenant_id").count().collect()}
    assert counts == {t: min(3, n) for t, n in sizes.items()}
    assert one.subtract(feed).count() == 0
    again = estimates.feed_audit_sample(feed.repartition(5), k=3, seed=11)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, one.collect()))
