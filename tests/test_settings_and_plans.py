"""Settings parsing, rejects, and properties of the physical plans."""

import json
from shelfsync import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_plans_stay_in_the_jvm_and_push_filters(spark, sf001):
    for name in ("add_feed", "delete_feed"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    from shelfsync.operators.holdings import recently_lost_items
    from shelfsync.sources.catalog import read_table
    lost = _plan(recently_lost_items(read_table(spark, sf001, "item_history"), jobs.SINCE))
    assert "PushedFilters: [" in lost and "old_item_status_id" in lost.split("PushedFilters")[1]
    assert "GreaterThanOrEqual(changed_at" in lost
    # The day's candidate titles filter the identifier table where it is scanned.
    feed = _plan(jobs.add_feed(spark, sf001))
    assert "BroadcastHashJoin" in feed and "LeftSemi" in feed


def test_all_jobs_run_on_odd_tables(spark, data_root):
    odd = data_root.parent / "odd" if not (data_root / "odd").exists() else data_root / "odd"
    if not odd.exists():
        import pytest
        pytest.skip("no odd tables next to the test data")
    for name in ("add_feed", "delete_feed", "load_tenants", "reject_report",
                 "catalog_integrity_report", "bib_clusters", "duplicate_title_candidates",
                 "org_descendants", "status_history_mismatch"):
        getattr(jobs, name)(spark, str(odd)).collect()
