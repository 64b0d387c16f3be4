"""Items that change members between two runs, on rows made up for the test."""

from conftest import frame

from shelfsync.operators.scope import tenant_scope_changes


def _tree(spark, parents):
    members = [dict(org_id=t, parent_org_id=1, org_level=2) for t in (10, 20)]
    branches = [dict(org_id=b, parent_org_id=p, org_level=3) for b, p in parents.items()]
    return frame(spark, "org_units", members + branches)


def test_moved_items_and_moved_branches(spark):
    before = _tree(spark, {11: 10, 12: 10, 13: 10, 21: 20, 22: None})
    now = _tree(spark, {11: 10, 12: 10, 13: 20, 21: 20, 22: 20})
    # item: (branch then, branch now); 1 moved itself, 2 with its branch, 3 within
    # its member, 4 from no member, 5 is new, 6 is gone, 7 stays.
    places = {1: (11, 21), 2: (13, 13), 3: (11, 12), 4: (22, 22), 5: (None, 21), 6: (11, None),
              7: (21, 21)}
    then = [dict(item_id=i, title_id=1, branch_id=b) for i, (b, _) in places.items() if b]
    today = [dict(item_id=i, title_id=2, branch_id=b) for i, (_, b) in places.items() if b]
    got = tenant_scope_changes(frame(spark, "prior_items", then + then[:1]), before,
                               frame(spark, "item_records", today), now)
    assert sorted(map(tuple, got.collect())) == [(1, 2, 10, 20, 11, 21), (2, 2, 10, 20, 13, 13)]
