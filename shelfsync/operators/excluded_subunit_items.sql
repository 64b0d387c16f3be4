-- Items outside every member's branches, with the reason.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2)
SELECT i.item_id, i.branch_id, o.parent_org_id,
       CASE WHEN o.org_id IS NULL THEN 'unknown_branch' WHEN o.parent_org_id IS NULL THEN 'no_parent' ELSE 'not_member_child' END AS reason
FROM item_records i LEFT JOIN org_units o ON i.branch_id = o.org_id
WHERE o.org_id IS NULL OR o.parent_org_id IS NULL OR o.parent_org_id NOT IN (SELECT tenant_id FROM members)
