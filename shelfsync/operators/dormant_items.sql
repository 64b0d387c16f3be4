-- Active copies available before 2023-01-01 with no checkout since.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id)
SELECT s.tenant_id, s.item_id, s.title_id, c.last_checkout_at FROM scoped s
LEFT JOIN (SELECT item_id, MAX(changed_at) AS last_checkout_at FROM item_history WHERE new_item_status_id = 2 GROUP BY item_id) c ON s.item_id = c.item_id
WHERE (s.record_status_id IS NOT NULL AND s.record_status_id <> 4 AND NOT coalesce(s.item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21), FALSE))
  AND s.first_available_at < TIMESTAMP '2023-01-01 00:00:00'
  AND (c.last_checkout_at IS NULL OR c.last_checkout_at < TIMESTAMP '2023-01-01 00:00:00')
