-- Circulating scoped items that left a lost status since 2024-12-29.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id),
lost AS (SELECT item_id, MAX(CASE WHEN old_item_status_id IN (7, 10, 11) AND changed_at >= TIMESTAMP '2024-12-29 00:00:00' THEN 1 ELSE 0 END) AS flag FROM item_history GROUP BY item_id)
SELECT s.item_id, s.tenant_id, s.title_id FROM scoped s JOIN lost l ON s.item_id = l.item_id WHERE s.item_status_id IN (1, 2, 3, 4, 5, 6) AND l.flag = 1
