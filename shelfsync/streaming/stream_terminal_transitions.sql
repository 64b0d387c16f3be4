-- Entries into a terminal status per tenant and day.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id),
dedup AS (SELECT DISTINCT * FROM item_history)
SELECT s.tenant_id, CAST(h.changed_at AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS transitions, CAST(COUNT(DISTINCT h.item_id) AS BIGINT) AS items
FROM dedup h JOIN scoped s ON h.item_id = s.item_id
WHERE h.new_item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21) AND NOT coalesce(h.old_item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21), FALSE)
GROUP BY 1, 2
