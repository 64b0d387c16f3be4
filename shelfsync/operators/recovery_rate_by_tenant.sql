-- Share of ever-lost items that came back, per tenant.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id),
dedup AS (SELECT DISTINCT * FROM item_history)
SELECT tenant_id, lost_items, recovered_items, recovered_items / lost_items AS rate FROM (
    SELECT s.tenant_id,
           CAST(COUNT(*) FILTER (WHERE f.was_lost) AS BIGINT) AS lost_items,
           CAST(COUNT(*) FILTER (WHERE f.was_lost AND f.came_back) AS BIGINT) AS recovered_items
    FROM scoped s JOIN (SELECT item_id, bool_or(new_item_status_id IN (7, 10, 11)) AS was_lost,
                              bool_or(old_item_status_id IN (7, 10, 11) AND new_item_status_id IN (1, 2, 3, 4, 5, 6)) AS came_back
                       FROM dedup GROUP BY item_id) f ON s.item_id = f.item_id
    GROUP BY s.tenant_id) WHERE lost_items > 0
