-- First copies of a title at a tenant, available since 2024-12-29.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id),
firsts AS (SELECT tenant_id, title_id, MIN(first_available_at) AS title_first_at FROM scoped GROUP BY tenant_id, title_id)
SELECT s.item_id, s.tenant_id, s.title_id, s.first_available_at FROM scoped s JOIN firsts f ON s.tenant_id = f.tenant_id AND s.title_id = f.title_id WHERE s.first_available_at >= TIMESTAMP '2024-12-29 00:00:00' AND s.first_available_at = f.title_first_at
