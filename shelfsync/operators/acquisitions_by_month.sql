-- New titles per tenant and month of first availability.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id),
firsts AS (SELECT tenant_id, title_id, MIN(first_available_at) AS title_first_at FROM scoped GROUP BY tenant_id, title_id)
SELECT tenant_id, CAST(date_trunc('month', title_first_at) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS new_titles FROM firsts WHERE title_first_at IS NOT NULL GROUP BY 1, 2
