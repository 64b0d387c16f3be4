-- Deleted copies and titles per tenant and month.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id)
SELECT tenant_id, CAST(date_trunc('month', record_status_at) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS deleted_items, CAST(COUNT(DISTINCT title_id) AS BIGINT) AS deleted_titles FROM scoped WHERE record_status_id = 4 AND record_status_at IS NOT NULL GROUP BY 1, 2
