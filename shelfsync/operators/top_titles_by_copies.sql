-- Ten titles with most active copies per tenant.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id)
SELECT tenant_id, CAST(rnk AS INTEGER) AS rank, title_id, copies FROM (
    SELECT tenant_id, title_id, copies, row_number() OVER (PARTITION BY tenant_id ORDER BY copies DESC, title_id) AS rnk
    FROM (SELECT tenant_id, title_id, CAST(COUNT(*) AS BIGINT) AS copies FROM scoped WHERE (record_status_id IS NOT NULL AND record_status_id <> 4 AND NOT coalesce(item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21), FALSE)) GROUP BY 1, 2)) WHERE rnk <= 10
