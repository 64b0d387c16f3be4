-- Items, active, loans, deleted and titles per tenant and material type.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id)
SELECT tenant_id, material_type_id, CAST(COUNT(*) AS BIGINT) AS item_count,
       CAST(COUNT(*) FILTER (WHERE (record_status_id IS NOT NULL AND record_status_id <> 4 AND NOT coalesce(item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21), FALSE))) AS BIGINT) AS active_count,
       CAST(COUNT(*) FILTER (WHERE is_ill) AS BIGINT) AS ill_count,
       CAST(COUNT(*) FILTER (WHERE record_status_id = 4) AS BIGINT) AS deleted_count,
       CAST(COUNT(DISTINCT title_id) AS BIGINT) AS title_count
FROM scoped GROUP BY tenant_id, material_type_id
