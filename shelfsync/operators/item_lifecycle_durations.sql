-- Life in days of deleted copies per tenant.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id)
SELECT tenant_id, CAST(COUNT(*) AS BIGINT) AS deleted_items, AVG(d) AS mean_days, MIN(d) AS min_days, MAX(d) AS max_days FROM (
    SELECT tenant_id, date_diff('microsecond', first_available_at, record_status_at) / 86400000000.0 AS d FROM scoped
    WHERE record_status_id = 4 AND first_available_at IS NOT NULL AND record_status_at IS NOT NULL) GROUP BY tenant_id
