-- Scoped items that are not loans and have a final record.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id)
SELECT item_id, tenant_id, title_id FROM scoped WHERE is_ill = FALSE AND record_status_id = 1
