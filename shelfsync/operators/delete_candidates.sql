-- Titles with nothing active that were recently deleted or are wholly terminal.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id),
deleted AS (SELECT (SELECT record_status_id FROM record_statuses WHERE upper(name) = 'DELETED') AS id),
rollup AS (
    SELECT s.tenant_id, s.title_id,
        CAST(SUM(CASE WHEN s.record_status_id <> d.id AND NOT coalesce(s.item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21), FALSE) THEN 1 ELSE 0 END) AS BIGINT) AS active,
        CAST(SUM(CASE WHEN s.record_status_id = d.id AND s.record_status_at >= TIMESTAMP '2024-12-29 00:00:00' THEN 1 ELSE 0 END) AS BIGINT) AS deleted_in_period,
        CAST(SUM(CASE WHEN s.item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21) THEN 1 ELSE 0 END) AS BIGINT) AS terminal,
        CAST(COUNT(*) AS BIGINT) AS total
    FROM scoped s, deleted d GROUP BY s.tenant_id, s.title_id)
SELECT tenant_id, title_id FROM rollup WHERE active = 0 AND (deleted_in_period > 0 OR terminal = total)
