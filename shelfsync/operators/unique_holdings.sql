-- Titles held by exactly one tenant, with its holding copies.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id)
SELECT title_id, ANY_VALUE(tenant_id) AS tenant_id, CAST(ANY_VALUE(copies) AS BIGINT) AS copies FROM (
    SELECT title_id, tenant_id, COUNT(*) AS copies FROM scoped
    WHERE is_ill = FALSE AND record_status_id = 1 AND NOT coalesce(item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21), FALSE)
      AND title_id IN (SELECT title_id FROM bib_records) GROUP BY 1, 2)
GROUP BY title_id HAVING COUNT(*) = 1
