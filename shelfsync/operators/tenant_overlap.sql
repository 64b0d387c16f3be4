-- Titles held by both members of each pair.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id),
held AS (SELECT DISTINCT tenant_id, title_id FROM scoped WHERE is_ill = FALSE AND record_status_id = 1 AND NOT coalesce(item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21), FALSE) AND title_id IN (SELECT title_id FROM bib_records))
SELECT a.tenant_id AS tenant_a, b.tenant_id AS tenant_b, CAST(COUNT(*) AS BIGINT) AS shared_titles,
       CAST(ANY_VALUE(ca.n) AS BIGINT) AS titles_a, CAST(ANY_VALUE(cb.n) AS BIGINT) AS titles_b
FROM held a JOIN held b ON a.title_id = b.title_id AND a.tenant_id < b.tenant_id
JOIN (SELECT tenant_id, COUNT(*) AS n FROM held GROUP BY 1) ca ON ca.tenant_id = a.tenant_id
JOIN (SELECT tenant_id, COUNT(*) AS n FROM held GROUP BY 1) cb ON cb.tenant_id = b.tenant_id
GROUP BY a.tenant_id, b.tenant_id
