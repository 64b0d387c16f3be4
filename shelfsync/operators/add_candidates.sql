-- Titles the ADD feed reports, before identifiers.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id),
firsts AS (SELECT tenant_id, title_id, MIN(first_available_at) AS title_first_at FROM scoped GROUP BY tenant_id, title_id),
lost AS (SELECT item_id, MAX(CASE WHEN old_item_status_id IN (7, 10, 11) AND changed_at >= TIMESTAMP '2024-12-29 00:00:00' THEN 1 ELSE 0 END) AS flag FROM item_history GROUP BY item_id),
qualifying AS (
    SELECT DISTINCT s.tenant_id, s.title_id FROM scoped s
    JOIN firsts f ON s.tenant_id = f.tenant_id AND s.title_id = f.title_id
    LEFT JOIN lost l ON s.item_id = l.item_id
    WHERE s.title_id IN (SELECT title_id FROM bib_records)
      AND s.is_ill = FALSE AND s.record_status_id = 1
      AND ((s.first_available_at >= TIMESTAMP '2024-12-29 00:00:00' AND s.first_available_at = f.title_first_at)
        OR (s.item_status_id IN (1, 2, 3, 4, 5, 6) AND l.flag = 1)))
SELECT tenant_id, title_id FROM qualifying
