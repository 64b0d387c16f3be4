-- ADD feed of every member system at since = 2024-12-29 00:00.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id),
numbers AS (SELECT DISTINCT title_id, TRY_CAST(NULLIF(regexp_extract(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\) *([+-]?[0-9]+) *\z', 1), '') AS BIGINT) AS number FROM bib_control_numbers WHERE title_id IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\) *([+-]?[0-9]+) *\z', 1), '') AS BIGINT) IS NOT NULL),
canonical AS (SELECT title_id, MIN(number) AS number FROM numbers GROUP BY title_id),
deleted AS (SELECT (SELECT record_status_id FROM record_statuses WHERE upper(name) = 'DELETED') AS id),
firsts AS (SELECT tenant_id, title_id, MIN(first_available_at) AS title_first_at FROM scoped GROUP BY tenant_id, title_id),
lost AS (SELECT item_id, MAX(CASE WHEN old_item_status_id IN (7, 10, 11) AND changed_at >= TIMESTAMP '2024-12-29 00:00:00' THEN 1 ELSE 0 END) AS flag FROM item_history GROUP BY item_id),
qualifying AS (
    SELECT DISTINCT s.tenant_id, s.title_id FROM scoped s
    JOIN firsts f ON s.tenant_id = f.tenant_id AND s.title_id = f.title_id
    LEFT JOIN lost l ON s.item_id = l.item_id
    WHERE s.title_id IN (SELECT title_id FROM bib_records)
      AND s.is_ill = FALSE AND s.record_status_id = 1
      AND ((s.first_available_at >= TIMESTAMP '2024-12-29 00:00:00' AND s.first_available_at = f.title_first_at)
        OR (s.item_status_id IN (1, 2, 3, 4, 5, 6) AND l.flag = 1))),
rollup AS (
    SELECT s.tenant_id, s.title_id,
        CAST(SUM(CASE WHEN s.record_status_id <> d.id AND NOT coalesce(s.item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21), FALSE) THEN 1 ELSE 0 END) AS BIGINT) AS active,
        CAST(SUM(CASE WHEN s.record_status_id = d.id AND s.record_status_at >= TIMESTAMP '2024-12-29 00:00:00' THEN 1 ELSE 0 END) AS BIGINT) AS deleted_in_period,
        CAST(SUM(CASE WHEN s.item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21) THEN 1 ELSE 0 END) AS BIGINT) AS terminal,
        CAST(COUNT(*) AS BIGINT) AS total
    FROM scoped s, deleted d GROUP BY s.tenant_id, s.title_id),
addfeed AS (
    SELECT DISTINCT q.tenant_id, '' AS lsn, '(OCoLC)' || CAST(c.number AS VARCHAR) AS oclc_number
    FROM qualifying q JOIN canonical c ON q.title_id = c.title_id),
delfeed AS (
    SELECT DISTINCT r.tenant_id, '' AS lsn, '(OCoLC)' || CAST(n.number AS VARCHAR) AS oclc_number
    FROM rollup r JOIN numbers n ON r.title_id = n.title_id
    WHERE r.active = 0 AND (r.deleted_in_period > 0 OR r.terminal = r.total))
SELECT * FROM addfeed
