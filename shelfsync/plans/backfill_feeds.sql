-- Feed sizes of every daily run from 2024-12-01 to 2024-12-31 (since = run date minus two days), per enabled feed, recomputed for each date.
WITH runs AS (SELECT CAST(d AS DATE) AS run_date, CAST(CAST(d AS DATE) AS TIMESTAMP) - INTERVAL 2 DAY AS since FROM generate_series(DATE '2024-12-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id),
numbers AS (SELECT DISTINCT title_id, TRY_CAST(NULLIF(regexp_extract(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\) *([+-]?[0-9]+) *\z', 1), '') AS BIGINT) AS number FROM bib_control_numbers WHERE title_id IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\) *([+-]?[0-9]+) *\z', 1), '') AS BIGINT) IS NOT NULL),
canonical AS (SELECT title_id, MIN(number) AS number FROM numbers GROUP BY title_id),
deleted AS (SELECT (SELECT record_status_id FROM record_statuses WHERE upper(name) = 'DELETED') AS id),
firsts AS (SELECT tenant_id, title_id, MIN(first_available_at) AS title_first_at FROM scoped GROUP BY tenant_id, title_id),
lost AS (SELECT DISTINCT h.item_id, r.run_date FROM item_history h JOIN runs r ON h.changed_at >= r.since WHERE h.old_item_status_id IN (7, 10, 11)),
qualifying AS (
    SELECT DISTINCT r.run_date, s.tenant_id, s.title_id
    FROM scoped s JOIN firsts f ON s.tenant_id = f.tenant_id AND s.title_id = f.title_id
    CROSS JOIN runs r
    LEFT JOIN lost l ON l.item_id = s.item_id AND l.run_date = r.run_date
    WHERE s.title_id IN (SELECT title_id FROM bib_records)
      AND s.is_ill = FALSE AND s.record_status_id = 1
      AND ((s.first_available_at >= r.since AND s.first_available_at = f.title_first_at)
        OR (s.item_status_id IN (1, 2, 3, 4, 5, 6) AND l.item_id IS NOT NULL))),
rollup AS (
    SELECT r.run_date, s.tenant_id, s.title_id,
        SUM(CASE WHEN s.record_status_id <> d.id AND NOT coalesce(s.item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21), FALSE) THEN 1 ELSE 0 END) AS active,
        SUM(CASE WHEN s.record_status_id = d.id AND s.record_status_at >= r.since THEN 1 ELSE 0 END) AS deleted_in_period,
        SUM(CASE WHEN s.item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21) THEN 1 ELSE 0 END) AS terminal,
        COUNT(*) AS total
    FROM scoped s CROSS JOIN deleted d CROSS JOIN runs r GROUP BY r.run_date, s.tenant_id, s.title_id),
feeds AS (
    SELECT DISTINCT q.run_date, q.tenant_id, 'ADD' AS operation, '(OCoLC)' || CAST(c.number AS VARCHAR) AS oclc_number
    FROM qualifying q JOIN canonical c ON q.title_id = c.title_id
    UNION
    SELECT DISTINCT r.run_date, r.tenant_id, 'DELETE', '(OCoLC)' || CAST(n.number AS VARCHAR)
    FROM rollup r JOIN numbers n ON r.title_id = n.title_id
    WHERE r.active = 0 AND (r.deleted_in_period > 0 OR r.terminal = r.total)),
entries AS (SELECT DISTINCT * FROM member_settings),
checked AS (
    SELECT *, CASE
        WHEN organization_id IS NULL THEN 'bad'
        WHEN NOT regexp_full_match(trim(organization_id, ' '), '[0-9]+') THEN 'bad'
        WHEN TRY_CAST(trim(organization_id, ' ') AS INTEGER) IS NULL THEN 'bad'
        WHEN organization_name IS NULL OR organization_name = '' THEN 'bad'
        WHEN filename_prefix IS NULL OR filename_prefix = '' THEN 'bad'
        WHEN contains(filename_prefix, '/') OR contains(filename_prefix, '\') THEN 'bad'
        END AS reason FROM entries),
valid AS (SELECT *, TRY_CAST(trim(organization_id, ' ') AS INTEGER) AS tenant_id FROM checked WHERE reason IS NULL),
tenants AS (SELECT tenant_id, collection_id_add AS add_collection_id, collection_id_del AS delete_collection_id
    FROM valid WHERE tenant_id IN (SELECT tenant_id FROM valid GROUP BY tenant_id HAVING COUNT(*) = 1)),
ops AS (
    SELECT tenant_id, 'ADD' AS operation FROM tenants WHERE add_collection_id <> ''
    UNION ALL
    SELECT tenant_id, 'DELETE' FROM tenants WHERE delete_collection_id <> '')
SELECT r.run_date, o.tenant_id, o.operation, CAST(COUNT(f.oclc_number) AS BIGINT) AS row_count
FROM ops o CROSS JOIN runs r
LEFT JOIN feeds f ON f.run_date = r.run_date AND f.tenant_id = o.tenant_id AND f.operation = o.operation
GROUP BY r.run_date, o.tenant_id, o.operation
