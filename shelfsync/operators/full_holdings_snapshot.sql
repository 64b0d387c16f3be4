-- Canonical numbers of every title each tenant holds now.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
branches AS (SELECT org_id AS branch_id, parent_org_id AS tenant_id FROM org_units WHERE parent_org_id IN (SELECT tenant_id FROM members)),
scoped AS (SELECT i.*, b.tenant_id FROM item_records i JOIN branches b ON i.branch_id = b.branch_id),
numbers AS (SELECT DISTINCT title_id, TRY_CAST(NULLIF(regexp_extract(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\) *([+-]?[0-9]+) *\z', 1), '') AS BIGINT) AS number FROM bib_control_numbers WHERE title_id IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\) *([+-]?[0-9]+) *\z', 1), '') AS BIGINT) IS NOT NULL),
canonical AS (SELECT title_id, MIN(number) AS number FROM numbers GROUP BY title_id),
held AS (SELECT DISTINCT tenant_id, title_id FROM scoped WHERE is_ill = FALSE AND record_status_id = 1 AND NOT coalesce(item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21), FALSE) AND title_id IN (SELECT title_id FROM bib_records))
SELECT DISTINCT h.tenant_id, '(OCoLC)' || CAST(c.number AS VARCHAR) AS oclc_number FROM held h JOIN canonical c ON h.title_id = c.title_id
