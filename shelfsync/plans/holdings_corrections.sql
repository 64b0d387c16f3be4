-- Numbers held at only one of two runs (2024-12-01 and today) that no feed since has reported.
WITH numbers AS (
    SELECT DISTINCT title_id, TRY_CAST(NULLIF(regexp_extract(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\) *([+-]?[0-9]+) *\z', 1), '') AS BIGINT) AS number
    FROM bib_control_numbers),
lowest AS (SELECT title_id, MIN(number) AS number FROM numbers GROUP BY title_id HAVING MIN(number) IS NOT NULL),
copies AS (
    SELECT i.*, b.parent_org_id AS tenant_id FROM item_records i JOIN org_units b ON i.branch_id = b.org_id
    JOIN org_units m ON b.parent_org_id = m.org_id AND m.org_level = 2),
prior_copies AS (
    SELECT i.*, b.parent_org_id AS tenant_id FROM prior_items i JOIN prior_org_units b ON i.branch_id = b.org_id
    JOIN prior_org_units m ON b.parent_org_id = m.org_id AND m.org_level = 2),
held AS (
    SELECT DISTINCT is_now, tenant_id, number FROM (
        SELECT TRUE AS is_now, tenant_id, title_id, is_ill, record_status_id, item_status_id FROM copies
        UNION ALL SELECT FALSE, tenant_id, title_id, is_ill, record_status_id, item_status_id FROM prior_copies)
    JOIN lowest USING (title_id)
    WHERE NOT is_ill AND record_status_id = 1 AND title_id IN (SELECT title_id FROM bib_records)
      AND (item_status_id IS NULL OR item_status_id NOT IN (7, 8, 9, 10, 11, 16, 20, 21))),
titles AS (
    SELECT tenant_id, title_id, MIN(first_available_at) AS first_at,
           COUNT(*) FILTER (WHERE record_status_id <> 4 AND coalesce(item_status_id NOT IN (7, 8, 9, 10, 11, 16, 20, 21), TRUE)) AS active,
           COUNT(*) FILTER (WHERE record_status_id = 4 AND record_status_at >= TIMESTAMP '2024-12-01') AS recent,
           COUNT(*) FILTER (WHERE item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21)) AS terminal, COUNT(*) AS total
    FROM copies GROUP BY ALL),
added AS (
    SELECT DISTINCT c.tenant_id, l.number FROM copies c JOIN titles t USING (tenant_id, title_id) JOIN lowest l USING (title_id)
    WHERE NOT c.is_ill AND c.record_status_id = 1 AND title_id IN (SELECT title_id FROM bib_records)
      AND ((c.first_available_at = t.first_at AND t.first_at >= TIMESTAMP '2024-12-01')
           OR (c.item_status_id BETWEEN 1 AND 6 AND c.item_id IN (
               SELECT item_id FROM item_history WHERE old_item_status_id IN (7, 10, 11) AND changed_at >= TIMESTAMP '2024-12-01')))),
withdrawn AS (
    SELECT DISTINCT tenant_id, number FROM titles JOIN numbers USING (title_id)
    WHERE active = 0 AND (recent > 0 OR terminal = total) AND number IS NOT NULL)
SELECT tenant_id, '(OCoLC)' || number AS oclc_number, CASE WHEN bool_or(is_now) THEN 'ADD' ELSE 'DELETE' END AS operation
FROM held h GROUP BY tenant_id, number
HAVING COUNT(*) = 1
   AND CASE WHEN bool_or(is_now) THEN (tenant_id, number) NOT IN (SELECT (tenant_id, number) FROM added)
            ELSE (tenant_id, number) NOT IN (SELECT (tenant_id, number) FROM withdrawn) END
