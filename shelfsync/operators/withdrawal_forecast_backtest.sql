-- DELETE rows of each member and month of 2024, the month before and the forecast.
WITH members AS (SELECT org_id AS tenant_id FROM org_units WHERE org_level = 2),
copies AS (SELECT i.*, b.parent_org_id AS tenant_id FROM item_records i JOIN org_units b ON i.branch_id = b.org_id
           WHERE b.parent_org_id IN (SELECT tenant_id FROM members)),
numbers AS (
    SELECT DISTINCT title_id, TRY_CAST(NULLIF(regexp_extract(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\) *([+-]?[0-9]+) *\z', 1), '') AS BIGINT) AS number
    FROM bib_control_numbers),
gone AS (
    SELECT tenant_id, title_id, bool_and(coalesce(item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21), FALSE)) AS all_terminal
    FROM copies GROUP BY ALL
    HAVING count(*) FILTER (record_status_id <> 4 AND coalesce(item_status_id NOT IN (7, 8, 9, 10, 11, 16, 20, 21), TRUE)) = 0),
due AS (
    SELECT tenant_id, title_id, date_trunc('month', record_status_at) AS month FROM copies JOIN gone USING (tenant_id, title_id)
    WHERE record_status_id = 4 AND record_status_at IS NOT NULL
    UNION
    SELECT tenant_id, title_id, date_trunc('month', max(changed_at)) FROM copies JOIN gone USING (tenant_id, title_id)
    JOIN item_history USING (item_id) WHERE all_terminal GROUP BY tenant_id, title_id),
volumes AS (SELECT tenant_id, month, count(DISTINCT number) AS n FROM due JOIN numbers USING (title_id) GROUP BY ALL),
months AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS month),
growth AS (
    SELECT m.month, pow((coalesce(sum(n) FILTER (v.month >= m.month - INTERVAL 6 MONTH), 0) + 1)
                        / (coalesce(sum(n) FILTER (v.month < m.month - INTERVAL 6 MONTH), 0) + 1), 1 / 6) AS growth
    FROM months m LEFT JOIN volumes v ON v.month < m.month AND v.month >= m.month - INTERVAL 12 MONTH GROUP BY m.month),
rows AS (
    SELECT t.tenant_id, m.month, growth, coalesce(sum(n) FILTER (v.month = m.month), 0) AS actual,
           coalesce(sum(n) FILTER (v.month = m.month - INTERVAL 1 MONTH), 0) AS previous,
           coalesce(sum(n) FILTER (v.month < m.month), 0) / 6 * pow(growth, 3.5) AS forecast
    FROM members t CROSS JOIN months m JOIN growth USING (month)
    LEFT JOIN volumes v ON v.tenant_id = t.tenant_id AND v.month BETWEEN m.month - INTERVAL 6 MONTH AND m.month
    GROUP BY t.tenant_id, m.month, growth)
SELECT tenant_id, CAST(month AS DATE) AS month, CAST(actual AS BIGINT) AS actual_rows, CAST(previous AS BIGINT) AS previous_rows,
       forecast AS forecast_rows, forecast - actual AS error FROM rows
