-- Rows read, landed (distinct, non-null key) and quarantined per table.
SELECT 'org_units' AS table_name, CAST((SELECT COUNT(*) FROM org_units) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM org_units WHERE org_id IS NOT NULL)) AS BIGINT) AS rows_landed, CAST((SELECT COUNT(*) FROM org_units WHERE org_id IS NULL) AS BIGINT) AS rows_quarantined
UNION ALL SELECT 'item_statuses' AS table_name, CAST((SELECT COUNT(*) FROM item_statuses) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM item_statuses WHERE item_status_id IS NOT NULL)) AS BIGINT) AS rows_landed, CAST((SELECT COUNT(*) FROM item_statuses WHERE item_status_id IS NULL) AS BIGINT) AS rows_quarantined
UNION ALL SELECT 'record_statuses' AS table_name, CAST((SELECT COUNT(*) FROM record_statuses) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM record_statuses WHERE record_status_id IS NOT NULL)) AS BIGINT) AS rows_landed, CAST((SELECT COUNT(*) FROM record_statuses WHERE record_status_id IS NULL) AS BIGINT) AS rows_quarantined
UNION ALL SELECT 'bib_records' AS table_name, CAST((SELECT COUNT(*) FROM bib_records) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bib_records WHERE title_id IS NOT NULL)) AS BIGINT) AS rows_landed, CAST((SELECT COUNT(*) FROM bib_records WHERE title_id IS NULL) AS BIGINT) AS rows_quarantined
UNION ALL SELECT 'bib_control_numbers' AS table_name, CAST((SELECT COUNT(*) FROM bib_control_numbers) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bib_control_numbers WHERE title_id IS NOT NULL)) AS BIGINT) AS rows_landed, CAST((SELECT COUNT(*) FROM bib_control_numbers WHERE title_id IS NULL) AS BIGINT) AS rows_quarantined
UNION ALL SELECT 'item_records' AS table_name, CAST((SELECT COUNT(*) FROM item_records) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM item_records WHERE item_id IS NOT NULL)) AS BIGINT) AS rows_landed, CAST((SELECT COUNT(*) FROM item_records WHERE item_id IS NULL) AS BIGINT) AS rows_quarantined
UNION ALL SELECT 'item_history' AS table_name, CAST((SELECT COUNT(*) FROM item_history) AS BIGINT) AS rows_read, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM item_history WHERE history_id IS NOT NULL)) AS BIGINT) AS rows_landed, CAST((SELECT COUNT(*) FROM item_history WHERE history_id IS NULL) AS BIGINT) AS rows_quarantined
