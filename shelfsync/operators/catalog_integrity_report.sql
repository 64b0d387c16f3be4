-- Broken references across the catalog tables.
SELECT 'item_title_missing' AS check_name, CAST(COUNT(*) AS BIGINT) AS violations FROM item_records WHERE title_id NOT IN (SELECT title_id FROM bib_records WHERE title_id IS NOT NULL)
UNION ALL SELECT 'item_branch_unknown', COUNT(*) FROM item_records WHERE branch_id NOT IN (SELECT org_id FROM org_units WHERE org_id IS NOT NULL)
UNION ALL SELECT 'item_status_unknown', COUNT(*) FROM item_records WHERE item_status_id IS NOT NULL AND item_status_id NOT IN (SELECT item_status_id FROM item_statuses WHERE item_status_id IS NOT NULL)
UNION ALL SELECT 'item_record_status_unknown', COUNT(*) FROM item_records WHERE record_status_id IS NOT NULL AND record_status_id NOT IN (SELECT record_status_id FROM record_statuses WHERE record_status_id IS NOT NULL)
UNION ALL SELECT 'history_item_unknown', COUNT(DISTINCT history_id) FROM item_history WHERE item_id NOT IN (SELECT item_id FROM item_records WHERE item_id IS NOT NULL)
UNION ALL SELECT 'control_number_title_missing', COUNT(DISTINCT title_id) FROM bib_control_numbers WHERE title_id NOT IN (SELECT title_id FROM bib_records WHERE title_id IS NOT NULL)
