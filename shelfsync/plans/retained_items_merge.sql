-- The retained items after the extract of 2024-12-31: purged copies stay as deleted.
SELECT item_id, title_id, branch_id, first_available_at, item_status_id, record_status_id,
       record_status_at, is_ill
FROM item_records
UNION ALL
SELECT item_id, title_id, branch_id, first_available_at, item_status_id, 4,
       CASE WHEN record_status_id = 4 THEN record_status_at ELSE TIMESTAMP '2024-12-31 00:00:00' END, is_ill
FROM prior_items WHERE item_id NOT IN (SELECT item_id FROM item_records)
