-- Null count per item column.
SELECT 'item_id' AS column_name, CAST(COUNT(*) FILTER (WHERE item_id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM item_records
UNION ALL SELECT 'title_id' AS column_name, CAST(COUNT(*) FILTER (WHERE title_id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM item_records
UNION ALL SELECT 'branch_id' AS column_name, CAST(COUNT(*) FILTER (WHERE branch_id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM item_records
UNION ALL SELECT 'barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE barcode IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM item_records
UNION ALL SELECT 'call_number' AS column_name, CAST(COUNT(*) FILTER (WHERE call_number IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM item_records
UNION ALL SELECT 'material_type_id' AS column_name, CAST(COUNT(*) FILTER (WHERE material_type_id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM item_records
UNION ALL SELECT 'price' AS column_name, CAST(COUNT(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM item_records
UNION ALL SELECT 'first_available_at' AS column_name, CAST(COUNT(*) FILTER (WHERE first_available_at IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM item_records
UNION ALL SELECT 'item_status_id' AS column_name, CAST(COUNT(*) FILTER (WHERE item_status_id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM item_records
UNION ALL SELECT 'record_status_id' AS column_name, CAST(COUNT(*) FILTER (WHERE record_status_id IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM item_records
UNION ALL SELECT 'record_status_at' AS column_name, CAST(COUNT(*) FILTER (WHERE record_status_at IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM item_records
UNION ALL SELECT 'is_ill' AS column_name, CAST(COUNT(*) FILTER (WHERE is_ill IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM item_records
UNION ALL SELECT 'created_at' AS column_name, CAST(COUNT(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM item_records
UNION ALL SELECT 'modified_at' AS column_name, CAST(COUNT(*) FILTER (WHERE modified_at IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) AS BIGINT) AS row_count FROM item_records
