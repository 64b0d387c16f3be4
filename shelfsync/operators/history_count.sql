-- Distinct history entries per item.
SELECT item_id, CAST(COUNT(DISTINCT history_id) AS BIGINT) AS history_count FROM item_history GROUP BY item_id
