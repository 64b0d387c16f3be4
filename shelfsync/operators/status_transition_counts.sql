-- Monthly status transitions over distinct entries.
WITH dedup AS (SELECT DISTINCT * FROM item_history)
SELECT CAST(date_trunc('month', changed_at) AS DATE) AS month, old_item_status_id, new_item_status_id, CAST(COUNT(*) AS BIGINT) AS transitions FROM dedup GROUP BY ALL
