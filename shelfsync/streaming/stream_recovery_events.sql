-- Items that left a lost status since 2024-12-29: first time and count.
WITH dedup AS (SELECT DISTINCT * FROM item_history)
SELECT item_id, MIN(changed_at) AS first_event_at, CAST(COUNT(*) AS BIGINT) AS events FROM dedup WHERE old_item_status_id IN (7, 10, 11) AND changed_at >= TIMESTAMP '2024-12-29 00:00:00' GROUP BY item_id
