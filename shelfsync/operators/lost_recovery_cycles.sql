-- Items back from a lost status two or more times.
WITH dedup AS (SELECT DISTINCT * FROM item_history)
SELECT item_id, CAST(COUNT(*) AS BIGINT) AS cycles, MAX(changed_at) AS last_cycle_at FROM dedup
WHERE old_item_status_id IN (7, 10, 11) AND new_item_status_id IN (1, 2, 3, 4, 5, 6)
GROUP BY item_id HAVING COUNT(*) >= 2
