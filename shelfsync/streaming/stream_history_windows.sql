-- Changes and distinct items per day and location.
WITH dedup AS (SELECT DISTINCT * FROM item_history)
SELECT CAST(CAST(changed_at AS DATE) AS TIMESTAMP) AS window_start, branch_id, CAST(COUNT(*) AS BIGINT) AS changes, CAST(COUNT(DISTINCT item_id) AS BIGINT) AS items FROM dedup GROUP BY 1, 2
