-- Rows recorded more than a day after the change, per change date.
WITH dedup AS (SELECT DISTINCT * FROM item_history)
SELECT CAST(changed_at AS DATE) AS change_date,
       CAST(COUNT(*) FILTER (WHERE recorded_at > changed_at + INTERVAL 86400 SECOND) AS BIGINT) AS late_rows,
       CAST(COUNT(*) AS BIGINT) AS all_rows,
       MAX((epoch_us(recorded_at) - epoch_us(changed_at)) // 1000000) FILTER (WHERE recorded_at > changed_at + INTERVAL 86400 SECOND) AS max_delay_seconds
FROM dedup GROUP BY 1 HAVING COUNT(*) FILTER (WHERE recorded_at > changed_at + INTERVAL 86400 SECOND) > 0
