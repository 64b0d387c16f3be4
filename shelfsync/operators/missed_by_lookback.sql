-- Exits from a lost status no daily run with a two-day look-back sees.
WITH dedup AS (SELECT DISTINCT * FROM item_history)
SELECT history_id, item_id, changed_at, recorded_at FROM dedup
WHERE old_item_status_id IN (7, 10, 11) AND changed_at < CAST(CAST(recorded_at AS DATE) AS TIMESTAMP) - INTERVAL 1 DAY
