-- Status of each item at 2024-06-30 23:59:59 from its history.
WITH dedup AS (SELECT DISTINCT * FROM item_history)
SELECT item_id, new_item_status_id AS status_at, changed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, history_id DESC) AS rn
    FROM dedup WHERE changed_at <= TIMESTAMP '2024-06-30 23:59:59') WHERE rn = 1
