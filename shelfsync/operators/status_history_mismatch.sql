-- Items whose status differs from the last status in their history.
WITH dedup AS (SELECT DISTINCT * FROM item_history)
SELECT i.item_id, i.item_status_id, h.new_item_status_id AS last_status_id, h.changed_at AS last_changed_at
FROM item_records i JOIN (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, history_id DESC) AS rn FROM dedup) h
  ON i.item_id = h.item_id AND h.rn = 1
WHERE i.item_status_id IS DISTINCT FROM h.new_item_status_id
