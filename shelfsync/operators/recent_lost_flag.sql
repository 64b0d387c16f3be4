-- Per item in the history: left status 7, 10 or 11 on or after 2024-12-29.
SELECT item_id, MAX(old_item_status_id IN (7, 10, 11) AND changed_at >= TIMESTAMP '2024-12-29 00:00:00') IS TRUE AS recently_lost FROM item_history GROUP BY item_id
