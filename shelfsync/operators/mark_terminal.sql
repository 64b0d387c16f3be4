-- Terminal flag per item; a null status is not terminal.
SELECT item_id, coalesce(item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21), FALSE) AS is_terminal FROM item_records
