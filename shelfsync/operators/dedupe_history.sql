-- One row per distinct history entry.
SELECT DISTINCT * FROM item_history
