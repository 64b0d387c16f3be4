-- The landed history: one row per distinct entry.
SELECT DISTINCT * FROM item_history
