-- Five busiest locations per month.
WITH dedup AS (SELECT DISTINCT * FROM item_history)
SELECT month, CAST(rnk AS INTEGER) AS rank, branch_id, changes FROM (
    SELECT month, branch_id, changes, row_number() OVER (PARTITION BY month ORDER BY changes DESC, branch_id) AS rnk
    FROM (SELECT CAST(date_trunc('month', changed_at) AS DATE) AS month, branch_id, CAST(COUNT(*) AS BIGINT) AS changes
          FROM dedup GROUP BY ALL)) WHERE rnk <= 5
