-- Unbroken periods in which a member had an active copy of a title.
WITH scoped AS (
    SELECT i.item_id, i.title_id, b.parent_org_id AS tenant_id,
           CASE WHEN i.record_status_id = 4 THEN i.record_status_at END AS deleted_at
    FROM item_records i JOIN org_units b ON i.branch_id = b.org_id
    JOIN org_units m ON b.parent_org_id = m.org_id AND m.org_level = 2
    WHERE i.record_status_id IS NOT NULL AND NOT (i.record_status_id = 4 AND i.record_status_at IS NULL)),
entries AS (SELECT DISTINCT history_id, item_id, changed_at, new_item_status_id FROM item_history),
statuses AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY item_id ORDER BY changed_at, history_id) AS next_at
    FROM entries),
spans AS (
    SELECT tenant_id, title_id, item_id, changed_at AS start,
           coalesce(least(next_at, deleted_at), TIMESTAMP '9999-01-01') AS stop
    FROM statuses JOIN scoped USING (item_id)
    WHERE new_item_status_id NOT IN (7, 8, 9, 10, 11, 16, 20, 21)),
real AS (SELECT * FROM spans WHERE start < stop),
marked AS (
    SELECT *, coalesce(start > max(stop) OVER (PARTITION BY tenant_id, title_id ORDER BY start, stop, item_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE) AS opens FROM real),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY tenant_id, title_id
        ORDER BY start, stop, item_id ROWS UNBOUNDED PRECEDING) AS period FROM marked)
SELECT tenant_id, title_id, min(start) AS held_from, nullif(max(stop), TIMESTAMP '9999-01-01') AS held_to,
       count(DISTINCT item_id) AS copies
FROM numbered GROUP BY tenant_id, title_id, period
