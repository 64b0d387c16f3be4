-- Live copies attached to a deleted title record.
SELECT i.item_id, i.title_id, i.branch_id, i.item_status_id FROM item_records i
WHERE i.title_id IN (SELECT title_id FROM bib_records WHERE record_status_id = 4)
  AND (i.record_status_id IS NOT NULL AND i.record_status_id <> 4 AND NOT coalesce(i.item_status_id IN (7, 8, 9, 10, 11, 16, 20, 21), FALSE))
