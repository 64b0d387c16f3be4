-- The record status named Deleted, any case.
SELECT (SELECT record_status_id FROM record_statuses WHERE upper(name) = 'DELETED') AS deleted_status_id
