-- Valid member settings entries as tenants.
WITH entries AS (SELECT DISTINCT * FROM member_settings),
checked AS (
    SELECT *, CASE
        WHEN organization_id IS NULL THEN 'bad'
        WHEN NOT regexp_full_match(trim(organization_id, ' '), '[0-9]+') THEN 'bad'
        WHEN TRY_CAST(trim(organization_id, ' ') AS INTEGER) IS NULL THEN 'bad'
        WHEN organization_name IS NULL OR organization_name = '' THEN 'bad'
        WHEN filename_prefix IS NULL OR filename_prefix = '' THEN 'bad'
        WHEN contains(filename_prefix, '/') OR contains(filename_prefix, '\') THEN 'bad'
        END AS reason FROM entries),
valid AS (SELECT *, TRY_CAST(trim(organization_id, ' ') AS INTEGER) AS tenant_id FROM checked WHERE reason IS NULL),
tenants AS (
    SELECT tenant_id, organization_name AS tenant_name, filename_prefix,
           collection_id_add AS add_collection_id, collection_id_del AS delete_collection_id,
           sftp_remote_directory AS remote_dir,
           coalesce(sftp_username <> '', FALSE) AND coalesce(sftp_password <> '', FALSE) AS has_credentials
    FROM valid WHERE tenant_id IN (SELECT tenant_id FROM valid GROUP BY tenant_id HAVING COUNT(*) = 1))
SELECT * FROM tenants
