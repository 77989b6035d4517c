-- Each distinct grant on a requested table.
WITH requests AS (
    SELECT DISTINCT *, translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name_key
    FROM drop_requests
    WHERE requested_name <> ''
)
SELECT DISTINCT table_id, owner, table_name, grantee, privilege
FROM table_grants JOIN all_tables USING (table_id)
WHERE owner = 'RECOMMENDATION' AND table_name IN (SELECT name_key FROM requests)
