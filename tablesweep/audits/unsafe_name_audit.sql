-- The matching requests that are not plain, with the table that their first word names.
WITH requests AS (
    SELECT DISTINCT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
), own_tables AS (
    SELECT * FROM all_tables WHERE owner = 'RECOMMENDATION'
)
SELECT request_id, requested_name, t.table_id, victim.table_id AS victim_table_id
FROM requests
JOIN own_tables t ON t.table_name = name_key
LEFT JOIN own_tables victim
    ON victim.table_name = nullif(regexp_extract(name_key, '^[A-Z0-9_]*'), '')
WHERE regexp_matches(requested_name, '[^A-Za-z0-9_]')
