-- The first reason that applies to each request that matches no table.
WITH requests AS (
    SELECT DISTINCT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
), names AS (
    SELECT table_name FROM all_tables WHERE owner = 'RECOMMENDATION' AND table_name <> ''
)
SELECT request_id, requested_name, CASE
    WHEN name_key IS NULL OR trim(name_key, E' \t\r\n') = '' THEN 'blank'
    WHEN name_key IN (SELECT view_name FROM all_views WHERE owner = 'RECOMMENDATION') THEN 'view'
    WHEN name_key IN (
        SELECT translate(table_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        FROM names) THEN 'stored_case'
    WHEN name_key IN (SELECT table_name FROM all_tables WHERE owner <> 'RECOMMENDATION')
        THEN 'other_owner'
    WHEN trim(name_key, E' \t\r\n') IN (SELECT * FROM names) THEN 'padded'
    WHEN string_split(name_key, '.')[-1] IN (SELECT * FROM names) THEN 'qualified'
    WHEN name_key IN (SELECT '"' || table_name || '"' FROM names) THEN 'quoted'
    ELSE 'absent' END AS reason
FROM requests
WHERE NOT EXISTS (SELECT 1 FROM names WHERE table_name = name_key)
