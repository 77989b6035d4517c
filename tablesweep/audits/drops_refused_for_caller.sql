-- Each request whose caller sees its table but may not drop it.
WITH RECURSIVE requests AS (
    SELECT DISTINCT *, translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name_key
    FROM drop_requests
    WHERE requested_name <> ''
), own_tables AS (
    SELECT table_name, min(table_id) AS table_id
    FROM all_tables
    WHERE owner = 'RECOMMENDATION'
    GROUP BY table_name
), held(caller, name) AS (
    SELECT caller, unnest([caller, 'PUBLIC']) FROM (SELECT DISTINCT caller FROM requests)
    UNION
    SELECT caller, role_name FROM held JOIN role_members ON member_name = name
)
SELECT request_id, caller, script, table_id, table_name
FROM requests r JOIN own_tables t ON table_name = name_key
WHERE caller <> 'RECOMMENDATION'
    AND EXISTS (
        SELECT 1 FROM table_grants g JOIN held h ON h.name = g.grantee
        WHERE g.table_id = t.table_id AND h.caller = r.caller)
    AND NOT EXISTS (
        SELECT 1 FROM system_privileges p JOIN held h ON h.name = p.grantee
        WHERE p.privilege = 'DROP ANY TABLE' AND h.caller = r.caller)
