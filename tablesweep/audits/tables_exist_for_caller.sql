-- Whether each request's table is visible to its caller, hidden from it or missing.
WITH RECURSIVE requests AS (
    SELECT DISTINCT *, nullif(translate(requested_name,
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS name_key
    FROM drop_requests
), own_tables AS (
    SELECT * FROM all_tables WHERE owner = 'RECOMMENDATION'
), held(caller, name) AS (
    SELECT caller, unnest([caller, 'PUBLIC']) FROM (SELECT DISTINCT caller FROM requests)
    UNION
    SELECT caller, role_name FROM held JOIN role_members ON member_name = name
)
SELECT request_id, caller, table_id, CASE
    WHEN table_id IS NULL THEN 'missing'
    WHEN caller = owner OR EXISTS (
        SELECT 1 FROM table_grants g JOIN held h ON h.name = g.grantee
        WHERE g.table_id = t.table_id AND h.caller = r.caller) THEN 'visible'
    ELSE 'hidden' END AS visibility
FROM requests r LEFT JOIN own_tables t ON table_name = name_key
