-- Other owners' tables that are named like a planned table.
WITH plan AS (
    SELECT *, owner = 'RECOMMENDATION' AND table_name IN (
        SELECT translate(requested_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        FROM drop_requests
        WHERE requested_name <> ''
    ) AS planned
    FROM all_tables
)
SELECT t.table_id, t.owner, t.table_name, p.table_id AS planned_table_id
FROM all_tables t JOIN plan p ON p.table_name =
    translate(t.table_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE p.planned AND t.owner <> 'RECOMMENDATION'
